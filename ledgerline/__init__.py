"""ledgerline: a Spark-native warehouse for a credit-contract portfolio.

Raw contract feeds and registers are validated into silver tables (schema,
ranges, conformed bank and category dimensions, foreign keys), published as
a wide gold table, and analysed with portfolio KPIs, profiling and screened
ad-hoc SQL. Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
