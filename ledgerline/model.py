"""The credit-portfolio warehouse expressed as specs.

Raw tables arrive as text. The contract feed is validated in three stages
(schema, ranges, keys); the two registers are validated by schema only, and
product categories are conformed into a dimension of their own.
"""

from __future__ import annotations

from .spec import INTEGER, NUMBER, TEXT, YEAR_MONTH, ColumnSpec, RangeRule, TableSpec

FACT = "fato_contratos"
PRODUCTS = "dim_produto"
LOCATIONS = "dim_localidade"
ALIASES = "bank_aliases"
SQL_REQUESTS = "sql_requests"
BANKS = "dim_banks"
CATEGORIES = "dim_categoria"

FACT_SPEC = TableSpec(
    name=FACT,
    columns=(
        ColumnSpec("contract_id", TEXT),
        ColumnSpec("ano_mes", YEAR_MONTH),
        ColumnSpec("bank", TEXT),
        ColumnSpec("product_id", INTEGER),
        ColumnSpec("location_id", INTEGER),
        ColumnSpec("units", INTEGER),
        ColumnSpec("financed_amount", NUMBER),
        ColumnSpec("outstanding_balance", NUMBER),
        ColumnSpec("dpd", INTEGER),
        ColumnSpec("delinquent_amount_30p", NUMBER),
        ColumnSpec("risk_score", NUMBER),
    ),
    # Configured value ranges, checked in this order.
    ranges=(
        RangeRule("financed_amount", minimum=0),
        RangeRule("outstanding_balance", minimum=0),
        RangeRule("delinquent_amount_30p", minimum=0),
        RangeRule("units", minimum=0),
        RangeRule("risk_score", minimum=0, maximum=1),
    ),
    primary_key="contract_id",
)

PRODUCT_SPEC = TableSpec(
    name=PRODUCTS,
    columns=(
        ColumnSpec("product_id", INTEGER),
        ColumnSpec("product_name", TEXT),
        ColumnSpec("category", TEXT),
        ColumnSpec("tenor_months", INTEGER),
        ColumnSpec("base_rate_apr", NUMBER),
    ),
    primary_key="product_id",
)

LOCATION_SPEC = TableSpec(
    name=LOCATIONS,
    columns=(
        ColumnSpec("location_id", INTEGER),
        ColumnSpec("location_name", TEXT),
        ColumnSpec("macro_region", TEXT),
        ColumnSpec("risk_factor_region", NUMBER),
    ),
    primary_key="location_id",
)

# Columns the loader adds to each fact record; they pass through unchecked.
FACT_PASSTHROUGH = ("received_at", "source_file")

# Stricter limits stated in the warehouse documentation. They are reported,
# never enforced: silver keeps rows that break them.
DOCUMENTED_FACT_RANGES = (
    RangeRule("financed_amount", minimum=0, inclusive=False),
    RangeRule("dpd", minimum=0, maximum=120),
)
DOCUMENTED_PRODUCT_RANGES = (RangeRule("tenor_months", minimum=1, maximum=240),)

# Severity of each error type in the quality report.
SEVERITY = {
    "MISSING_COLUMN": "critical",
    "NOT_NULL_VIOLATION": "critical",
    "TYPE_CAST_ERROR": "high",
    "MIN_VIOLATION": "high",
    "MAX_VIOLATION": "high",
    "DIMENSION_NOT_FOUND": "high",
    "FK_NOT_FOUND": "high",
}

# Silver contract columns in stored order, with their Spark types.
SILVER_COLUMNS = (
    *((c.name, c.spark_type) for c in FACT_SPEC.columns if c.name != "bank"),
    ("received_at", "timestamp_ntz"),
    ("source_file", "string"),
    ("dim_banks_id", "bigint"),
)

# Gold columns in published order, with their Spark types.
GOLD_COLUMNS = (
    ("contract_id", "string"),
    ("ano_mes", "date"),
    ("dim_banks_id", "bigint"),
    ("bank_name", "string"),
    ("is_competitor", "int"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("category_name", "string"),
    ("prazo", "bigint"),
    ("taxa_base", "double"),
    ("location_id", "bigint"),
    ("location_name", "string"),
    ("macro_region", "string"),
    ("regional_risk_factor", "double"),
    ("units", "bigint"),
    ("financed_amount", "double"),
    ("outstanding_balance", "double"),
    ("dpd_30", "bigint"),
    ("risk_score", "double"),
    ("pct_amortized", "double"),
    ("is_high_risk", "int"),
)

# Columns of the view published for ad-hoc questions, in order.
SEMANTIC_VIEW_COLUMNS = (
    "ano_mes", "bank_name", "contract_id", "is_competitor", "product_name",
    "category_name", "prazo", "taxa_base", "location_name", "macro_region",
    "regional_risk_factor", "units", "financed_amount", "outstanding_balance",
    "dpd_30", "risk_score", "is_high_risk", "pct_amortized",
)
SEMANTIC_VIEW_NAME = "ai_contratos"
