"""Explain portfolio figures: volume counted twice, changes of market share, the worth of the score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..execution import lookup_side, materialize

# A score from 0 to 1 falls into one of these ranges; running totals are made range by range.
SCORE_RANGES = 1024


def volume_reconciliation(silver_fact: DataFrame, banks: DataFrame, gold: DataFrame) -> DataFrame:
    """How much of each month's and bank's gold volume is counted more than once.

    ``register_surplus`` comes from repeated register keys, ``repeat_surplus`` from contract
    rows that equal another in every column, ``resent_surplus`` from earlier versions of a
    contract's month; ``net_volume`` is what remains. The version received last counts (ties:
    larger amount, then smaller bank name), each row for its own bank. Rounded to cents.
    """
    names = lookup_side(banks.select("dim_banks_id", F.col("nome_oficial").alias("bank_name")))
    amount, cell = F.col("financed_amount"), ["ano_mes", "bank_name"]
    single = silver_fact.groupBy(*silver_fact.columns).agg(F.count(F.lit(1)).alias("_copies")).join(names, "dim_banks_id")
    single = materialize(single.select("contract_id", *cell, "received_at", "financed_amount", "_copies"), "single-rows")
    age = F.expr("-timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', received_at)")
    last = single.groupBy("contract_id", "ano_mes").agg(
        F.min(F.struct(F.coalesce(age, F.lit((1 << 63) - 1)).alias("age"), (-amount).alias("less"), "bank_name")).alias("_last")
    )
    none = F.lit(0.0)
    volumes = (
        single.groupBy(*cell).agg(
            none.alias("gold"), F.sum(amount * F.col("_copies")).alias("silver"), F.sum(amount).alias("single"), none.alias("net")
        )
        .unionByName(last.groupBy("ano_mes", F.col("_last.bank_name").alias("bank_name")).agg(
            none.alias("gold"), none.alias("silver"), none.alias("single"), (-F.sum("_last.less")).alias("net")
        ))
        .unionByName(gold.groupBy(*cell).agg(
            F.sum(amount).alias("gold"), none.alias("silver"), none.alias("single"), none.alias("net")
        ))
        .groupBy(*cell).agg(*[F.sum(c).alias(c) for c in ("gold", "silver", "single", "net")])
    )
    return volumes.select(
        *cell, F.round("gold", 2).alias("gold_volume"), F.round(F.col("gold") - F.col("silver"), 2).alias("register_surplus"),
        F.round(F.col("silver") - F.col("single"), 2).alias("repeat_surplus"),
        F.round(F.col("single") - F.col("net"), 2).alias("resent_surplus"), F.round("net", 2).alias("net_volume"),
    )


def share_change_drivers(gold: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Split each monthly change of a bank's market share by the values of each dimension.

    ``demand_effect`` is what a segment's changed weight in the month's volume did to the
    bank's share, ``competition_effect`` what the bank's changed part of the segment did; in
    percentage points. Over a dimension's segments both add up to the change of the share.
    Months are compared with the calendar month before, where both have volume. A segment
    without volume in one of them keeps the bank's part of the other.
    """
    # Gold shrinks to months x values x banks at once; the windows below run on those cells.
    cells = gold.groupBy("ano_mes", "bank_name", *dimensions).agg(F.sum("financed_amount").alias("v")).where("v > 0")
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions])
    keys = ["ano_mes", "bank_name", "dimension", "segment"]
    volumes = cells.select("ano_mes", "bank_name", "v", F.inline(segments)).groupBy(*keys).agg(F.sum("v").alias("v"))
    none = F.lit(0.0)
    sides = F.inline(F.array(
        F.struct(F.col("ano_mes").alias("month"), F.col("v").alias("now"), none.alias("before")),
        F.struct(F.add_months("ano_mes", 1).alias("month"), none.alias("now"), F.col("v").alias("before")),
    ))
    pairs = volumes.select(*keys[1:], sides).withColumnRenamed("month", "ano_mes").groupBy(*keys).agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    segment, month = Window.partitionBy("ano_mes", "dimension", "segment"), Window.partitionBy("ano_mes", "dimension")
    sums = pairs.select(
        "*", *[F.sum(c).over(w).alias(f"{c}_{n}") for c in ("now", "before") for w, n in ((segment, "segment"), (month, "all"))]
    ).where("now_all > 0 and before_all > 0")
    parts = {c: F.when(F.col(f"{c}_segment") > 0, F.col(c) / F.col(f"{c}_segment")) for c in ("now", "before")}
    rates = sums.select(
        *keys, *[(100 * F.col(f"{c}_segment") / F.col(f"{c}_all")).alias(f"weight_{c}") for c in parts],
        F.coalesce(parts["now"], parts["before"]).alias("part_now"), F.coalesce(parts["before"], parts["now"]).alias("part_before"),
    )
    return rates.select(
        *keys,
        F.expr("round((weight_now - weight_before) * (part_now + part_before) / 2, 9)").alias("demand_effect"),
        F.expr("round((part_now - part_before) * (weight_now + weight_before) / 2, 9)").alias("competition_effect"),
    )


def score_backtest(silver_fact: DataFrame, banks: DataFrame, late_days: int = 30) -> DataFrame:
    """How well the risk score told late contracts from the others, per month and bank.

    ``auc`` is the fraction of pairs of a late and another row in which the late one has the
    higher score (equal scores count half); ``ks`` is the largest gap between the two
    cumulative distributions. Both are null without late rows or without others.
    """
    group, late = ["ano_mes", "dim_banks_id"], F.col("dpd") >= late_days
    scores = silver_fact.groupBy(*group, "risk_score").agg(
        F.count_if(late).alias("late"), F.count_if(~late).alias("other")
    ).withColumn("part", F.floor(F.col("risk_score") * SCORE_RANGES))
    scores = materialize(scores, "score-counts")
    # Rows of one bank and month spread by range of score: totals inside a range, and those of all ranges below it.
    below = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    parts = scores.groupBy(*group, "part").agg(F.sum("late").alias("l"), F.sum("other").alias("o")).select(
        *group, "part", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "lo"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "lo"],
    )
    inside = Window.partitionBy(*group, "part").orderBy("risk_score").rowsBetween(Window.unboundedPreceding, 0)
    placed = scores.select("*", F.sum("late").over(inside).alias("l"), F.sum("other").over(inside).alias("o")).join(parts, [*group, "part"])
    gap = F.abs((F.col("l") + F.col("l_below")) / F.col("l_all") - (F.col("o") + F.col("o_below")) / F.col("o_all"))
    won = F.col("late") * (F.col("o") + F.col("o_below") - F.col("other") / 2)
    both = (F.col("late_contracts") > 0) & (F.col("others") > 0)
    measured = placed.groupBy(*group).agg(
        F.sum("late").alias("late_contracts"), F.sum("other").alias("others"), F.sum(won).alias("won"),
        F.max(F.when((F.col("l_all") > 0) & (F.col("o_all") > 0), gap)).alias("ks"),
    )
    names = lookup_side(banks.select("dim_banks_id", F.col("nome_oficial").alias("bank_name")))
    pairs = F.col("late_contracts").cast("double") * F.col("others")
    return measured.join(names, "dim_banks_id").select(
        "ano_mes", "bank_name", (F.col("late_contracts") + F.col("others")).alias("contracts"), "late_contracts",
        F.when(both, F.col("won") / pairs).alias("auc"), "ks",
    )
