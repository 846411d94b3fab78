"""Mergeable monthly summaries of gold, from which any period is profiled.

A summary keeps, for one month and measure, the count, sum, smallest and largest value
and two sketches of fixed size: a quantile sketch (KLL) and a distinct-count sketch
(HyperLogLog). Summaries of months merge into those of longer periods, so a profile of
ten years reads a few hundred small rows instead of gold, and a month whose contracts
change needs only its own summary renewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch sizes: quantiles within 0.5% of the rank, distinct counts within about 2.5%
# (95% of cases). A summary takes at most some 20 KB.
QUANTILE_SIZE = 1024
DISTINCT_SIZE = 13
QUARTILES = {"q25": 0.25, "q50": 0.50, "q75": 0.75}


def summarise_months(gold: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per month and measure, in one pass over the given gold rows.

    Null values are left out; a month without values of a measure has a count of 0 and
    null sketches.
    """
    stats = []
    for i, measure in enumerate(measures):
        value = F.col(measure).cast("double") + F.lit(0.0)  # -0.0 counts as 0.0
        stats += [
            F.count(value).alias(f"n_{i}"), F.sum(value).alias(f"sum_{i}"), F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}"),
            F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias(f"quantiles_{i}"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SIZE).alias(f"distinct_{i}"),
        ]

    def kept(i: int, name: str) -> Column:
        return F.when(F.col(f"n_{i}") > 0, F.col(f"{name}_{i}")).alias(name)

    rows = [
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{i}").alias("n"), *[kept(i, c) for c in ("sum", "min", "max", "quantiles", "distinct")])
        for i, m in enumerate(measures)
    ]
    return gold.groupBy("ano_mes").agg(*stats).select("ano_mes", F.inline(F.array(*rows)))


def profile_periods(summaries: DataFrame, period: Column) -> DataFrame:
    """Statistics of each period and measure, from monthly summaries alone.

    ``period``: the names of the periods that a month belongs to, as an array. Count, mean,
    min and max are exact; q25, q50 and q75 are values of the period close to that rank, and
    distinct_count is an estimate. A period without values has counts of 0 and nulls.
    """
    merged = (
        summaries.select(F.explode(period).alias("period"), "*")
        .groupBy("period", "measure")
        .agg(
            F.sum("n").alias("count"), F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max"),
            F.kll_merge_agg_double("quantiles").alias("quantiles"), F.hll_union_agg("distinct").alias("distinct"),
        )
    )
    filled = F.col("count") > 0
    quartiles = {name: F.when(filled, F.kll_sketch_get_quantile_double("quantiles", F.lit(p))) for name, p in QUARTILES.items()}
    return merged.select(
        "period", "measure", "count", F.try_divide("sum", "count").alias("mean"), "min",
        *[value.alias(name) for name, value in quartiles.items()], "max",
        F.when(filled, F.hll_sketch_estimate("distinct")).otherwise(F.lit(0)).cast("bigint").alias("distinct_count"),
    )
