"""Levels and limits: where a monthly series moved, and which amounts are out of line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..execution import lookup_side, materialize
from .profiling import grouped_quantiles

# Months compared on each side of a possible break.
SIDE = 6


def volume_series(gold: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Monthly volume of every value of each dimension, over all calendar months from
    gold's first to its last, 0 where a month has no rows: dimension, value, ano_mes, volume.

    Gold is aggregated once for all dimensions together; null values are left out.
    """
    cells = gold.groupBy("ano_mes", *dimensions).agg(F.sum("financed_amount").alias("volume"))
    cells = materialize(cells, "volume-cells")
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    sums = cells.select("ano_mes", "volume", F.inline(values)).where("value is not null")
    sums = sums.groupBy("dimension", "value", "ano_mes").agg(F.sum("volume").alias("volume"))
    first, last = cells.agg(F.min("ano_mes"), F.max("ano_mes")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    every = sums.select("dimension", "value").distinct().select("dimension", "value", F.explode(months).alias("ano_mes"))
    return every.join(sums, ["dimension", "value", "ano_mes"], "left").select(
        "dimension", "value", "ano_mes", F.coalesce("volume", F.lit(0.0)).alias("volume")
    )


def level_breaks(series: DataFrame, min_strength: float = 2.0) -> DataFrame:
    """Months from which a series runs on another level.

    ``series`` has every month of each dimension and value. A month's strength is the
    difference between the mean volumes of the six months before it and of the six from it
    on, over the root of the mean of their variances; infinite where neither side varies. A
    break is a month of at least ``min_strength`` that no month up to five away exceeds, the
    first of equals. Months without six before and five after them are not judged.
    """
    one = Window.partitionBy("dimension", "value").orderBy("ano_mes")
    before, after = one.rowsBetween(-SIDE, -1), one.rowsBetween(0, SIDE - 1)
    gap = F.abs(F.col("level_after") - F.col("level_before"))
    spread = F.sqrt((F.col("_var_before") + F.col("_var_after")) / 2)
    strength = (
        F.when(spread > 0, F.round(gap / spread, 9)).when(gap > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    )
    judged = series.select(
        "dimension", "value", "ano_mes",
        F.avg("volume").over(before).alias("level_before"), F.avg("volume").over(after).alias("level_after"),
        F.var_samp("volume").over(before).alias("_var_before"), F.var_samp("volume").over(after).alias("_var_after"),
        (F.count("volume").over(before) + F.count("volume").over(after)).alias("_months"),
    ).where(F.col("_months") == 2 * SIDE).withColumn("strength", strength)
    earlier = F.max("strength").over(one.rowsBetween(1 - SIDE, -1))
    later = F.max("strength").over(one.rowsBetween(1, SIDE - 1))
    peaks = judged.withColumns({"_earlier": F.coalesce(earlier, F.lit(-1.0)), "_later": F.coalesce(later, F.lit(-1.0))})
    return peaks.where(
        (F.col("strength") >= min_strength) & (F.col("_earlier") < F.col("strength")) & (F.col("_later") <= F.col("strength"))
    ).select("dimension", "value", "ano_mes", "level_before", "level_after", "strength")


def amount_limits(silver_fact: DataFrame, columns: Sequence[str], width: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """Proposed limits for the amounts of each product, and the contracts outside them.

    Limits lie ``width`` times the median absolute deviation away from the median, both of
    the logarithms, so they follow the size of a product's amounts and single large values
    don't move them. Only amounts above 0 count. Medians are exact and spread over the
    cluster, also for a product with a third of all contracts.

    Returns the limits (product_id, coluna, contracts, typical_value, lower_limit,
    upper_limit, outside) and the contract rows outside them, with coluna and both limits.
    """
    amounts = F.array(*[F.struct(F.lit(c).alias("coluna"), F.ln(c).alias("log")) for c in columns])
    key = ["product_id", "coluna"]
    logs = silver_fact.select("product_id", F.inline(amounts)).where("log is not null")
    middle = materialize(grouped_quantiles(logs, key, "log", {"m": 0.5}), "medians")
    away = logs.join(lookup_side(middle), key).select(*key, F.abs(F.col("log") - F.col("m")).alias("away"))
    spread = grouped_quantiles(away, key, "away", {"d": 0.5})
    limits = materialize(middle.join(spread, key).select(*key, "m", (width * F.col("d")).alias("reach")), "limits")

    out_of_reach = F.round(F.abs(F.col("log") - F.col("m")), 9) > F.round("reach", 9)
    counted = logs.join(lookup_side(limits), key).groupBy(*key, "m", "reach").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if(out_of_reach).alias("outside")
    )
    low, high = F.exp(F.col("m") - F.col("reach")).alias("lower_limit"), F.exp(F.col("m") + F.col("reach")).alias("upper_limit")
    proposed = counted.select(*key, "contracts", F.exp("m").alias("typical_value"), low, high, "outside")
    rows = silver_fact.select("*", F.inline(amounts)).join(lookup_side(limits), key).where(out_of_reach)
    return proposed, rows.select(*silver_fact.columns, "coluna", low, high)
