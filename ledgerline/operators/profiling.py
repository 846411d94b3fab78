"""Column profiling of a table: shape, null and distinct counts, and
descriptive statistics of measures.

Exact distinct counts shuffle every distinct value once, exact quantiles only
the values near a wanted rank, both spread over the cluster; the approximate variants keep a fixed-size sketch
per task instead (HyperLogLog++ for distinct counts, a quantile summary for
quartiles) and are cheaper on very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..execution import lookup_side, materialize

QUARTILES = (0.25, 0.5, 0.75)

# Bins into which exact quantiles first sort each group's values.
BINS = 1000

# Distinct counts at or below this size are recounted exactly by the
# approximate profile (a bounded set per column).
EXACT_DISTINCT_LIMIT = 1000


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def _types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, null count and exact distinct non-null count.

    Null counts come from one aggregation over all columns. Distinct counts
    unpivot each row into (column, value-as-text) pairs and count distinct
    pairs per column in one grouped aggregation, which spreads across the
    cluster by (column, value) instead of expanding every row once per
    column inside a single aggregate. Text is compared exactly; 0.0 and -0.0
    are one number.
    """
    types = _types(df)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in types])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c, _ in types
    ])))
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, t).alias("value")) for c, t in types
    ]))).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return _assemble(df, types, null_rows, distinct)


def column_profile_approx(df: DataFrame, rsd: float = 0.025) -> DataFrame:
    """Per column: type, exact null count and an approximate distinct count.

    One aggregation computes a HyperLogLog++ estimate per column; columns
    whose estimate is small are then counted exactly, which costs a bounded
    set per column. The default relative standard error of 2.5% keeps an
    estimate within 5% of the exact count about 95% of the time. The
    aggregate is a single row (two numbers per column), read once.
    """
    spark = df.sparkSession
    types = _types(df)
    stats = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, (c, _) in enumerate(types)],
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"d_{i}") for i, (c, _) in enumerate(types)],
    ).first()
    per_column = [(c, stats[f"n_{i}"], stats[f"d_{i}"]) for i, (c, _) in enumerate(types)]
    kinds = dict(types)
    small = [c for c, _, estimate in per_column if estimate <= 2 * EXACT_DISTINCT_LIMIT]
    exact: dict[str, int] = {}
    if small:
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _as_text(c, kinds[c]).alias("value")) for c in small
        ]))).where(F.col("value").isNotNull())
        exact = {r[0]: r[1] for r in pairs.distinct().groupBy("column_name").count().collect()}
    rows = [
        (c, t, n, exact.get(c, 0) if c in small else estimate)
        for (c, t), (_, n, estimate) in zip(types, per_column)
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, null_count bigint, distinct_count bigint")


def _as_text(column: str, kind: str):
    value = F.col(column)
    if kind in ("double", "float"):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return value.cast("string")


def _assemble(df: DataFrame, types, null_rows: DataFrame, distinct: DataFrame) -> DataFrame:
    spark = df.sparkSession
    order = spark.createDataFrame(
        [(i, c, t) for i, (c, t) in enumerate(types)], "position int, column_name string, data_type string"
    )
    return (
        order.join(null_rows, "column_name", "left")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            "data_type",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def _describe(df: DataFrame, measures: Sequence[str], quantiles) -> DataFrame:
    """One aggregation over all measures, reshaped to one row per measure."""
    stats = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
    aggs = []
    for i, m in enumerate(measures):
        value = F.col(m).cast("double")
        q25, q50, q75 = quantiles(value)
        for name, expr in zip(stats, (
            F.count(value), F.avg(value), F.stddev_samp(value), F.min(value), q25, q50, q75, F.max(value),
        )):
            aggs.append(expr.alias(f"{name}_{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"count_{i}").cast("bigint").alias("count"),
            *[F.col(f"{name}_{i}").cast("double").alias(name) for name in stats[1:]],
        )
        for i, m in enumerate(measures)
    ])))


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact interpolated
    quartiles and max of each measure over its non-null values."""
    stats = _describe(df, measures, lambda v: [F.lit(None)] * len(QUARTILES))
    quartiles = exact_quantiles(df, measures, dict(zip(("q25", "q50", "q75"), QUARTILES)))
    joined = stats.drop("q25", "q50", "q75").join(F.broadcast(quartiles), "measure", "left")
    return joined.select(*stats.columns)


def exact_quantiles(df: DataFrame, measures: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """One row per measure with values: its exact, linearly interpolated quantiles."""
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])))
    return grouped_quantiles(values, ["measure"], "value", quantiles)


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` for each group that has any.

    Each group's values are counted in ``BINS`` bins of equal width, and only the bins that
    hold a wanted rank are looked at further: their rows are counted per value and sorted into
    ranges. With the counts of the bins and ranges before it, each range knows the ranks its
    values take. No task holds all values of a group, also where one bin has most of them.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, value)
    ends = rows.groupBy(*keys).agg(F.min(value).cast("double").alias("_low"), F.max(value).cast("double").alias("_high"))
    ends = materialize(ends, "value-ends")
    place = F.try_divide(F.col(value).cast("double") - F.col("_low"), F.col("_high") - F.col("_low"))
    binned = rows.join(lookup_side(ends), keys).select(*keys, value, F.coalesce(F.floor(place * BINS), F.lit(0)).alias("bin"))
    group = Window.partitionBy(*keys)
    bins = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_n")).select(
        "*",
        F.coalesce(F.sum("_n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("bin_before"),
        F.sum("_n").over(group).alias("total"),
    )
    sought = [r((F.col("total") - 1) * F.lit(p)) for p in quantiles.values() for r in (F.floor, F.ceil)]
    holds = [(r >= F.col("bin_before")) & (r < F.col("bin_before") + F.col("_n")) for r in sought]
    wanted = materialize(bins.where(reduce(Column.__or__, holds)).drop("_n"), "value-bins")

    key = [*keys, "bin"]
    counts = binned.join(lookup_side(wanted.select(*key)), key).groupBy(*key, value).agg(F.count(F.lit(1)).alias("n"))
    ranges = df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(
        counts.repartitionByRange(ranges, *key, value).withColumn("part", F.spark_partition_id()), "value-counts"
    )
    parts = ranged.groupBy(*key, "part").agg(F.sum("n").alias("part_n"))
    earlier = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A range holds the values of neighbouring bins: there are at most as many rows as bins and ranges.
    parts = parts.join(wanted, key).select(
        *key, "part", "total", (F.col("bin_before") + F.coalesce(F.sum("part_n").over(earlier), F.lit(0))).alias("before")
    )
    upto = F.sum("n").over(Window.partitionBy(*key, "part").orderBy(value))
    ranks = ranged.withColumn("upto", upto).join(lookup_side(parts), [*key, "part"]).select(
        *keys, value, "total", (F.col("before") + F.col("upto")).alias("end"), "n"
    )

    def at(rank):
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col(value)))

    found, results = [], []
    for name, p in quantiles.items():
        rank = (F.col("total") - 1) * F.lit(p)
        found += [at(F.floor(rank)).alias(f"{name}_low"), at(F.ceil(rank)).alias(f"{name}_high")]
        low, high, share = F.col(f"{name}_low"), F.col(f"{name}_high"), rank - F.floor(rank)
        results.append(F.when(low == high, low).otherwise(low * (1 - share) + high * share).alias(name))
    return ranks.groupBy(*keys, "total").agg(*found).select(*keys, *results)


def describe_measures_approx(df: DataFrame, measures: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_measures`, with quartiles from a bounded quantile
    summary (values present in the column, rank error at most 1/accuracy)."""
    def quartiles(v):
        approx = F.percentile_approx(v, list(QUARTILES), accuracy)
        return [approx[i] for i in range(len(QUARTILES))]

    return _describe(df, measures, quartiles)


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows sorted ascending by every column in column
    order (nulls first). A top-n sort keeps n rows per task."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
