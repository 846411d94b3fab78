"""Execution helpers shared by the jobs: working storage, size-checked
broadcasts and dense ids without a single-partition window."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. Beyond it the
# join is left to the planner (sort-merge join, split by adaptive execution
# when one key is hot).
DEFAULT_BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach. Only a local session without it gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read
    it back: later plans start from the stored rows, and the lineage above
    them is cut. (An eager ``checkpoint`` would compute its input twice.)"""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup side for broadcast only when its size is proven small."""
    return F.broadcast(df) if bounded_rows(df, max_rows) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table read in fewer partitions than the cluster has cores.

    A feed delivered as one large unsplittable file is scanned by a single
    task; one repartition lets the row-wise validation use every core. Rows go
    by a hash of their values: dealt out in turn, Spark would sort all of them
    first, and spill. Inputs that already arrive in enough partitions are
    returned unchanged.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, *df.columns)


def dense_index(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    single_partition_rows: int = DEFAULT_BROADCAST_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order``; ``order`` must be a total order.

    Up to ``single_partition_rows`` rows (checked), a plain ``row_number``
    does the job. Larger inputs are range-partitioned on the order and
    written once, so that both uses of the partitioning see the same rows;
    rows are numbered inside each partition and offset by the counts of the
    partitions before them. Only one count per partition is combined
    globally.
    """
    if bounded_rows(df, single_partition_rows):
        return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(
        df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()),
        "ranged",
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
