"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Cells that a running total keeps per group: one offset each, so the table of
# offsets has a fixed size while the cells share the rows evenly.
KEY_CELLS, SPREAD_CELLS = 256, 8


def text_or_empty(column: str) -> Column:
    """The text, or an empty text where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """A 128-bit key of a text: rows with the same text share it."""
    return F.unhex(F.md5(text.cast("binary")))


def running_total(df: DataFrame, group: str, key: Column, row: str, amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the same group.

    Rows are ordered by a hash of ``key``, then by the unique id ``row``, so rows
    that share a key follow each other. Each group is cut into a fixed number of
    cells; a key that holds many rows is spread over several. Running sums are
    made within cells and moved by the totals of the cells before, so no task
    holds a whole group. ``df`` is read twice and should be a stored table. The
    number of groups must be small.
    """
    celled = df.withColumns({
        "_key_cell": F.pmod(F.xxhash64(key), F.lit(KEY_CELLS)),
        "_spread_cell": F.pmod(F.xxhash64(F.col(row), F.lit(7)), F.lit(SPREAD_CELLS)),
    })
    cells = [group, "_key_cell", "_spread_cell"]
    before = Window.partitionBy(group).orderBy("_key_cell", "_spread_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy(*cells).agg(F.sum(amount).alias("_total")).select(
        *cells, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*cells).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (
        celled.withColumn(out, F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(F.broadcast(offsets), cells)
        .withColumn(out, (F.col(out) + F.col("_offset")).cast("bigint"))
        .drop("_key_cell", "_spread_cell", "_offset")
    )


def summed_arrays(
    df: DataFrame, make: Callable[[Iterator[pa.Array]], np.ndarray], column: str, add: Callable = np.add
) -> np.ndarray:
    """The sum (or another combination) of one array per partition, made from ``column``.

    ``make`` gets an iterator over Arrow arrays of values and returns an array whose
    shape doesn't depend on the data. Arrays are added on the executors until one is
    left, and that one goes to the driver.
    """

    def partial(batches):
        array = make(batch.column(0) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(array)], pa.binary())], ["part"])

    parts = df.select(column).mapInArrow(partial, "part binary").rdd
    if parts.getNumPartitions() == 0:
        return make(iter(()))
    groups = math.isqrt(parts.getNumPartitions() - 1) + 1
    keyed = parts.mapPartitionsWithIndex(lambda i, rows: ((i % groups, pickle.loads(r[0])) for r in rows))
    return keyed.reduceByKey(add, groups).values().coalesce(1).mapPartitions(lambda rest: [reduce(add, rest)]).first()


def ship_package(spark: SparkSession) -> None:
    """Let the Python workers of this session import the package.

    Spark serves the archive to every executor, so nothing has to be installed there.
    Once per Spark application.
    """
    context = spark.sparkContext
    if getattr(context, "_ledgerline_shipped", False):
        return
    import ledgerline

    root = Path(ledgerline.__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="ledgerline-")) / "ledgerline.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    context._ledgerline_shipped = True
