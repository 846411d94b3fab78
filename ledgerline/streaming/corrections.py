"""Follow contract records that are sent again with other values.

The stream keeps the versions of each contract and month in its state store and
reports a row whenever the next version changes the balance, the delay or the score.
There is no watermark: a correction counts however late it comes. The state therefore
grows with the accepted records, so it lives in RocksDB on the executors' disks, with
its changes saved under the checkpoint. Each micro-batch writes its own partition of
the corrections, so one that is repeated after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import RawTables
from .contracts import accepted_stream, write_batch_partition

KEY = ["contract_id", "ano_mes"]
WATCHED = ["outstanding_balance", "dpd", "risk_score"]
VERSION = ["received_at", *WATCHED]
PREVIOUS = ["previous_balance", "previous_dpd", "previous_score"]
CORRECTION_SCHEMA = (
    "contract_id string, ano_mes date, received_at timestamp_ntz, outstanding_balance double, dpd bigint, risk_score double, "
    "previous_balance double, previous_dpd bigint, previous_score double"
)
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def changed_versions(accepted: DataFrame) -> DataFrame:
    """The versions that differ from the one before them, of a stream of accepted rows.

    Versions follow each other by micro-batch, then in order of arrival, balance, delay and
    score. Only those of the current micro-batch are returned; earlier ones were before.
    """
    # Within a micro-batch the current time is constant, also when it is repeated.
    rows = accepted.withColumn("read_at", F.current_timestamp())
    version = F.struct("read_at", *VERSION)
    known = rows.groupBy(*KEY).agg(F.array_sort(F.collect_list(version)).alias("versions")).where("size(versions) > 1")
    pairs = F.transform(
        F.slice("versions", F.lit(2), F.size("versions")),
        lambda v, i: F.struct(v.alias("version"), F.get("versions", i).alias("before")),
    )
    latest = F.element_at("versions", -1)["read_at"]
    changed = ~F.struct(*[F.col(f"version.{c}") for c in WATCHED]).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in WATCHED]))
    return known.select(*KEY, latest.alias("latest"), F.inline(pairs)).where((F.col("version.read_at") == F.col("latest")) & changed).select(
        *KEY, *[F.col(f"version.{c}") for c in VERSION], *[F.col(f"before.{c}").alias(p) for c, p in zip(WATCHED, PREVIOUS)]
    )


def corrections_stream(
    spark: SparkSession,
    source: str,
    registers: RawTables,
    checkpoint: str,
    corrections_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that appends corrections to the table at ``corrections_path``.

    Files must be delivered in order of ``received_at``; within a micro-batch the rows may
    stand in any order. ``received_at`` is never null. A stopped stream goes on where it was.
    """
    accepted = accepted_stream(spark, source, registers, [*KEY, *WATCHED], ["received_at"], max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, corrections_path, batch_id)

    writer = changed_versions(accepted).writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def read_corrections(spark: SparkSession, corrections_path: str) -> DataFrame:
    """Corrections written so far, without the batch partition column."""
    return spark.read.schema(CORRECTION_SCHEMA).parquet(corrections_path).select(*KEY, *VERSION, *PREVIOUS)
