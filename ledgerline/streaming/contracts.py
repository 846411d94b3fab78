"""Structured Streaming jobs over the contract feed.

``validate_stream`` validates records as delivery files land: each
micro-batch is typed, range-checked and key-checked against the static
registers, accepted rows are appended to a silver folder and rejected rows,
with their first failure, to a quarantine folder. Both outputs are written
as the micro-batch's own partition (``batch_id=N``) with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output
instead of duplicating it; the checkpoint records which batches are done.

``monthly_volume_stream`` keeps volume and row counts per month and bank
spelling in the stream's state store, and each trigger replaces the totals
table with the complete aggregate conformed to canonical bank names. It
sets no watermark: late records always update their month, and the state
holds one row per month and spelling, which stays small however long the
stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..execution import lookup_side
from ..model import FACT_PASSTHROUGH, FACT_SPEC
from ..operators import validate as V
from ..operators.conform import canonicalize, name_crosswalk
from ..plans.silver import FACT_RAW_COLUMNS, SilverPlan
from ..sources.tables import RawTables

ACCEPTED_COLUMNS = tuple(FACT_SPEC.column_names) + FACT_PASSTHROUGH


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its output."""

    checkpoint: str
    silver: str
    quarantine: str


def read_feed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw contract feed as a stream of Parquet delivery files.

    ``source`` is a folder or a glob of files; files are taken in the order
    they appear, and rows within a file in stored (arrival) order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def annotate_batch(batch: DataFrame, registers: RawTables) -> DataFrame:
    """Stage outcome of each raw row of a static batch.

    Schema and range checks as in silver; product and location must exist
    in the validated registers; the bank is replaced by its canonical name
    with no member check. Canonical names are computed once per distinct
    spelling in the batch and joined back.
    """
    plan = SilverPlan(RawTables(batch, registers.products, registers.locations, registers.aliases),
                      materialize_crosswalk=False)
    df = plan.fact_schema_annotated.withColumns({
        "_product_id": F.col(f"{V.TYPED}.product_id"),
        "_location_id": F.col(f"{V.TYPED}.location_id"),
    })
    df = V.flag_key_present(df, "_product_id", plan.products_typed, "product_id", "_has_product")
    df = V.flag_key_present(df, "_location_id", plan.silver_locations, "location_id", "_has_location")
    names = lookup_side(
        name_crosswalk(batch.select("bank"), "bank", registers.aliases)
        .select(F.col("raw_value").alias("_bank_raw"), F.col("canonical_name").alias("bank_canonical"))
    )
    df = df.join(names, df["bank"] == names["_bank_raw"], "left").drop("_bank_raw")
    schema_err, range_err = F.col(V.SCHEMA_ERROR), F.col(V.RANGE_ERROR)
    key_col = F.when(~F.col("_has_product"), F.lit("product_id")).when(~F.col("_has_location"), F.lit("location_id"))
    return df.withColumns({
        "stage": F.when(schema_err.isNotNull(), F.lit("schema"))
        .when(range_err.isNotNull(), F.lit("range"))
        .when(key_col.isNotNull(), F.lit("key")),
        "coluna": F.coalesce(schema_err["coluna"], range_err["coluna"], key_col),
        "tipo_erro": F.coalesce(
            schema_err["tipo_erro"], range_err["tipo_erro"], F.when(key_col.isNotNull(), F.lit("FK_NOT_FOUND"))
        ),
    })


def accepted_rows(annotated: DataFrame) -> DataFrame:
    """Accepted rows: typed columns with ``bank`` as its canonical name."""
    cols = [
        F.col("bank_canonical").alias("bank") if c == "bank" else F.col(f"{V.TYPED}.{c}").alias(c)
        for c in FACT_SPEC.column_names
    ]
    return V.keep_where(annotated, F.col("stage").isNull(), [*cols, *[F.col(c) for c in FACT_PASSTHROUGH]])


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """Rejected raw rows with the stage, column and error of their first failure."""
    return V.keep_where(
        annotated,
        F.col("stage").isNotNull(),
        [F.col(c) for c in (*FACT_RAW_COLUMNS, "stage", "coluna", "tipo_erro")],
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as its own partition, replacing those of an earlier try."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def validate_stream(
    spark: SparkSession,
    source: str,
    registers: RawTables,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the validating stream; returns the running query."""
    schema = spark.read.parquet(source).schema
    stream = read_feed_stream(spark, source, schema, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is bounded by the trigger; keep its rows and their
        # annotation so the delivered files are read and parsed once.
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        annotated = annotate_batch(rows, registers).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(accepted_rows(annotated), paths.silver, batch_id)
            write_batch_partition(rejected_rows(annotated), paths.quarantine, batch_id)
        finally:
            annotated.unpersist()
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_accepted(spark: SparkSession, silver_path: str) -> DataFrame:
    """Accepted rows written so far, without the batch partition column."""
    return spark.read.parquet(silver_path).select(*ACCEPTED_COLUMNS)


def accepted_stream(
    spark: SparkSession,
    source: str,
    registers: RawTables,
    typed: Sequence[str],
    raw: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed's accepted rows as a stream: ``typed`` columns as values, ``raw`` ones as delivered.

    Rows pass the schema, range, product and location checks of :func:`annotate_batch`.
    """
    schema = spark.read.parquet(source).schema
    stream = read_feed_stream(spark, source, schema, max_files_per_trigger)
    plan = SilverPlan(RawTables(stream, registers.products, registers.locations, registers.aliases),
                      materialize_crosswalk=False, spread_feed=False)
    rows = plan.fact_schema_annotated.withColumns({
        "_product_id": F.col(f"{V.TYPED}.product_id"),
        "_location_id": F.col(f"{V.TYPED}.location_id"),
    })
    rows = V.flag_key_present(rows, "_product_id", plan.products_typed, "product_id", "_has_product")
    rows = V.flag_key_present(rows, "_location_id", plan.silver_locations, "location_id", "_has_location")
    return V.keep_where(
        rows,
        F.col(V.SCHEMA_ERROR).isNull() & F.col(V.RANGE_ERROR).isNull() & F.col("_has_product") & F.col("_has_location"),
        [*[F.col(f"{V.TYPED}.{c}").alias(c) for c in typed], *[F.col(c) for c in raw]],
    )


def monthly_volume_stream(
    spark: SparkSession,
    source: str,
    registers: RawTables,
    checkpoint: str,
    totals_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps volume and rows per month and canonical bank."""
    accepted = accepted_stream(spark, source, registers, ("ano_mes", "financed_amount"), ("bank",), max_files_per_trigger)
    # State is kept per month and raw spelling, so no row is title-cased;
    # the spellings are conformed on the aggregated rows of each trigger.
    totals = accepted.groupBy("ano_mes", "bank").agg(
        F.sum("financed_amount").alias("financed_amount"),
        F.count(F.lit(1)).alias("rows"),
    )

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        canonical = canonicalize(batch, "bank", registers.aliases, "bank_canonical")
        (
            canonical.groupBy("ano_mes", F.col("bank_canonical").alias("bank"))
            .agg(F.sum("financed_amount").alias("financed_amount"), F.sum("rows").cast("bigint").alias("rows"))
            .write.mode("overwrite").parquet(totals_path)
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace_totals)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
