"""Quality report of one silver run and its summaries.

The report is a log with one record per violation: schema and range
rejections (one per row), unmapped dimension names (one per distinct name),
foreign keys that dropped rows (one per key) and absent declared columns
(one per column). Every record carries the run time and its stamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import SEVERITY

REPORT_COLUMNS = (
    ("tabela", "string"),
    ("coluna", "string"),
    ("tipo_erro", "string"),
    ("valor_encontrado", "string"),
    ("descricao", "string"),
    ("data_processamento", "timestamp_ntz"),
    ("execution_timestamp", "string"),
)

_LOG_SCHEMA = "tabela string, coluna string, tipo_erro string, valor_encontrado string"

# Description written beside each error type.
_DESCRIPTIONS = {
    "MISSING_COLUMN": "declared column is absent from the table",
    "NOT_NULL_VIOLATION": "required value is missing",
    "TYPE_CAST_ERROR": "value does not parse as the declared type",
    "MIN_VIOLATION": "value is below the allowed minimum",
    "MAX_VIOLATION": "value is above the allowed maximum",
    "DIMENSION_NOT_FOUND": "canonical name matches no dimension member",
    "FK_NOT_FOUND": "key has no match in the parent table; rows were dropped",
}


def run_stamp(run_time: datetime) -> str:
    """The run's stamp, ``yyyyMMdd_HHmmss``."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _LOG_SCHEMA)


def missing_column_log(spark: SparkSession, missing: Sequence[tuple[str, str]]) -> DataFrame:
    """One ``MISSING_COLUMN`` record per (table, column) absent."""
    rows = [(t, c, "MISSING_COLUMN", None) for t, c in missing]
    return spark.createDataFrame(rows, _LOG_SCHEMA)


def range_log(range_violations: DataFrame) -> DataFrame:
    """Range violations as log records; the offending typed value as text."""
    return range_violations.select(
        "tabela", "coluna", "tipo_erro", F.col("valor").cast("string").alias("valor_encontrado")
    )


def foreign_key_log(fk_report: DataFrame) -> DataFrame:
    """One record per foreign key that dropped rows; no single offending value."""
    return fk_report.select("tabela", "coluna", "tipo_erro", F.lit(None).cast("string").alias("valor_encontrado"))


def quality_report(logs: Sequence[DataFrame], run_time: datetime) -> DataFrame:
    """Concatenate violation logs (repeats kept) and stamp them with the run.

    An empty run keeps the seven report columns.
    """
    combined = logs[0]
    for log in logs[1:]:
        combined = combined.unionByName(log)
    description = F.coalesce(
        F.create_map(*[F.lit(x) for kv in _DESCRIPTIONS.items() for x in kv])[F.col("tipo_erro")],
        F.lit("violation"),
    )
    return combined.select(
        "tabela",
        "coluna",
        "tipo_erro",
        "valor_encontrado",
        description.alias("descricao"),
        F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("data_processamento"),
        F.lit(run_stamp(run_time)).alias("execution_timestamp"),
    )


def errors_by_type(report: DataFrame) -> DataFrame:
    """Violations per error type."""
    return report.groupBy("tipo_erro").agg(F.count(F.lit(1)).alias("count"))


def errors_by_table(report: DataFrame) -> DataFrame:
    """Violations per table."""
    return report.groupBy("tabela").agg(F.count(F.lit(1)).alias("count"))


def quality_summary(report: DataFrame, run_time: datetime) -> DataFrame:
    """Long metric rows: total, tables affected, per type, per table.

    A clean run gives only the first two metrics, both 0.
    """
    stamp = F.lit(run_stamp(run_time))
    totals = report.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("tabela").alias("tables"),
    )
    head = totals.select(
        F.inline(F.array(
            F.struct(F.lit("Total de Erros").alias("metric"), F.col("total").cast("bigint").alias("valor")),
            F.struct(F.lit("Tabelas com Erros").alias("metric"), F.col("tables").cast("bigint").alias("valor")),
        ))
    )
    per_type = errors_by_type(report).select(
        F.concat(F.lit("Erros "), F.col("tipo_erro")).alias("metric"), F.col("count").alias("valor")
    )
    per_table = errors_by_table(report).select(
        F.concat(F.col("tabela"), F.lit(" - Erros")).alias("metric"), F.col("count").alias("valor")
    )
    return head.unionByName(per_type).unionByName(per_table).withColumn("timestamp", stamp)


def quality_summary_wide(summary: DataFrame) -> DataFrame:
    """The summary as one row: one column per metric, plus ``Timestamp``.

    The metric names become columns, so they are listed first (a handful of
    rows) and passed to ``pivot``.
    """
    names = [r["metric"] for r in summary.select("metric").distinct().collect()]
    return (
        summary.groupBy(F.col("timestamp").alias("Timestamp"))
        .pivot("metric", names)
        .agg(F.first("valor"))
    )


def error_severity(report: DataFrame) -> DataFrame:
    """Violations per type with the type's severity."""
    severity = F.create_map(*[F.lit(x) for kv in SEVERITY.items() for x in kv])
    return errors_by_type(report).select(
        "tipo_erro", severity[F.col("tipo_erro")].alias("severity"), "count"
    )


def stage_row_counts(
    table: str,
    annotated: DataFrame,
    stage_col: str = "stage",
) -> DataFrame:
    """Rows read, rejected per stage and kept, for one table whose rows
    carry their rejection stage ('schema', 'range' or 'key'; null if kept)."""
    stage = F.col(stage_col)
    return annotated.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(stage == "schema").alias("rejected_schema"),
        F.count_if(stage == "range").alias("rejected_range"),
        F.count_if(stage == "key").alias("rejected_key"),
        F.count_if(stage.isNull()).alias("rows_out"),
    ).select(F.lit(table).alias("tabela"), "*")
