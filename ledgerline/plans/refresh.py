"""Refresh jobs: bronze to silver, silver to gold, and both in sequence.

``silver_refresh`` writes the five silver tables, the quarantine of rejected
contract rows, this run's partition of the quality report and the quality
summary. ``gold_refresh`` reads the silver tables as stored, writes gold
and publishes the semantic view. ``full_refresh`` runs both and stops at
the first failure, leaving earlier output as written.

The quality report is computed from the stored quarantine and the small
silver dimensions, not from another pass over the raw feed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..execution import materialize
from ..functions.text import strip_whitespace
from ..model import BANKS, CATEGORIES, FACT, FACT_SPEC, LOCATIONS, PRODUCTS
from ..operators import report as R
from ..operators.mart import denormalize, publish_semantic_view
from ..operators.validate import SCHEMA_ERROR, TYPED
from ..sources.tables import RawTables
from ..sources.warehouse import (
    Warehouse,
    by_month,
    read_gold,
    read_silver,
    write_gold,
    write_run_partition,
    write_table,
)
from ..spec import TEXT
from .silver import SilverPlan

DEFAULT_HOME_BANK = "Banco Tucano"


class MissingColumnError(ValueError):
    """A declared column is absent from a raw table."""


@dataclass(frozen=True)
class SilverResult:
    """What a silver refresh stored, read back from the warehouse."""

    warehouse: Warehouse
    run_time: datetime

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        path = self.warehouse.silver(name)
        return read_silver(spark, path) if name == FACT else spark.read.parquet(path)

    def report(self, spark: SparkSession) -> DataFrame:
        """This run's quality report, columns in report order."""
        stamp = R.run_stamp(self.run_time)
        df = spark.read.parquet(self.warehouse.quality_report).where(F.col("execution_timestamp") == stamp)
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in R.REPORT_COLUMNS])

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.warehouse.quality_summary)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.warehouse.quarantine)


def _range_log_from_quarantine(quarantine: DataFrame) -> DataFrame:
    """Range violations rebuilt from quarantined raw rows: the rule's column
    is parsed again with its declared parser (only range rejections)."""
    rows = quarantine.where(F.col("stage") == "range")
    value = F.coalesce(*[
        F.when(F.col("coluna") == F.lit(c.name), c.parse(F.col(c.name), strip_whitespace(F.col(c.name))).cast("double"))
        for c in FACT_SPEC.columns if c.kind in ("integer", "number")
    ])
    return rows.select(
        F.lit(FACT).alias("tabela"), "coluna", "tipo_erro", value.cast("string").alias("valor_encontrado")
    )


def _schema_log_from_quarantine(quarantine: DataFrame) -> DataFrame:
    rows = quarantine.where(F.col("stage") == "schema")
    value = F.coalesce(*[F.when(F.col("coluna") == F.lit(c), F.col(c)) for c in FACT_SPEC.column_names])
    return rows.select(F.lit(FACT).alias("tabela"), "coluna", "tipo_erro", value.alias("valor_encontrado"))


def silver_refresh(
    spark: SparkSession,
    raw: RawTables,
    warehouse: Warehouse,
    run_time: datetime,
    known_banks: DataFrame | None = None,
) -> SilverResult:
    """Validate raw tables into silver and log every violation.

    ``known_banks``: members of an earlier refresh, which keep their names and ids.
    Raises :class:`MissingColumnError` after writing the report when a
    declared column is absent from its raw table.
    """
    plan = SilverPlan(raw, known_banks)
    missing = plan.missing_columns()
    if missing:
        # What can be checked without the absent columns is reported as well.
        logs = [R.missing_column_log(spark, missing), plan.type_violations, R.range_log(plan.range_violations)]
        report = R.quality_report(logs, run_time)
        write_run_partition(report, warehouse.quality_report, "execution_timestamp")
        stored = SilverResult(warehouse, run_time).report(spark)
        write_table(R.quality_summary(stored, run_time), warehouse.quality_summary)
        names = ", ".join(f"{t}.{c}" for t, c in missing)
        raise MissingColumnError(f"declared columns absent from raw tables: {names}")

    # The parsed, range-checked feed is used by both passes (distinct bank
    # spellings, then the key checks and the split). It is staged once on shared
    # storage, where each pass reads only the columns it needs and a lost
    # executor costs no parsing.
    plan.fact_schema_annotated = _staged(plan.fact_schema_annotated)
    return _write_silver(spark, plan, warehouse, run_time)


def _staged(annotated: DataFrame) -> DataFrame:
    """The annotated feed, stored; declared text is as delivered and is stored once."""
    texts = [c.name for c in FACT_SPEC.columns if c.kind == TEXT]
    stored = materialize(annotated.withColumn(TYPED, F.col(TYPED).dropFields(*texts)), "typed-feed")
    typed = [F.col(f"{TYPED}.{c}") if c not in texts else F.col(c).cast("string") for c in FACT_SPEC.column_names]
    return stored.withColumn(TYPED, F.struct(*[v.alias(c) for c, v in zip(FACT_SPEC.column_names, typed)]))


def _write_silver(spark: SparkSession, plan: SilverPlan, warehouse: Warehouse, run_time: datetime) -> SilverResult:
    # Small tables first: the registers and both dimensions; then the feed,
    # valid rows to silver and rejected rows to the quarantine.
    _write_together([
        (write_table, plan.dim_banks, warehouse.silver(BANKS)),
        (write_table, plan.dim_categoria, warehouse.silver(CATEGORIES)),
        (write_table, plan.silver_products, warehouse.silver(PRODUCTS)),
        (write_table, plan.silver_locations, warehouse.silver(LOCATIONS)),
    ])
    # The feed is checked against the members and locations as stored.
    plan.dim_banks = spark.read.parquet(warehouse.silver(BANKS))
    plan.silver_locations = spark.read.parquet(warehouse.silver(LOCATIONS))
    # A layer is stored by month, so that later layers can replace single months.
    fact = (write_table, plan.silver_fact) if warehouse.layer is None else (write_gold, by_month(plan.silver_fact))
    _write_together([
        (*fact, warehouse.silver(FACT)),
        (write_table, plan.rejected_contracts, warehouse.quarantine),
    ])

    quarantine = spark.read.parquet(warehouse.quarantine)
    fk_fact = quarantine.where(F.col("stage") == "key").groupBy("coluna").agg(
        F.count(F.lit(1)).alias("rows_dropped")
    ).select(F.lit(FACT).alias("tabela"), "coluna", F.lit("FK_NOT_FOUND").alias("tipo_erro"), "rows_dropped")
    fk_products = plan.category_orphans.agg(F.count(F.lit(1)).alias("rows_dropped")).where(
        F.col("rows_dropped") > 0
    ).select(
        F.lit(PRODUCTS).alias("tabela"), F.lit("dim_categoria_id").alias("coluna"),
        F.lit("FK_NOT_FOUND").alias("tipo_erro"), "rows_dropped",
    )
    register_schema = (
        _register_schema_log(plan.products_annotated, PRODUCTS)
        .unionByName(_register_schema_log(plan.locations_annotated, LOCATIONS))
    )
    logs = [
        _schema_log_from_quarantine(quarantine),
        register_schema,
        _range_log_from_quarantine(quarantine),
        plan.unmapped_banks,
        plan.unmapped_categories,
        R.foreign_key_log(fk_fact.unionByName(fk_products)),
    ]
    report = R.quality_report(logs, run_time)
    write_run_partition(report, warehouse.quality_report, "execution_timestamp")
    result = SilverResult(warehouse, run_time)
    write_table(R.quality_summary(result.report(spark), run_time), warehouse.quality_summary)
    return result


def _write_together(jobs: list[tuple[Callable, DataFrame, str]], workers: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs (plans are built
    before the threads start); the first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(lambda job: job[0](*job[1:]), jobs))


def _register_schema_log(annotated: DataFrame, table: str) -> DataFrame:
    err = F.col(SCHEMA_ERROR)
    return annotated.where(err.isNotNull()).select(
        F.lit(table).alias("tabela"),
        err["coluna"].alias("coluna"),
        err["tipo_erro"].alias("tipo_erro"),
        err["valor_encontrado"].alias("valor_encontrado"),
    )


def build_gold(
    spark: SparkSession, warehouse: Warehouse, home_bank: str = DEFAULT_HOME_BANK, gather_months: bool = True
) -> DataFrame:
    """Gold as a lazy plan over the stored silver tables. Months are gathered for
    writing before the joins, while a contract's row is still narrow."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(warehouse.silver(name))

    fact = read_silver(spark, warehouse.silver(FACT))
    return denormalize(
        by_month(fact) if gather_months else fact, read(PRODUCTS), read(LOCATIONS), read(BANKS), read(CATEGORIES), home_bank
    )


def gold_refresh(
    spark: SparkSession,
    warehouse: Warehouse,
    home_bank: str = DEFAULT_HOME_BANK,
    partition_by_month: bool = True,
) -> DataFrame:
    """Replace gold from stored silver, publish the semantic view and
    return gold as stored."""
    write_gold(build_gold(spark, warehouse, home_bank, partition_by_month), warehouse.gold, partition_by_month)
    gold = read_gold(spark, warehouse.gold)
    publish_semantic_view(gold)
    return gold


def full_refresh(
    spark: SparkSession,
    raw: RawTables,
    warehouse: Warehouse,
    run_time: datetime,
    home_bank: str = DEFAULT_HOME_BANK,
    partition_by_month: bool = True,
) -> DataFrame:
    """Silver refresh, then gold refresh on what it stored. A silver
    failure propagates before gold is touched."""
    silver_refresh(spark, raw, warehouse, run_time)
    return gold_refresh(spark, warehouse, home_bank, partition_by_month)
