"""Folder layout of the silver, gold and quality layers, and their writers.

Every table is a Parquet folder. Silver tables and gold are replaced on each
refresh; the quality report keeps one partition per run; the quarantine of
rejected contract rows is replaced with silver.

A warehouse may keep several *layers*, each a folder ``layer=<name>`` inside
every table. :mod:`ledgerline.sources.versions` says which layers readers see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import GOLD_COLUMNS, SILVER_COLUMNS

GOLD = "gold/gold_fato_contratos_detalhada"
QUARANTINE = "quarantine/fato_contratos"


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse rooted at ``root`` (any Hadoop-compatible URI),
    or of one layer of it."""

    root: str
    layer: str | None = None

    def table(self, name: str) -> str:
        """The folder of a table, ``silver/dim_banks`` for instance."""
        return f"{self.root}/{name}" if self.layer is None else f"{self.root}/{name}/layer={self.layer}"

    def silver(self, table: str) -> str:
        return self.table(f"silver/{table}")

    @property
    def gold(self) -> str:
        return self.table(GOLD)

    def mart(self, table: str) -> str:
        """A small table derived from gold."""
        return self.table(f"marts/{table}")

    @property
    def quality_report(self) -> str:
        return f"{self.root}/silver/quality_report"

    @property
    def quality_summary(self) -> str:
        return f"{self.root}/silver/quality_summary"

    @property
    def quarantine(self) -> str:
        return self.table(QUARANTINE)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_run_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` into its own partition(s) of ``path``, keeping the others.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``, so rerunning one run stamp replaces that run alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def by_month(df: DataFrame) -> DataFrame:
    """Gather the rows of each month; adaptive execution splits a month that carries many."""
    return df.hint("rebalance", "ano_mes")


def write_gold(df: DataFrame, path: str, partition_by_month: bool = True) -> None:
    """Replace gold, or another table of contract rows. With
    ``partition_by_month`` the table is split into one folder per month, so
    month filters prune files; ``df`` then has its rows gathered :func:`by_month`,
    or each task writes a small file for every month."""
    if partition_by_month:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("ano_mes")
            .parquet(path)
        )
    else:
        df.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver contracts, stored by month or not, with their columns in order."""
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in SILVER_COLUMNS)).parquet(path).select(*[c for c, _ in SILVER_COLUMNS])


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read gold with its columns in published order (a partition column is
    read back last, so the order is restored)."""
    return spark.read.parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in GOLD_COLUMNS])


def register_staging_views(spark: SparkSession, warehouse: Warehouse, tables: tuple[str, ...]) -> list[str]:
    """Expose each stored silver table as a temporary view ``stg_<name>``;
    quality tables are left out. Returns the view names."""
    names = []
    for table in tables:
        if "quality" in table:
            continue
        name = f"stg_{table}"
        spark.read.parquet(warehouse.silver(table)).createOrReplaceTempView(name)
        names.append(name)
    return names
