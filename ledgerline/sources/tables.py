"""Raw inputs of the warehouse: the contract feed and its registers.

Raw tables hold text exactly as delivered. They can be read from a folder of
Parquet tables (``<root>/<name>.parquet``) or of CSV files
(``<root>/<name>.csv``, a file or a folder of parts). CSV is read by header
name with type inference off, so reordered columns bind by name and ``007``
stays ``007``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.parse import STAGING_NULL_TOKENS, null_staging_tokens
from ..model import (
    ALIASES,
    FACT,
    FACT_PASSTHROUGH,
    FACT_SPEC,
    LOCATION_SPEC,
    LOCATIONS,
    PRODUCT_SPEC,
    PRODUCTS,
    SQL_REQUESTS,
)
from ..spec import TableSpec


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of a refresh. ``aliases`` may be absent."""

    fact: DataFrame
    products: DataFrame
    locations: DataFrame
    aliases: DataFrame | None = None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Read the contract feed and registers from a folder of Parquet tables."""
    return RawTables(
        fact=read_table(spark, root, FACT),
        products=read_table(spark, root, PRODUCTS),
        locations=read_table(spark, root, LOCATIONS),
        aliases=read_table(spark, root, ALIASES),
    )


def raw_state(spark: SparkSession, root: str) -> tuple:
    """Path, size and modification time of every file of the raw tables."""
    files = []
    for name in (FACT, PRODUCTS, LOCATIONS, ALIASES):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(files))


def read_sql_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the log of ad-hoc SQL requests."""
    return read_table(spark, root, SQL_REQUESTS)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header, every column as text.

    Doubled quotes inside quoted fields are unescaped (``"x""y"`` → ``x"y``);
    empty fields stay empty text rather than null so that staging decides.
    ``multi_line`` allows line breaks inside quoted fields; Spark then reads
    each file in one task, so leave it off for large files without them.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _with_loader_columns(feed: DataFrame) -> DataFrame:
    """Add what the loader notes about each record, where the feed lacks it: when
    its file arrived and the file's name."""
    noted = {"received_at": F.col("_metadata.file_modification_time"), "source_file": F.col("_metadata.file_name")}
    feed = feed.withColumns({c: v for c, v in noted.items() if c not in feed.columns})
    return feed.withColumn("received_at", F.col("received_at").try_cast("timestamp_ntz"))


def read_raw_csv(spark: SparkSession, root: str, multi_line: bool = False) -> RawTables:
    """The raw inputs of a refresh from a folder of CSV files; the alias table may be absent.

    Another absent table is read as one without columns, so that a refresh reports each of
    its declared columns as missing before it fails.
    """
    tables = ingest_csv_directory(
        spark, root, {FACT: FACT_SPEC, PRODUCTS: PRODUCT_SPEC, LOCATIONS: LOCATION_SPEC}, multi_line, allow_absent=True
    )
    try:
        aliases = read_csv_text(spark, f"{root.rstrip('/')}/{ALIASES}.csv", multi_line)
    except AnalysisException:
        aliases = None
    return RawTables(tables[FACT], tables[PRODUCTS], tables[LOCATIONS], aliases)


def ingest_csv_directory(
    spark: SparkSession, root: str, specs: dict[str, TableSpec], multi_line: bool = False, allow_absent: bool = False
) -> dict[str, DataFrame]:
    """Load ``<root>/<name>.csv`` for every table that has a spec, staged as text.

    Files without a spec are not read. A spec whose file is absent raises,
    naming the table, or with ``allow_absent`` gives a table without columns.
    """
    tables = {}
    for name in specs:
        path = f"{root.rstrip('/')}/{name}.csv"
        try:
            table = read_csv_text(spark, path, multi_line)
        except AnalysisException as exc:
            if allow_absent:
                tables[name] = spark.createDataFrame([], StructType([]))
                continue
            raise FileNotFoundError(f"raw table {name} not found at {path}") from exc
        if name == FACT:
            table = _with_loader_columns(table)
        tables[name] = stage_text(table, [c for c in table.columns if name != FACT or c not in FACT_PASSTHROUGH])
    return tables


def stage_text(df: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = STAGING_NULL_TOKENS) -> DataFrame:
    """Stage raw columns as text: exact null tokens become null, all other
    values are kept as written. Columns not listed pass through unchanged."""
    targets = set(columns if columns is not None else df.columns)
    return df.select(*[
        null_staging_tokens(F.col(c).cast("string"), tokens).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])
