"""Sources and sinks: raw text tables in, Parquet layers out."""

from .tables import (
    RawTables,
    ingest_csv_directory,
    read_csv_text,
    read_raw_csv,
    read_raw_tables,
    read_sql_requests,
    read_table,
    stage_text,
)
from .versions import VersionedWarehouse
from .warehouse import Warehouse, read_gold, register_staging_views, write_gold, write_run_partition, write_table

__all__ = [
    "RawTables",
    "VersionedWarehouse",
    "Warehouse",
    "ingest_csv_directory",
    "read_csv_text",
    "read_raw_csv",
    "read_gold",
    "read_raw_tables",
    "read_sql_requests",
    "read_table",
    "register_staging_views",
    "stage_text",
    "write_gold",
    "write_run_partition",
    "write_table",
]
