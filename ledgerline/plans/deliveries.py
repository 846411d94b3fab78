"""Changes to a versioned warehouse: deliveries come in, are repaired and go out.

Each job reads the current version, writes only what it adds or replaces into a new
layer, and publishes the new set of tables at the end. Until then, and if it fails,
readers see the version before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BANKS, CATEGORIES, FACT, LOCATIONS, PRODUCTS
from ..operators.mart import denormalize
from ..operators.report import run_stamp
from ..sources.tables import RawTables
from ..sources.versions import GOLD, QUARANTINE, SILVER_FACT, VERSIONED_TABLES, Part, Version, VersionedWarehouse
from ..sources.warehouse import by_month, write_gold, write_run_partition, write_table
from . import refresh as J
from .silver import FACT_RAW_COLUMNS

# Tables that each refresh stores whole.
REGISTERS = tuple(f"silver/{t}" for t in (PRODUCTS, LOCATIONS, BANKS, CATEGORIES))


def delivery_key(feed: DataFrame) -> str:
    """What tells a delivery from others: the number of its records and a sum over
    hashes of their content, whatever their order."""
    content = F.xxhash64(*[F.col(c) for c in sorted(feed.columns)]).cast("decimal(38,0)")
    n, total = feed.agg(F.count(F.lit(1)), F.sum(content)).first()
    return f"{n}:{total}"


def refresh_all(spark: SparkSession, raw: RawTables, warehouse: VersionedWarehouse, run_time: datetime, home_bank: str) -> Version:
    """A full refresh from raw tables, as a new version that replaces all tables."""
    base, layer = warehouse.current(spark), warehouse.new_layer(run_time)
    J.silver_refresh(spark, raw, layer, run_time)
    write_gold(J.build_gold(spark, layer, home_bank), layer.gold)
    tables = {table: (Part(layer.layer),) for table in VERSIONED_TABLES}
    return warehouse.publish(spark, base, tables, (delivery_key(raw.fact),))


def add_delivery(spark: SparkSession, raw: RawTables, warehouse: VersionedWarehouse, run_time: datetime, home_bank: str) -> Version:
    """Add the contract records of ``raw.fact`` to silver and gold; nothing stored before
    is read again or rewritten, except for the bank members.

    The records pass the checks of a full refresh. Bank members keep their names and ids;
    new match keys get members numbered after them. The registers must be those of the
    last refresh: if they changed, use :func:`replay_rejected` or a full refresh. A
    delivery that the current version holds already changes nothing.
    """
    base, key = warehouse.current(spark), delivery_key(raw.fact)
    if key in base.deliveries:
        return base
    layer = warehouse.new_layer(run_time)
    J.silver_refresh(spark, raw, layer, run_time, warehouse.silver(spark, base, BANKS))
    write_gold(J.build_gold(spark, layer, home_bank), layer.gold)
    added = Part(layer.layer)
    tables = {t: (added,) if t in REGISTERS else (*base.tables[t], added) for t in VERSIONED_TABLES}
    return warehouse.publish(spark, base, tables, (*base.deliveries, key))


def replay_rejected(
    spark: SparkSession, registers: RawTables, warehouse: VersionedWarehouse, run_time: datetime, home_bank: str
) -> Version:
    """Check the quarantined records again after the product or location register changed.

    ``registers`` holds the new registers and the aliases; its feed is not read. Records
    that pass now move from the quarantine to silver, the others stay with the first
    failure they have now. Gold is rebuilt from silver, because rows already there may name
    a register row that changed.
    """
    base, layer = warehouse.current(spark), warehouse.new_layer(run_time)
    waiting = warehouse.read(spark, base, QUARANTINE).select(*FACT_RAW_COLUMNS)
    raw = RawTables(waiting, registers.products, registers.locations, registers.aliases)
    J.silver_refresh(spark, raw, layer, run_time, warehouse.silver(spark, base, BANKS))
    new = Part(layer.layer)
    tables = {t: (new,) for t in VERSIONED_TABLES} | {SILVER_FACT: (*base.tables[SILVER_FACT], new)}
    write_gold(_gold(spark, warehouse, Version(0, tables), home_bank), layer.gold)
    return warehouse.publish(spark, base, tables, base.deliveries)


def withdraw_files(
    spark: SparkSession, warehouse: VersionedWarehouse, file_prefix: str, run_time: datetime, home_bank: str
) -> Version:
    """Remove every record that came in files whose name starts with ``file_prefix``.

    Only the months that these records name are rewritten, in silver and gold, and the
    quarantine. Each withdrawn file is logged with the number of its records in the table
    ``silver/withdrawn_files``, a partition per run. Bank members stay. Without such
    records nothing changes.
    """
    base, layer = warehouse.current(spark), warehouse.new_layer(run_time)
    fact, quarantine = warehouse.silver(spark, base, FACT), warehouse.read(spark, base, QUARANTINE)
    gone = F.coalesce(F.startswith("source_file", F.lit(file_prefix)), F.lit(False))
    log = (
        fact.where(gone).select("source_file", F.lit(1).alias("silver"), F.lit(0).alias("quarantine"))
        .unionByName(quarantine.where(gone).select("source_file", F.lit(0).alias("silver"), F.lit(1).alias("quarantine")))
        .groupBy("source_file")
        .agg(F.sum("silver").alias("silver_records"), F.sum("quarantine").alias("quarantined_records"))
        .withColumn("execution_timestamp", F.lit(run_stamp(run_time)))
    )
    # One row per month at most.
    months = [r[0] for r in fact.where(gone).select("ano_mes").distinct().orderBy("ano_mes").collect()]
    if not months and quarantine.where(gone).isEmpty():
        return base
    write_run_partition(log, f"{warehouse.root}/silver/withdrawn_files", "execution_timestamp")
    new, tables = Part(layer.layer), dict(base.tables)
    write_table(quarantine.where(~gone), layer.quarantine)
    tables[QUARANTINE] = (new,)
    if months:
        write_gold(by_month(fact.where(F.col("ano_mes").isin(months) & ~gone)), layer.silver(FACT))
        stays = _gold(spark, warehouse, Version(0, tables | {SILVER_FACT: (new,)}), home_bank)
        write_gold(stays, layer.gold)
        names = {m.isoformat() for m in months}
        for table in (SILVER_FACT, GOLD):
            older = [Part(p.layer, tuple(sorted({*p.replaced_months, *names}))) for p in base.tables[table]]
            tables[table] = (*older, new)
    return warehouse.publish(spark, base, tables, base.deliveries)


def _gold(spark: SparkSession, warehouse: VersionedWarehouse, version: Version, home_bank: str) -> DataFrame:
    silver = [warehouse.silver(spark, version, t) for t in (FACT, PRODUCTS, LOCATIONS, BANKS, CATEGORIES)]
    return denormalize(by_month(silver[0]), *silver[1:], home_bank)
