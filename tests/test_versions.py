"""A versioned warehouse over its life: deliveries, a failure, a withdrawal, the way back."""

from __future__ import annotations

import datetime
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import duckdb_rows, mismatches
from ledgerline.model import BANKS, FACT
from ledgerline.plans import deliveries as D
from ledgerline.plans import queries as Q
from ledgerline.plans import reference_sql as ref
from ledgerline.sources import VersionedWarehouse, read_raw_tables
from ledgerline.sources.versions import GOLD, QUARANTINE, Part, VersionConflictError

RUN = datetime.datetime(2027, 1, 9, 10, 0, 0)
HOME = "Banco Tucano"


def stored(folder):
    """Every file below a folder with its time of change."""
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_deliveries_come_fail_and_go(spark, data_dir, scratch):
    raw, warehouse = read_raw_tables(spark, f"{data_dir}/sf0.001"), VersionedWarehouse(scratch)
    last_file = raw.fact.agg(F.max("source_file")).first()[0]
    later = F.col("source_file") >= last_file[:14]
    first = D.refresh_all(spark, replace(raw, fact=raw.fact.where(~later)), warehouse, RUN, HOME)
    before, files = Counter(warehouse.gold(spark).collect()), stored(f"{scratch}/gold")

    # The second delivery adds its rows and leaves every stored file as it is.
    delivery = replace(raw, fact=raw.fact.where(later))
    second = D.add_delivery(spark, delivery, warehouse, RUN + datetime.timedelta(days=1), HOME)
    after = Counter(warehouse.gold(spark).collect())
    assert second.number == 2 and before < after and files.items() <= stored(f"{scratch}/gold").items()
    accounted = warehouse.silver(spark, second, FACT).count() + warehouse.read(spark, second, QUARANTINE).count()
    assert accounted == raw.fact.count()
    stamps = {p.name for p in Path(f"{scratch}/silver/quality_report").glob("execution_timestamp=*")}
    assert stamps == {"execution_timestamp=20270109_100000", "execution_timestamp=20270110_100000"}
    # The same records in another order are the same delivery.
    again = replace(raw, fact=delivery.fact.orderBy("contract_id"))
    assert D.add_delivery(spark, again, warehouse, RUN + datetime.timedelta(days=2), HOME) == second

    # A refresh that fails after writing some of its tables publishes nothing.
    broken = replace(raw, locations=raw.locations.withColumn("location_name", F.raise_error(F.lit("unreadable")).cast("string")))
    with pytest.raises(PySparkException):
        D.refresh_all(spark, broken, warehouse, RUN, HOME)
    assert len(list(Path(f"{scratch}/silver/{BANKS}").glob("layer=*"))) == 3
    assert warehouse.current(spark) == second and Counter(warehouse.gold(spark).collect()) == after

    # Withdrawing the second delivery's files restores the rows before it.
    third = D.withdraw_files(spark, warehouse, last_file[:14], RUN + datetime.timedelta(days=3), HOME)
    assert Counter(warehouse.gold(spark).collect()) == before
    log = spark.read.parquet(f"{scratch}/silver/withdrawn_files")
    assert log.agg(F.sum("silver_records") + F.sum("quarantined_records")).first()[0] == delivery.fact.count()
    assert D.withdraw_files(spark, warehouse, last_file[:14], RUN, HOME) == third

    # Going back computes nothing, and a refresh based on an outdated version is refused.
    files = stored(scratch)
    assert warehouse.restore(spark, second.number).tables == second.tables and stored(scratch) == files
    assert Counter(warehouse.gold(spark).collect()) == after
    with pytest.raises(VersionConflictError):
        warehouse.publish(spark, first, first.tables, ())


def test_an_unfinished_version_file_is_passed_over(spark, scratch):
    warehouse = VersionedWarehouse(scratch)
    assert warehouse.current(spark).number == 0
    made = warehouse.publish(spark, warehouse.current(spark), {GOLD: (Part("a", ("2024-01-01",)),)}, ("1:2",))
    Path(f"{scratch}/versions/00000002.json").write_text('{"number": 2, "tab')
    assert warehouse.current(spark) == made
    assert warehouse.publish(spark, made, made.tables, ()).number == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_withdraw_delivery_matches_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    cols, expected = duckdb_rows(root, ref.WITHDRAW_DELIVERY_SQL)
    result = Q.withdraw_delivery(spark, root)
    assert result.columns == cols and not mismatches([tuple(r) for r in result.collect()], expected)
