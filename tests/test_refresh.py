"""Refresh jobs end to end on the odd tables: layers written, reruns stable,
a missing declared column reported before failing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.model import BANKS, CATEGORIES, FACT, LOCATIONS, PRODUCTS
from ledgerline.plans import refresh as J
from ledgerline.sources.tables import RawTables, read_raw_tables
from ledgerline.sources.warehouse import Warehouse

RUN = datetime.datetime(2027, 1, 9, 10, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_refresh_writes_every_layer_and_reruns_identically(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    first, second = Warehouse(f"{scratch}/a"), Warehouse(f"{scratch}/b")
    gold_a = J.full_refresh(spark, raw, first, RUN)
    gold_b = J.full_refresh(spark, raw, second, RUN)
    assert _rows(gold_a) == _rows(gold_b)
    for table in (FACT, PRODUCTS, LOCATIONS, BANKS, CATEGORIES):
        assert _rows(spark.read.parquet(first.silver(table))) == _rows(spark.read.parquet(second.silver(table)))
    silver = spark.read.parquet(first.silver(FACT)).count()
    quarantine = spark.read.parquet(first.quarantine).count()
    assert silver + quarantine == raw.fact.count()
    report = J.SilverResult(first, RUN).report(spark)
    assert report.where(F.col("execution_timestamp") == "20270109_100000").count() == report.count() > 0
    assert spark.table("ai_contratos").count() == gold_a.count()


def test_report_keeps_earlier_runs(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    wh = Warehouse(f"{scratch}/wh")
    J.silver_refresh(spark, raw, wh, RUN)
    J.silver_refresh(spark, raw, wh, RUN + datetime.timedelta(hours=1))
    stamps = {r[0] for r in spark.read.parquet(wh.quality_report).select("execution_timestamp").distinct().collect()}
    assert stamps == {"20270109_100000", "20270109_110000"}


def test_missing_column_writes_report_then_fails(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    broken = RawTables(raw.fact.drop("units"), raw.products, raw.locations, raw.aliases)
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(J.MissingColumnError, match="units"):
        J.silver_refresh(spark, broken, wh, RUN)
    report = [(r["tabela"], r["coluna"], r["tipo_erro"]) for r in J.SilverResult(wh, RUN).report(spark).collect()]
    absent = [r for r in report if r[2] == "MISSING_COLUMN"]
    assert absent == [("fato_contratos", "units", "MISSING_COLUMN")]
    # The other columns are checked all the same.
    assert {r[2] for r in report} >= {"NOT_NULL_VIOLATION", "TYPE_CAST_ERROR", "MIN_VIOLATION"}
    assert not [r for r in report if r[1] == "units" and r not in absent]


def test_clean_run_summary_has_two_zero_metrics(spark):
    from ledgerline.operators import report as R

    empty = R.quality_report([R.empty_log(spark)], RUN)
    assert len(empty.columns) == 7 and empty.count() == 0
    rows = {r["metric"]: r["valor"] for r in R.quality_summary(empty, RUN).collect()}
    assert rows == {"Total de Erros": 0, "Tabelas com Erros": 0}


def test_wide_summary_has_one_column_per_metric(spark):
    from ledgerline.operators import report as R

    log = spark.createDataFrame(
        [("fato_contratos", "units", "MIN_VIOLATION", "-1"), ("dim_produto", "category", "DIMENSION_NOT_FOUND", "X")],
        "tabela string, coluna string, tipo_erro string, valor_encontrado string",
    )
    wide = R.quality_summary_wide(R.quality_summary(R.quality_report([log], RUN), RUN)).first().asDict()
    assert wide["Total de Erros"] == 2 and wide["Tabelas com Erros"] == 2
    assert wide["Erros MIN_VIOLATION"] == 1 and wide["dim_produto - Erros"] == 1
    assert wide["Timestamp"] == "20270109_100000"


def test_csv_feed_without_loader_columns_reaches_gold(spark, data_dir, scratch):
    from ledgerline.sources import read_raw_csv

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    for name, table in ((FACT, raw.fact.drop("received_at", "source_file").limit(300)), (PRODUCTS, raw.products), (LOCATIONS, raw.locations), ("bank_aliases", raw.aliases)):
        table.write.option("header", True).option("escape", '"').csv(f"{scratch}/{name}.csv")
    wh = Warehouse(f"{scratch}/wh")
    gold = J.full_refresh(spark, read_raw_csv(spark, scratch, multi_line=True), wh, RUN)
    assert gold.count() > 0
    assert spark.read.parquet(wh.silver(FACT)).where("source_file is null or received_at is null").count() == 0


@pytest.mark.parametrize("absent", [FACT, LOCATIONS])
def test_absent_csv_table_is_reported_before_the_refresh_fails(spark, data_dir, scratch, absent):
    from ledgerline.sources import read_raw_csv

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    for name, table in ((FACT, raw.fact.limit(50)), (PRODUCTS, raw.products), (LOCATIONS, raw.locations)):
        if name != absent:
            table.write.option("header", True).option("escape", '"').csv(f"{scratch}/{name}.csv")
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(J.MissingColumnError, match=absent):
        J.silver_refresh(spark, read_raw_csv(spark, scratch), wh, RUN)
    missing = J.SilverResult(wh, RUN).report(spark).where("tipo_erro = 'MISSING_COLUMN'")
    assert {r["tabela"] for r in missing.collect()} == {absent} and missing.count() == (11 if absent == FACT else 4)


def test_error_severity_grades_each_type(spark):
    from ledgerline.operators import report as R

    log = [("t", "c", kind, None) for kind in ("MISSING_COLUMN", "NOT_NULL_VIOLATION", "NOT_NULL_VIOLATION", "FK_NOT_FOUND")]
    report = spark.createDataFrame(log, "tabela string, coluna string, tipo_erro string, valor_encontrado string")
    assert sorted(tuple(r) for r in R.error_severity(report).collect()) == [
        ("FK_NOT_FOUND", "high", 1), ("MISSING_COLUMN", "critical", 1), ("NOT_NULL_VIOLATION", "critical", 2),
    ]


def test_changed_feed_is_refreshed_again(spark, data_dir, scratch):
    from ledgerline.plans import queries as Q

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    for name, table in ((FACT, raw.fact.limit(200)), (PRODUCTS, raw.products), (LOCATIONS, raw.locations), ("bank_aliases", raw.aliases)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    first = Q.refreshed_warehouse(spark, scratch)
    assert Q.refreshed_warehouse(spark, scratch) is first
    before = Q.gold(spark, scratch).count()
    raw.fact.limit(600).write.mode("append").parquet(f"{scratch}/{FACT}.parquet")
    assert Q.gold(spark, scratch).count() > before


def test_gold_is_replaced_under_dynamic_overwrite(spark, scratch):
    from ledgerline.sources import write_gold

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for month in ("2024-01-01", "2024-02-01"):
            write_gold(spark.createDataFrame([(month, 1)], "ano_mes string, x int"), f"{scratch}/gold")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{scratch}/gold").count() == 1


def test_run_time_ignores_the_session_time_zone(spark):
    from ledgerline.operators import report as R

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        log = spark.createDataFrame([("t", "c", "MIN_VIOLATION", "-1")], "tabela string, coluna string, tipo_erro string, valor_encontrado string")
        assert R.quality_report([log], RUN).first()["data_processamento"] == RUN
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
