"""Streaming validation resumes after a stop without losing or repeating rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.silver import SilverPlan
from ledgerline.sources.tables import RawTables, read_raw_tables
from ledgerline.streaming.corrections import changed_versions
from ledgerline.streaming import CORRECTION_SCHEMA, StreamPaths, corrections_stream, monthly_volume_stream, read_accepted, validate_stream


def _land(raw_fact, landing: str, parts: list[int]) -> None:
    """Deliver the feed as files, one per arrival slice (by row position)."""
    indexed = raw_fact.withColumn("_slice", F.pmod(F.xxhash64("received_at", "contract_id", "source_file"), F.lit(3)))
    for p in parts:
        indexed.where(F.col("_slice") == p).drop("_slice").coalesce(1).write.mode("append").parquet(landing)


def test_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch}/landing"
    paths = StreamPaths(f"{scratch}/ck", f"{scratch}/silver", f"{scratch}/quarantine")
    _land(raw.fact, landing, [0])
    validate_stream(spark, landing, raw, paths, max_files_per_trigger=1).awaitTermination()
    first = read_accepted(spark, paths.silver).count()
    _land(raw.fact, landing, [1, 2])
    validate_stream(spark, landing, raw, paths, max_files_per_trigger=1).awaitTermination()
    accepted = read_accepted(spark, paths.silver)
    rejected = spark.read.parquet(paths.quarantine)
    assert 0 < first < accepted.count()
    assert accepted.count() + rejected.count() == raw.fact.count()

    plan = SilverPlan(RawTables(raw.fact, raw.products, raw.locations, raw.aliases))
    expected = plan.fact_annotated.where(
        F.col("stage").isNull() | ((F.col("stage") == "key") & (F.col("coluna") == "dim_banks_id"))
    ).count()
    assert accepted.count() == expected


def test_monthly_volume_counts_each_row_once_across_restarts(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch}/landing"
    _land(raw.fact, landing, [0, 1])
    monthly_volume_stream(spark, landing, raw, f"{scratch}/ck", f"{scratch}/totals", max_files_per_trigger=1).awaitTermination()
    _land(raw.fact, landing, [2])
    monthly_volume_stream(spark, landing, raw, f"{scratch}/ck", f"{scratch}/totals", max_files_per_trigger=1).awaitTermination()
    totals = spark.read.parquet(f"{scratch}/totals")
    paths = StreamPaths(f"{scratch}/ck2", f"{scratch}/silver", f"{scratch}/quarantine")
    validate_stream(spark, landing, raw, paths).awaitTermination()
    accepted = read_accepted(spark, paths.silver)
    assert totals.agg(F.sum("rows")).first()[0] == accepted.count()
    per_month = {(r["ano_mes"], r["bank"]): r["n"] for r in accepted.groupBy("ano_mes", "bank").agg(F.count("*").alias("n")).collect()}
    assert {(r["ano_mes"], r["bank"]): r["rows"] for r in totals.collect()} == per_month


def test_corrections_are_reported_once_across_restarts(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    base = raw.fact.where("contract_id is not null").join(raw.products.select("product_id"), "product_id", "left_semi")
    paths = StreamPaths(f"{scratch}/ck0", f"{scratch}/silver", f"{scratch}/quarantine")
    base.coalesce(1).write.parquet(f"{scratch}/all")
    validate_stream(spark, f"{scratch}/all", raw, paths).awaitTermination()
    good = read_accepted(spark, paths.silver).select("contract_id", "received_at").limit(1).first()
    row = base.where((F.col("contract_id") == good.contract_id) & (F.col("received_at") == F.lit(good.received_at))).limit(1)
    row = spark.createDataFrame(row.collect(), row.schema)

    def deliver(day: int, balance: str, dpd: str) -> None:
        sent = row.withColumns({
            "contract_id": F.lit("re-sent"), "received_at": F.lit(f"2031-01-{day:02d} 08:00:00").cast("timestamp_ntz"),
            "outstanding_balance": F.lit(balance), "dpd": F.lit(dpd), "risk_score": F.lit("0.5"),
        })
        sent.select(*raw.fact.columns).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def follow() -> list[tuple]:
        corrections_stream(spark, f"{scratch}/landing", raw, f"{scratch}/ck", f"{scratch}/corrections").awaitTermination()
        found = spark.read.schema(CORRECTION_SCHEMA).parquet(f"{scratch}/corrections").orderBy("received_at").collect()
        return [(r.received_at.day, r.outstanding_balance, r.dpd, r.previous_balance, r.previous_dpd) for r in found]

    deliver(1, "100", "0")
    assert follow() == []
    deliver(3, "90", "0")
    deliver(2, "100.0", "0")
    assert follow() == [(3, 90.0, 0, 100.0, 0)]
    deliver(4, "90", "0")
    deliver(5, "90", "31")
    assert follow() == [(3, 90.0, 0, 100.0, 0), (5, 90.0, 31, 90.0, 0)]
    assert len(follow()) == 2


def test_changed_versions_need_no_python_worker(spark):
    rows = [("a", 1, 10.0), ("a", 3, 12.0), ("a", 2, 10.0), ("b", 1, 5.0), ("c", 2, 7.0), ("c", 1, 8.0)]
    accepted = spark.createDataFrame(rows, "contract_id string, day int, outstanding_balance double").selectExpr(
        "contract_id", "date'2024-01-01' AS ano_mes", "make_timestamp_ntz(2024, 2, day, 0, 0, 0) AS received_at",
        "outstanding_balance", "0L AS dpd", "0.5D AS risk_score",
    )
    changes = changed_versions(accepted)
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()
    found = [(r.contract_id, r.received_at.day, r.outstanding_balance, r.previous_balance) for r in changes.collect()]
    assert sorted(found) == [("a", 3, 12.0, 10.0), ("c", 2, 7.0, 8.0)]
