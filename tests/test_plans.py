"""Physical plans: no Python evaluation, predicates and pruning reach the scan."""

from __future__ import annotations

import pytest

from ledgerline.execution import spread
from ledgerline.model import PRODUCT_SPEC
from ledgerline.operators.validate import enforce_schema
from ledgerline.plans import queries as q


@pytest.fixture()
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [
    "typed_contracts", "bank_dimension", "type_violations", "total_volume", "volume_by_month",
    "rank_locations", "column_profile", "adhoc_product_leader", "screen_sql_requests",
])
def test_no_python_evaluation(spark, data_dir, plan_of, name):
    plan = plan_of(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_predicates_reach_the_scan(spark, data_dir, plan_of):
    plan = plan_of(q.slice_filter(spark, f"{data_dir}/sf0.001"))
    scan = plan[plan.index("Scan parquet"):]
    assert "In(bank_name" in scan and "In(location_name" in scan


def test_kpi_reads_only_its_columns(spark, data_dir, plan_of):
    plan = plan_of(q.total_volume(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<financed_amount:double>" in plan


def test_gold_joins_broadcast_their_lookups(spark, data_dir, plan_of):
    from ledgerline.plans import refresh as J

    plan = plan_of(J.build_gold(spark, q.refreshed_warehouse(spark, f"{data_dir}/sf0.001")))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in tree


def test_gold_rows_are_gathered_by_month_before_they_are_widened(spark, data_dir, plan_of):
    from ledgerline.plans import refresh as J

    tree = plan_of(J.build_gold(spark, q.refreshed_warehouse(spark, f"{data_dir}/sf0.001"))).split("\n\n")[0]
    lines = tree.splitlines()
    joins = [i for i, line in enumerate(lines) if "BroadcastHashJoin" in line and "LeftOuter" in line]
    gathered = [i for i, line in enumerate(lines) if "Exchange" in line and "Broadcast" not in line]
    assert gathered and gathered[0] > min(joins)


def test_declared_text_is_staged_once(spark, data_dir):
    from ledgerline.plans import refresh as J

    annotated = q.silver_plan(spark, f"{data_dir}/sf0.001").fact_schema_annotated
    staged = J._staged(annotated)
    stored = spark.read.parquet(*staged.inputFiles())
    assert not {"contract_id", "bank"} & set(stored.schema["typed"].dataType.names)
    assert staged.select("typed.*").exceptAll(annotated.select("typed.*")).isEmpty()


def test_staging_views_show_the_stored_tables(spark, data_dir):
    found = {r["view_name"]: (r["row_count"], r["column_count"]) for r in q.staging_views(spark, f"{data_dir}/odd").collect()}
    assert set(found) == {"stg_fato_contratos", "stg_dim_produto", "stg_dim_localidade", "stg_dim_banks", "stg_dim_categoria"}
    for view, size in found.items():
        assert size == (spark.table(view).count(), len(spark.table(view).columns)) and size[0] > 0


def test_spreading_a_feed_sorts_nothing(spark):
    rows = spread(spark.range(1000).selectExpr("id", "cast(id AS string) AS text").coalesce(1), 4)
    assert rows.rdd.getNumPartitions() == 4 and rows.distinct().count() == 1000
    assert "RoundRobin" not in rows._jdf.queryExecution().executedPlan().toString()


def test_feed_is_parsed_without_copies_of_its_text(spark):
    rows = spark.createDataFrame([(" 12\u00a0", "A", "B", "\x0112", "1.5\n"), ("12", " ", "B", "1", "nan")], ", ".join(f"{c} string" for c in PRODUCT_SPEC.column_names))
    checked = enforce_schema(rows, PRODUCT_SPEC)
    found = [(r.typed.product_id, r.typed.base_rate_apr, r.schema_error.coluna, r.schema_error.tipo_erro) for r in checked.collect()]
    assert found == [(12, 1.5, "tenor_months", "TYPE_CAST_ERROR"), (12, None, "product_name", "NOT_NULL_VIOLATION")]
    assert "_s_product_name" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_wide_tables_are_parsed_by_compiled_code(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(limit, 65535)
    enforce_schema(spark.createDataFrame([("1",)], "product_id string"), PRODUCT_SPEC)
    assert int(spark.conf.get(limit)) == 8000
