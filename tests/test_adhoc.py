"""The SQL screen and the ad-hoc runner."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerline.operators import adhoc as X

# Made-up SQL requests for the test, harmful statements included.
TEXTS = [
    ("SELECT a FROM ai_contratos", None),
    ("  \n select count(*) as n_left_join_candidates from ai_contratos", None),
    ("DROP TABLE ai_contratos", "not_select"),
    ("WITH x AS (SELECT 1) SELECT * FROM x", "not_select"),
    ("SELECT * FROM ai_contratos a JOIN ai_contratos b ON a.x = b.x", "join"),
    ("SELECT * FROM ai_contratos; drop table ai_contratos", "drop"),
    ("SELECT 'insert' AS word FROM ai_contratos", "insert"),
    ("SELECT ano_mes AS created_at FROM ai_contratos", None),
    ("SELECT 1 -- update later", "update"),
    ("EXPLAIN SELECT * FROM ai_contratos", "not_select"),
    ("selectwith", None),
]


@pytest.mark.parametrize("text,reason", TEXTS)
def test_check_sql(text, reason):
    assert X.check_sql(text) == reason


def test_column_screen_agrees_with_driver_screen(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "request_id bigint, sql_text string")
    got = {r["request_id"]: r["reason"] for r in X.screen_sql_requests(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(TEXTS)}


def test_adhoc_select_refuses(spark):
    with pytest.raises(ValueError):
        X.adhoc_select(spark, "DELETE FROM ai_contratos")


def test_run_requests_keeps_results_and_errors(spark, scratch):
    view = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "bank_name string, financed_amount double")
    requests = spark.createDataFrame([
        (1, "SELECT bank_name FROM ai_contratos"),
        (2, "SELECT bank_name FROM ai_contratos"),
        (3, "SELECT no_such_column FROM ai_contratos"),
        (4, "DROP TABLE ai_contratos"),
        (5, "SELECT bank_name FROM ai_contratos WHERE financed_amount > 10"),
    ], "request_id bigint, sql_text string")
    out = X.run_sql_requests(spark, requests, f"{scratch}/results", view)
    rows = out.collect()
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(r["request_id"], []).append(r)
    assert sorted(r["row_json"] for r in by_id[1]) == ['{"bank_name":"A"}', '{"bank_name":"B"}']
    assert len(by_id[2]) == 2
    assert by_id[3][0]["status"] == "error" and by_id[3][0]["error"]
    assert by_id[4][0]["status"] == "refused" and by_id[4][0]["reason"] == "not_select"
    assert by_id[5][0]["status"] == "ok" and by_id[5][0]["row_json"] is None


def test_run_requests_keeps_nulls_order_and_full_errors(spark, scratch):
    view = spark.createDataFrame([(f"B{k:02}", None if k % 2 else float(k)) for k in range(40)], "bank_name string, amount double")
    requests = spark.createDataFrame(
        [(1, "SELECT * FROM ai_contratos ORDER BY bank_name DESC"), (2, f"SELECT {'no_such_' * 100}column FROM ai_contratos")],
        "request_id bigint, sql_text string",
    )
    out = X.run_sql_requests(spark, requests, f"{scratch}/results", view.repartition(5))
    rows = [r["row_json"] for r in out.where("request_id = 1").orderBy("row_position").collect()]
    assert [r[14:17] for r in rows] == [f"B{k:02}" for k in reversed(range(40))]
    assert rows[0] == '{"bank_name":"B39","amount":null}'
    assert "no_such_" * 100 in out.where("request_id = 2").first()["error"]


def test_requests_are_planned_when_their_turn_comes(spark, scratch):
    stored = []

    def texts():
        for k in range(4):
            stored.append(len(list(Path(scratch).glob("results/part=*/_SUCCESS"))))
            yield k, f"SELECT {k} AS n"

    X.run_admitted(spark, texts(), f"{scratch}/results", batch_size=1, concurrency=1)
    assert stored == [0, 1, 2, 3]
    assert spark.read.parquet(f"{scratch}/results").count() == 4
