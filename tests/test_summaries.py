"""Monthly summaries, dashboard panels, breaks in series and proposed limits on known rows."""

from __future__ import annotations

import datetime
import math
import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import kpis as K
from ledgerline.operators import summaries as SM
from ledgerline.operators import trends as T
from ledgerline.plans import queries as Q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_of_periods_are_within_their_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    profiles = Q.period_profiles(spark, root)
    assert profiles.inputFiles() and all("/month_summaries/" in f for f in profiles.inputFiles())
    rows, gold = {(r.period, r.measure): r for r in profiles.collect()}, Q.gold(spark, root).toPandas()
    years = gold.ano_mes.map(lambda d: str(d.year))
    assert len(rows) == 5 * (years.nunique() + 1)
    off = 0
    for (period, measure), r in rows.items():
        values = sorted(gold[measure][(years == period) | (period == "all")].dropna())
        assert (r["count"], r["min"], r["max"]) == (len(values), values[0], values[-1])
        assert r["mean"] == pytest.approx(statistics.fmean(values))
        for name, p in SM.QUARTILES.items():
            low, high = bisect_left(values, r[name]), bisect_right(values, r[name])
            assert low < high and low - 0.01 * len(values) - 1 <= p * len(values) <= high + 0.01 * len(values) + 1
        off += abs(r.distinct_count - len(set(values))) > 0.05 * len(set(values))
    assert off <= 0.05 * len(rows)


def test_months_merge_and_empty_months_hold_nulls(spark):
    gold = spark.createDataFrame(
        [("2024-01-01", 1.0), ("2024-01-01", -0.0), ("2024-02-01", 0.0), ("2025-01-01", None)], "ano_mes string, x double"
    ).withColumn("ano_mes", F.to_date("ano_mes"))
    periods = F.array(F.date_format("ano_mes", "yyyy"), F.lit("all"))
    got = {r.period: tuple(r)[2:] for r in SM.profile_periods(SM.summarise_months(gold, ["x"]), periods).collect()}
    count, mean, low, _, median, _, high, distinct = got["2024"]
    assert got["all"] == got["2024"]
    assert (count, low, median, high, distinct) == (3, 0.0, 0.0, 1.0, 2) and mean == pytest.approx(1 / 3)
    assert got["2025"] == (0, None, None, None, None, None, None, 0)
    assert SM.profile_periods(SM.summarise_months(gold.limit(0), ["x"]), periods).count() == 0


def test_panels_equal_the_single_kpis_from_one_scan(spark, data_dir):
    gold = Q.gold(spark, f"{data_dir}/sf0.01")
    panels = K.dashboard_panels(gold)
    assert panels._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    rows = panels.collect()

    def panel(name, *columns):
        return sorted(tuple(r[c] for c in columns) for r in rows if r.panel == name)

    def same(got, frame):
        want = sorted(tuple(r) for r in frame.collect())
        assert len(got) == len(want) > 0
        for a, b in zip(got, want, strict=True):
            assert all(x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b, strict=True))

    same(panel("banks", "bank_name", "mean_risk", "risk_band"), K.risk_band_by_bank(gold))
    same(panel("banks", "bank_name", "market_share"), K.market_share_all_banks(gold))
    same(panel("months", "ano_mes", "bank_name", "volume", "market_share"), K.monthly_market_share(gold))
    same(panel("products", "product_name", "bank_name", "volume"), K.volume_by_product(gold))
    same(panel("locations", "location_name", "bank_name", "volume"), K.volume_by_location(gold))
    same(panel("location_products", "location_name", "product_name", "bank_name", "volume", "market_share"), K.location_product_share(gold))
    same(panel("headline", "volume", "contracts", "mean_risk"), K.headline_kpis(gold, "x").drop("market_share"))
    ranked = panel("months", "ano_mes", "position", "volume")
    for month in {r[0] for r in ranked}:
        mine = [r for r in ranked if r[0] == month]
        assert [r[1] for r in mine] == list(range(1, len(mine) + 1)) and [-r[2] for r in mine] == sorted(-r[2] for r in mine)


def test_breaks_of_a_series(spark):
    def series(name, volumes):
        return [("d", name, datetime.date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(volumes)]

    rows = series("step", [10] * 9 + [50] * 9) + series("flat", [3] * 18) + series("short", [1] * 5 + [9] * 6)
    rows += series("noise", [10, 12, 11, 13, 10, 12, 11, 12, 10, 13, 11, 12, 10, 12])
    got = T.level_breaks(spark.createDataFrame(rows, "dimension string, value string, ano_mes date, volume double")).collect()
    assert [tuple(r) for r in got] == [("d", "step", datetime.date(2020, 10, 1), 10.0, 50.0, math.inf)]


def test_limits_follow_the_size_of_a_product(spark):
    amounts = [100.0, 110.0, 95.0, 105.0, 90.0, 102.0, 98.0, 5000.0, 0.5]
    rows = [(p, a * scale, 0.0) for p, scale in ((1, 1), (2, 1000)) for a in amounts] + [(3, 0.0, 7.0), (None, 4.0, None)]
    fact = spark.createDataFrame(rows, "product_id long, financed_amount double, outstanding_balance double")
    limits, outside = T.amount_limits(fact, ("financed_amount", "outstanding_balance"))
    got = {(r.product_id, r.coluna): r for r in limits.collect()}
    one, two = got[1, "financed_amount"], got[2, "financed_amount"]
    assert (one.contracts, one.outside, one.typical_value) == (9, 2, pytest.approx(100.0))
    assert two.outside == 2 and two.upper_limit == pytest.approx(1000 * one.upper_limit)
    assert got[3, "outstanding_balance"].lower_limit == pytest.approx(7.0)
    assert sorted(r.financed_amount for r in outside.collect()) == [0.5, 500.0, 5000.0, 5_000_000.0]


def test_exact_quantiles_shuffle_only_values_near_them(spark, monkeypatch):
    from ledgerline.operators import profiling as P

    stored, keep = {}, P.materialize
    monkeypatch.setattr(P, "materialize", lambda df, label: stored.setdefault(label, keep(df, label)))
    rows = [(k, float((i * 7919) % 20011) ** k) for k in (1, 2) for i in range(20010)] + [(3, 5.0), (4, 1.0), (4, 2.0)]
    found = P.grouped_quantiles(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", {"m": 0.5, "q": 0.25}).collect()
    assert len(found) == 4
    for r in found:
        values = [v for k, v in rows if k == r.k]
        quarter = statistics.quantiles(values, n=4, method="inclusive")[0] if len(values) > 1 else values[0]
        assert (r.m, r.q) == (pytest.approx(statistics.median(values)), pytest.approx(quarter))
    assert stored["value-counts"].count() < 1000
