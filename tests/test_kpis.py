"""KPIs and profiling on small hand-built gold rows, empty and tied cases included."""

from __future__ import annotations

import datetime

import pytest

from ledgerline.model import GOLD_COLUMNS
from ledgerline.operators import kpis as K
from ledgerline.operators import profiling as P

GOLD_SCHEMA = ", ".join(f"{c} {t}" for c, t in GOLD_COLUMNS)


def gold(spark, rows):
    """Made-up gold rows from partial dicts; unspecified columns are null."""
    full = [tuple(r.get(c) for c, _ in GOLD_COLUMNS) for r in rows]
    return spark.createDataFrame(full, GOLD_SCHEMA)


def row(bank, amount, **kw):
    base = {"bank_name": bank, "financed_amount": amount, "contract_id": "c", "ano_mes": datetime.date(2024, 1, 1)}
    base.update(kw)
    return base


def test_market_share_of_a_bank(spark):
    g = gold(spark, [row("Home", 600.0), row("Rival", 900.0)])
    assert K.market_share(g, "Home").first()[0] == pytest.approx(40.0)
    zero = gold(spark, [row("Home", 0.0)])
    assert K.market_share(zero, "Home").first()[0] == 0.0


def test_empty_input_scalars(spark):
    g = gold(spark, [])
    assert K.total_volume(g).first()[0] == 0.0
    assert K.active_contracts(g).first()[0] == 0
    assert K.mean_risk(g).first()[0] is None
    assert K.market_share(g, "Home").first()[0] == 0.0
    assert K.top_location_product(g, "Home").count() == 0
    band = K.risk_band_portfolio(g).first()
    assert band["mean_risk"] is None and band["band"] is None


def test_top_pair_breaks_ties_by_location_then_product(spark):
    g = gold(spark, [
        row("B", 10.0, location_name="Zeta", product_name="P1"),
        row("B", 10.0, location_name="Alfa", product_name="P2"),
        row("B", 10.0, location_name="Alfa", product_name="P1"),
        row("C", 99.0, location_name="Alfa", product_name="P0"),
    ])
    assert tuple(K.top_location_product(g, "B").first()) == ("Alfa", "P1", 10.0)


@pytest.mark.parametrize("risk,band", [(0.0299, "low"), (0.03, "moderate"), (0.07, "elevated"), (0.12, "critical")])
def test_risk_bands(spark, risk, band):
    g = gold(spark, [row("B", 1.0, risk_score=risk)])
    assert K.risk_band_portfolio(g).first()["band"] == band


def test_bank_summary_is_a_mean_of_group_means(spark):
    g = gold(spark, [
        row("B", 1.0, product_name="P1", risk_score=0.1),
        row("B", 1.0, product_name="P1", risk_score=0.1),
        row("B", 1.0, product_name="P1", risk_score=0.1),
        row("B", 1.0, product_name="P2", risk_score=0.5),
    ])
    assert K.risk_band_by_bank(g).first()["mean_risk"] == pytest.approx(20.0)
    summary = K.bank_risk_summary(g).first()
    assert summary["risk_mean"] == pytest.approx(0.3)
    assert summary["contracts_sum"] == 4


def test_slice_filter_empty_list_means_all(spark):
    g = gold(spark, [row("A", 1.0, location_name="X"), row("B", 1.0, location_name="Y"), row(None, 1.0)])
    assert K.slice_filter(g).count() == 3
    assert K.slice_filter(g, banks=["A"], locations=[]).count() == 1
    assert K.slice_filter(g, banks=["Unknown"]).count() == 0


def test_shares_sum_to_100_and_ranks_are_dense(spark):
    g = gold(spark, [row("A", 3.0, location_name="L1"), row("B", 1.0, location_name="L1"), row("A", 1.0, location_name="L2")])
    shares = [r["market_share"] for r in K.market_share_all_banks(g).collect()]
    assert sum(shares) == pytest.approx(100.0)
    ranked = [tuple(r) for r in K.rank_locations(g).collect()]
    assert ranked == [(1, "L1", "A", 3.0), (2, "L1", "B", 1.0), (3, "L2", "A", 1.0)]


def test_describe_quartiles_are_interpolated(spark):
    g = gold(spark, [row("A", float(v)) for v in (1, 2, 3, 4)])
    d = {r["measure"]: r for r in P.describe_measures(g, ["financed_amount"]).collect()}["financed_amount"]
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 3.25)
    assert d["count"] == 4 and d["min"] == 1.0 and d["max"] == 4.0
    approx = P.describe_measures_approx(g, ["financed_amount"]).first()
    assert approx["q50"] in (1.0, 2.0, 3.0, 4.0)


def test_column_profile_counts_nulls_and_distinct_text(spark):
    g = gold(spark, [row("A", 1.0), row("a", 1.0), row(None, 2.0)])
    prof = {r["column_name"]: r for r in P.column_profile(g).collect()}
    assert prof["bank_name"]["null_count"] == 1 and prof["bank_name"]["distinct_count"] == 2
    assert prof["financed_amount"]["data_type"] == "double"
    approx = {r["column_name"]: r for r in P.column_profile_approx(g).collect()}
    assert approx["bank_name"]["distinct_count"] == 2
    assert P.table_shape(g).first()["columns"] == 21


def test_share_shift_over_gaps_and_vanished_banks(spark):
    jan, feb, apr = (datetime.date(2024, m, 1) for m in (1, 2, 4))
    g = gold(spark, [
        row("A", 50.0, ano_mes=jan), row("B", 50.0, ano_mes=jan), row("A", 10.0, ano_mes=feb), row("B", 10.0, ano_mes=apr),
        row(None, 99.0, ano_mes=jan),
    ])
    found = {(r["ano_mes"], r["bank_name"]): tuple(r)[2:] for r in K.bank_share_shift(g).collect()}
    assert found == {
        (jan, "A"): (50.0, None, None, False), (jan, "B"): (50.0, None, None, False),
        (feb, "A"): (100.0, 50.0, 50.0, False), (feb, "B"): (0.0, 50.0, -50.0, True),
        (apr, "A"): (0.0, None, None, False), (apr, "B"): (100.0, None, None, False),
    }


def test_concentration_of_one_two_and_no_volumes(spark):
    def at(place, bank, amount):
        return row(bank, amount, product_name="P", location_name=place)

    g = gold(spark, [at("one", "A", 3.0), at("one", "A", 4.0), at("two", "A", 5.0), at("two", "B", 5.0), at("none", "A", 0.0)])
    found = {r["location_name"]: (r["volume"], r["banks"], r["herfindahl"]) for r in K.concentration_index(g).collect()}
    assert found == {"one": (7.0, 1, 1.0), "two": (10.0, 2, 0.5), "none": (0.0, 1, None)}


def test_exact_quantiles_over_ties_nulls_and_single_rows(spark):
    import numpy as np

    from ledgerline.operators import profiling as P

    rng = np.random.default_rng(7)
    rows = [(float(rng.integers(0, 40)), float(v), None) for v in rng.normal(size=3001)]
    rows += [(None, None, None), (5.0, None, 2.5)]
    df = spark.createDataFrame(rows, "ties double, spread double, single double")
    got = {r["measure"]: r for r in P.describe_measures(df, df.columns).collect()}
    for k, name in enumerate(df.columns):
        wanted = np.percentile([r[k] for r in rows if r[k] is not None], [25, 50, 75])
        assert np.allclose([got[name][q] for q in ("q25", "q50", "q75")], wanted, rtol=1e-12)
    nothing = P.describe_measures(df.where("false"), ["ties"]).first()
    assert nothing["count"] == 0 and nothing["q50"] is None


def test_negative_zero_is_no_second_value(spark):
    from ledgerline.operators import profiling as P

    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,), (None,)], "x double")
    assert P.column_profile(df).first()["distinct_count"] == 2
    assert P.column_profile_approx(df).first()["distinct_count"] == 2
