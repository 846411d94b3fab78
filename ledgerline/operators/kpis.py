"""Portfolio KPIs over the gold table.

Each KPI is one aggregation plan: partial aggregates per task, a shuffle of
one row per group and task, and a final aggregate, so a bank or product
carrying a large share of rows is combined before it moves. Only the KPI
rows reach the caller. "Volume" is the sum of ``financed_amount``; rows
whose group key is null are left out of grouped KPIs; results are ordered
by their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..execution import dense_index, materialize

VOLUME = "financed_amount"


def _volume() -> Column:
    return F.sum(VOLUME)


def _share(part: Column, total: Column, when_zero: float | None = 0.0) -> Column:
    """100 × part / total; ``when_zero`` when the total is 0 or null."""
    share = F.try_divide(part * F.lit(100.0), F.nullif(total, F.lit(0.0)))
    return share if when_zero is None else F.coalesce(share, F.lit(when_zero))


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``totals`` must be a global aggregation (exactly one row), so
    broadcasting it is bounded by construction.
    """
    key = "_one"
    return rows.withColumn(key, F.lit(1)).join(
        F.broadcast(totals.withColumn(key, F.lit(1))), key
    ).drop(key)


def _grouped(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return gold.where(cond).groupBy(*keys)


# ---- slices and flags --------------------------------------------------------

def slice_filter(
    gold: DataFrame,
    banks: Sequence[str] = (),
    products: Sequence[str] = (),
    locations: Sequence[str] = (),
) -> DataFrame:
    """Restrict to a slice: each non-empty list must contain the row's
    value (exact text); an empty list restricts nothing. The predicates reach
    the Parquet scan."""
    out = gold
    for column, values in (("bank_name", banks), ("product_name", products), ("location_name", locations)):
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out


def bank_filter(gold: DataFrame, bank: str) -> DataFrame:
    """Restrict to one bank."""
    return gold.where(F.col("bank_name") == F.lit(bank))


def risk_alerts(gold: DataFrame) -> DataFrame:
    """Per-row alerts: score (critical from 0.12, elevated from 0.07), delay
    (30+ days past due) and regional factor above 1."""
    score = F.col("risk_score")
    return gold.select(
        "contract_id",
        "ano_mes",
        "bank_name",
        "risk_score",
        F.when(score >= 0.12, F.lit("critical")).when(score >= 0.07, F.lit("elevated")).alias("score_alert"),
        F.when(F.col("is_high_risk") == 1, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("delay_alert"),
        F.when(F.col("regional_risk_factor") > 1, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("region_alert"),
    )


def risk_band(mean_risk_pct: Column) -> Column:
    """Band of a mean risk in percent: low below 3, moderate below 7,
    elevated below 12, otherwise critical; null for a null mean."""
    return (
        F.when(mean_risk_pct < 3, F.lit("low"))
        .when(mean_risk_pct < 7, F.lit("moderate"))
        .when(mean_risk_pct < 12, F.lit("elevated"))
        .when(mean_risk_pct >= 12, F.lit("critical"))
    )


# ---- portfolio scalars -----------------------------------------------------------

def total_volume(gold: DataFrame) -> DataFrame:
    return gold.agg(F.coalesce(_volume(), F.lit(0.0)).alias("total_volume"))


def market_share(gold: DataFrame, bank: str) -> DataFrame:
    """One bank's percentage of volume; 0 when the total is 0 or absent."""
    bank_volume = F.sum(F.when(F.col("bank_name") == F.lit(bank), F.col(VOLUME)))
    return gold.agg(_share(F.coalesce(bank_volume, F.lit(0.0)), _volume()).alias("market_share"))


def active_contracts(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count(F.lit(1)).alias("active_contracts"))


def mean_risk(gold: DataFrame) -> DataFrame:
    return gold.agg((F.avg("risk_score") * 100).alias("mean_risk"))


def headline_kpis(gold: DataFrame, home_bank: str) -> DataFrame:
    """Volume, home-bank share of the (already sliced) rows, contracts and
    mean risk, in one aggregation."""
    home = F.sum(F.when(F.col("bank_name") == F.lit(home_bank), F.col(VOLUME)))
    return gold.agg(
        F.coalesce(_volume(), F.lit(0.0)).alias("volume"),
        _share(F.coalesce(home, F.lit(0.0)), _volume()).alias("market_share"),
        F.count(F.lit(1)).alias("contracts"),
        (F.avg("risk_score") * 100).alias("mean_risk"),
    )


def risk_band_portfolio(gold: DataFrame) -> DataFrame:
    mean = F.avg("risk_score") * 100
    return gold.agg(mean.alias("mean_risk")).select("mean_risk", risk_band(F.col("mean_risk")).alias("band"))


def high_risk_rate(gold: DataFrame) -> DataFrame:
    high = F.count_if(F.col("is_high_risk") == 1)
    return gold.agg(
        high.alias("high_risk_contracts"),
        F.try_divide(high * F.lit(100.0), F.nullif(F.count(F.lit(1)), F.lit(0))).alias("high_risk_pct"),
    )


def period_coverage(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count_distinct("ano_mes").alias("months"),
        F.min("ano_mes").alias("first_month"),
        F.max("ano_mes").alias("last_month"),
    )


def dimension_cardinalities(gold: DataFrame) -> DataFrame:
    """Distinct products, locations and macro-regions (names compared exactly).

    Each distinct count runs as its own grouped aggregation, rather than one
    aggregation expanding every row three times; the one-row results are
    then put side by side.
    """
    def distinct(col: str, alias: str) -> DataFrame:
        return gold.where(F.col(col).isNotNull()).select(col).distinct().agg(F.count(F.lit(1)).alias(alias))

    return with_totals(
        with_totals(distinct("product_name", "products"), distinct("location_name", "locations")),
        distinct("macro_region", "macro_regions"),
    )


# ---- grouped volumes -----------------------------------------------------------------

def volume_by_month(gold: DataFrame) -> DataFrame:
    """Volume per month (``yyyy-MM`` text) and bank."""
    return (
        _grouped(gold, ["ano_mes", "bank_name"]).agg(_volume().alias(VOLUME))
        .select(F.date_format("ano_mes", "yyyy-MM").alias("ano_mes"), "bank_name", VOLUME)
        .orderBy("ano_mes", "bank_name")
    )


def volume_by_location_month(gold: DataFrame) -> DataFrame:
    """Volume per location, bank and month (``yyyyMM`` text)."""
    return (
        _grouped(gold, ["location_name", "bank_name", "ano_mes"]).agg(_volume().alias(VOLUME))
        .select("location_name", "bank_name", F.date_format("ano_mes", "yyyyMM").alias("ano_mes"), VOLUME)
        .orderBy("location_name", "bank_name", "ano_mes")
    )


def volume_by_product(gold: DataFrame) -> DataFrame:
    """Volume per product name and bank (products sharing a name merge)."""
    return (
        _grouped(gold, ["product_name", "bank_name"]).agg(_volume().alias(VOLUME))
        .orderBy("product_name", "bank_name")
    )


def volume_by_location(gold: DataFrame) -> DataFrame:
    return (
        _grouped(gold, ["location_name", "bank_name"]).agg(_volume().alias(VOLUME))
        .orderBy("location_name", "bank_name")
    )


def rank_locations(gold: DataFrame) -> DataFrame:
    """Location and bank pairs numbered by volume, largest first, ties by
    location then bank. Gold is aggregated once and the pairs stored; they are
    numbered in one partition when their count is proven small, else
    range-partitioned."""
    pairs = _grouped(gold, ["location_name", "bank_name"]).agg(_volume().alias(VOLUME))
    order = [F.desc_nulls_last(VOLUME), F.col("location_name"), F.col("bank_name")]
    ranked = dense_index(materialize(pairs, "location-banks"), order, "position")
    return ranked.select("position", "location_name", "bank_name", VOLUME).orderBy("position")


def top_location_product(gold: DataFrame, bank: str) -> DataFrame:
    """The location and product pair with the bank's largest volume; ties by
    location, then product. No row when the bank has no rows."""
    pairs = (
        bank_filter(gold, bank)
        .where(F.col("location_name").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("location_name", "product_name")
        .agg(_volume().alias(VOLUME))
    )
    return pairs.orderBy(F.desc_nulls_last(VOLUME), "location_name", "product_name").limit(1)


def risk_volume_contracts(gold: DataFrame) -> DataFrame:
    """Per product name and bank: volume, mean risk (0-1) and non-null ids."""
    return (
        _grouped(gold, ["product_name", "bank_name"]).agg(
            _volume().alias(VOLUME),
            F.avg("risk_score").alias("risk_score"),
            F.count("contract_id").alias("contract_id"),
        ).orderBy("product_name", "bank_name")
    )


def risky_products(gold: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Product and bank groups whose mean risk is strictly above ``threshold``."""
    return risk_volume_contracts(gold).where(F.col("risk_score") > F.lit(threshold))


def _banks_with_total(gold: DataFrame, value: Column, part: Column) -> DataFrame:
    """Per bank: ``value`` and ``rows``, with ``_total``, the sum of ``part`` over all rows.

    One pass over gold: rows without a bank form a group of their own, which counts
    towards the total and is then left out. The window sees one row per bank.
    """
    grouped = gold.groupBy("bank_name").agg(value.alias("value"), F.count(F.lit(1)).alias("rows"), part.alias("_part"))
    return grouped.withColumn("_total", F.sum("_part").over(Window.partitionBy(F.lit(1)))).where(
        F.col("bank_name").isNotNull()
    )


def bank_volume_breakdown(gold: DataFrame) -> DataFrame:
    """Per bank: volume, rows and percentage of the volume of all rows, those without a bank included."""
    share = _share(F.col("value"), F.col("_total"), None).alias("pct_volume")
    return (
        _banks_with_total(gold, _volume(), _volume())
        .select("bank_name", F.col("value").alias("volume"), F.col("rows").alias("contracts"), share)
        .orderBy("bank_name")
    )


def market_share_all_banks(gold: DataFrame) -> DataFrame:
    """Every bank's share of all volume in one pass; 0 when the total is 0."""
    share = _share(F.coalesce(F.col("value"), F.lit(0.0)), F.col("_total")).alias("market_share")
    return _banks_with_total(gold, _volume(), _volume()).select("bank_name", share).orderBy("bank_name")


def contracts_by_bank(gold: DataFrame) -> DataFrame:
    """Per bank: non-null contract ids and their percentage of all rows."""
    share = F.try_divide(F.col("value") * F.lit(100.0), F.nullif(F.col("_total"), F.lit(0))).alias("pct_rows")
    return (
        _banks_with_total(gold, F.count("contract_id"), F.count(F.lit(1)))
        .select("bank_name", F.col("value").alias("contracts"), share)
        .orderBy("bank_name")
    )


def risk_band_by_bank(gold: DataFrame) -> DataFrame:
    per_bank = _grouped(gold, ["bank_name"]).agg((F.avg("risk_score") * 100).alias("mean_risk"))
    return per_bank.select("bank_name", "mean_risk", risk_band(F.col("mean_risk")).alias("band")).orderBy("bank_name")


def bank_risk_summary(gold: DataFrame) -> DataFrame:
    """Per bank, statistics over its product groups (a mean of group means),
    doubles rounded half-even to 4 decimals."""
    groups = risk_volume_contracts(gold)
    return (
        groups.groupBy("bank_name").agg(
            F.bround(F.sum(VOLUME), 4).alias("volume_sum"),
            F.bround(F.avg(VOLUME), 4).alias("volume_mean"),
            F.bround(F.avg("risk_score"), 4).alias("risk_mean"),
            F.bround(F.max("risk_score"), 4).alias("risk_max"),
            F.bround(F.min("risk_score"), 4).alias("risk_min"),
            F.sum("contract_id").cast("bigint").alias("contracts_sum"),
        ).orderBy("bank_name")
    )


def distinct_options(gold: DataFrame) -> DataFrame:
    """Distinct non-null banks, products and locations as filter options."""
    def options(col: str) -> DataFrame:
        return gold.where(F.col(col).isNotNull()).select(
            F.lit(col).alias("option_column"), F.col(col).alias("option_value")
        ).distinct()

    return (
        options("bank_name").unionByName(options("product_name")).unionByName(options("location_name"))
        .orderBy("option_column", "option_value")
    )


# ---- trends and breakdowns -------------------------------------------------------------

def monthly_market_share(gold: DataFrame) -> DataFrame:
    """Each bank's share of its month's volume. The window is partitioned by
    month over the aggregated (month, bank) rows."""
    per = _grouped(gold, ["ano_mes", "bank_name"]).agg(_volume().alias("volume"))
    month_total = F.sum("volume").over(Window.partitionBy("ano_mes"))
    return per.select(
        "ano_mes", "bank_name", "volume", _share(F.coalesce(F.col("volume"), F.lit(0.0)), month_total).alias("market_share")
    ).orderBy("ano_mes", "bank_name")


def bank_month_scorecard(gold: DataFrame) -> DataFrame:
    return (
        _grouped(gold, ["ano_mes", "bank_name"]).agg(
            _volume().alias("volume"),
            F.sum("outstanding_balance").alias("outstanding"),
            F.count(F.lit(1)).alias("contracts"),
            F.avg("risk_score").alias("mean_risk"),
            (F.count_if(F.col("is_high_risk") == 1) / F.count(F.lit(1))).alias("high_risk_share"),
        ).orderBy("ano_mes", "bank_name")
    )


def category_volume_risk(gold: DataFrame) -> DataFrame:
    return (
        _grouped(gold, ["category_name", "bank_name"]).agg(
            _volume().alias("volume"),
            F.avg("risk_score").alias("mean_risk"),
            F.count(F.lit(1)).alias("contracts"),
        ).orderBy("category_name", "bank_name")
    )


def macro_region_summary(gold: DataFrame) -> DataFrame:
    return (
        _grouped(gold, ["macro_region"]).agg(
            _volume().alias("volume"),
            F.count(F.lit(1)).alias("contracts"),
            F.avg("risk_score").alias("mean_risk"),
            F.avg("regional_risk_factor").alias("mean_regional_factor"),
        ).orderBy("macro_region")
    )


def delinquent_exposure_by_bank(gold: DataFrame) -> DataFrame:
    """Per bank, balance of 30+ days past due contracts and its share of
    the bank's balance."""
    high = F.col("is_high_risk") == 1
    exposure = F.coalesce(F.sum(F.when(high, F.col("outstanding_balance"))), F.lit(0.0))
    return (
        _grouped(gold, ["bank_name"]).agg(
            F.count_if(high).alias("high_risk_contracts"),
            exposure.alias("exposure"),
            F.sum("outstanding_balance").alias("_balance"),
        )
        .select(
            "bank_name", "high_risk_contracts", "exposure",
            _share(F.col("exposure"), F.col("_balance"), None).alias("exposure_pct"),
        )
        .orderBy("bank_name")
    )


def location_product_share(gold: DataFrame) -> DataFrame:
    """Each bank's share within its location and product pair; the window is
    partitioned by the pair over aggregated rows."""
    per = _grouped(gold, ["location_name", "product_name", "bank_name"]).agg(_volume().alias("volume"))
    pair_total = F.sum("volume").over(Window.partitionBy("location_name", "product_name"))
    return per.select(
        "location_name", "product_name", "bank_name", "volume",
        _share(F.coalesce(F.col("volume"), F.lit(0.0)), pair_total).alias("share"),
    ).orderBy("location_name", "product_name", "bank_name")


def bank_share_shift(gold: DataFrame, drop_points: float = 1.0) -> DataFrame:
    """How each bank's share of its month's volume moved since the month before.

    One row for every month and bank in gold; a bank without rows in a month holds 0,
    so one that vanishes shows its whole share as a drop. After a calendar month without
    any rows there is nothing to compare with. ``dropped`` marks losses of more than
    ``drop_points`` percentage points. Works on the aggregated (month, bank) rows.
    """
    shares = monthly_market_share(gold).select("ano_mes", "bank_name", "market_share")
    banks = shares.agg(F.collect_set("bank_name").alias("banks"))
    every = with_totals(shares.select("ano_mes").distinct(), banks).select("ano_mes", F.explode("banks").alias("bank_name"))
    held = every.join(shares, ["ano_mes", "bank_name"], "left").withColumn(
        "market_share", F.coalesce("market_share", F.lit(0.0))
    )
    months = Window.partitionBy("bank_name").orderBy("ano_mes")
    follows = F.lag("ano_mes").over(months) == F.add_months("ano_mes", -1)
    change = F.col("market_share") - F.col("previous_share")
    return (
        held.withColumn("previous_share", F.when(follows, F.lag("market_share").over(months)))
        .select(
            "ano_mes", "bank_name", "market_share", "previous_share", change.alias("share_change"),
            F.coalesce(change < -drop_points, F.lit(False)).alias("dropped"),
        )
        .orderBy("ano_mes", "bank_name")
    )


def concentration_index(gold: DataFrame) -> DataFrame:
    """Herfindahl index of the banks' volumes per month, product and location: the sum of
    squared shares, from 1 / banks up to 1 for a single bank; null without volume."""
    market = ["ano_mes", "product_name", "location_name"]
    banks = _grouped(gold, [*market, "bank_name"]).agg(F.coalesce(_volume(), F.lit(0.0)).alias("v"))
    return (
        banks.groupBy(*market)
        .agg(F.sum("v").alias("volume"), F.count(F.lit(1)).alias("banks"), F.sum(F.col("v") * F.col("v")).alias("squares"))
        .select(
            *market, "volume", "banks",
            F.try_divide("squares", F.nullif(F.col("volume") * F.col("volume"), F.lit(0.0))).alias("herfindahl"),
        )
        .orderBy(*market)
    )


def dashboard_summary(gold: DataFrame) -> DataFrame:
    """Additive measures per month, bank, product and location, null names included.

    Volume, shares, contracts and mean risk of any slice follow from these rows, so a
    dashboard needn't read gold.
    """
    return gold.groupBy("ano_mes", "bank_name", "product_name", "location_name").agg(
        _volume().alias("volume"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("risk_score").alias("risk_sum"),
        F.count_if(F.col("is_high_risk") == 1).alias("high_risk_contracts"),
    )


# Panels of the dashboard: what each one groups by.
PANELS = {
    "headline": (),
    "banks": ("bank_name",),
    "months": ("ano_mes", "bank_name"),
    "products": ("product_name", "bank_name"),
    "locations": ("location_name", "bank_name"),
    "location_months": ("location_name", "ano_mes", "bank_name"),
    "location_products": ("location_name", "product_name", "bank_name"),
}


def dashboard_panels(gold: DataFrame) -> DataFrame:
    """Every panel of the dashboard from one scan of gold.

    One row per panel and group of its columns (the others are null): volume, contracts,
    mean_risk in percent and its risk_band, high_risk_contracts, market_share (percent of the
    volume of the same month, product or location, or of all) and position by volume within
    the panel's month, product or location. Groups with a null name are left out, but their
    volume counts in the totals behind the shares.

    Gold is first summed up to its finest groups; the panels are grouping sets over those.
    """
    columns = ("ano_mes", "bank_name", "product_name", "location_name")
    cells = dashboard_summary(gold)
    sets = [[F.col(c) for c in panel] for panel in PANELS.values()]
    grouped = cells.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("_set"), F.sum("volume").alias("volume"), F.sum("contracts").alias("contracts"),
        F.sum("risk_sum").alias("_risk"), F.sum("high_risk_contracts").alias("high_risk_contracts"),
    )
    # The grouping id has a bit for each column that a set leaves out, the first column's the highest.
    ids = {sum(1 << (3 - i) for i, c in enumerate(columns) if c not in panel): name for name, panel in PANELS.items()}
    panel = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])[F.col("_set").cast("int")]
    # Shares and positions are within the group that the panel's banks share.
    market = Window.partitionBy("panel", *[c for c in columns if c != "bank_name"])
    named = F.lit(True)
    for i, c in enumerate(columns):
        named &= F.col(c).isNotNull() | (F.col("_set").bitwiseAND(1 << (3 - i)) > 0)
    mean = F.try_divide("_risk", "contracts") * 100
    order = market.orderBy((~F.col("_named")), F.desc_nulls_last("volume"), "bank_name")
    return (
        grouped.withColumns({"panel": panel, "_named": named})
        .withColumns({"market_share": _share(F.coalesce("volume", F.lit(0.0)), F.sum("volume").over(market)), "position": F.row_number().over(order)})
        .where("_named")
        .select(
            "panel", *columns, F.coalesce("volume", F.lit(0.0)).alias("volume"), F.coalesce("contracts", F.lit(0)).alias("contracts"),
            mean.alias("mean_risk"), risk_band(mean).alias("risk_band"),
            F.coalesce("high_risk_contracts", F.lit(0)).alias("high_risk_contracts"), "market_share", "position",
        )
    )


def monthly_alerts(gold: DataFrame, max_concentration: float = 0.25) -> DataFrame:
    """Each month's alerts: month, alert, subject and value.

    ``critical_risk`` and ``elevated_risk``: a bank's mean risk score reaches 0.12 or 0.07.
    ``share_drop``: a bank lost more than one percentage point since the month before.
    ``concentration``: the squared volume shares of the banks, products or locations add up
    to more than ``max_concentration``; the subject is the column.
    """
    mean = F.round("value", 9)
    risk = (
        _grouped(gold, ["ano_mes", "bank_name"]).agg(F.avg("risk_score").alias("value"))
        .withColumn("alert", F.when(mean >= 0.12, "critical_risk").when(mean >= 0.07, "elevated_risk"))
        .where("alert is not null")
        .select("ano_mes", "alert", F.col("bank_name").alias("subject"), "value")
    )
    drops = bank_share_shift(gold).where("dropped").select(
        "ano_mes", F.lit("share_drop").alias("alert"), F.col("bank_name").alias("subject"), F.col("share_change").alias("value")
    )
    alerts = risk.unionByName(drops)
    for column in ("bank_name", "product_name", "location_name"):
        held = _grouped(gold, ["ano_mes", column]).agg(_volume().alias("v"))
        total = F.sum("v")
        index = F.try_divide(F.sum(F.col("v") * F.col("v")), F.nullif(total * total, F.lit(0.0)))
        alerts = alerts.unionByName(
            held.groupBy("ano_mes").agg(index.alias("value")).where(F.col("value") > max_concentration)
            .select("ano_mes", F.lit("concentration").alias("alert"), F.lit(column).alias("subject"), "value")
        )
    return alerts
