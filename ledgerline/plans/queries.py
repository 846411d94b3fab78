"""Named jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet tables (``fato_contratos``, ``dim_produto``, ``dim_localidade``,
``bank_aliases``, ``sql_requests``) and returns a ``DataFrame``.

Validation jobs are lazy plans over the raw tables. Jobs over silver, gold
or the quality report use a warehouse that a full refresh wrote under the
session's shared folder (``spark.checkpoint.dir``): the first such job in a
session refreshes it, later ones read the stored tables, much as a
dashboard reads a published table. The refresh jobs themselves always run.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..execution import fresh_dir
from ..model import (
    BANKS,
    CATEGORIES,
    DOCUMENTED_FACT_RANGES,
    DOCUMENTED_PRODUCT_RANGES,
    FACT,
    FACT_SPEC,
    LOCATIONS,
    PRODUCTS,
)
from ..operators import adhoc as X
from ..operators.aliases import suggest_aliases
from ..operators import explain as E
from ..operators import feed as FD
from ..operators import kpis as K
from ..operators import profiling as P
from ..operators import report as R
from ..operators import summaries as SM
from ..operators import trends as T
from ..operators.mart import publish_semantic_view, semantic_view as semantic_projection
from ..operators.validate import duplicate_key_values, range_error
from ..sources.tables import RawTables, raw_state, read_raw_tables, read_sql_requests, read_table, stage_text
from ..sources.warehouse import Warehouse, read_gold, register_staging_views, write_run_partition, write_table
from ..sources.versions import VersionedWarehouse
from . import deliveries as D
from . import refresh as J
from .. import streaming as S
from .silver import SilverPlan

# Parameters of the published jobs.
HOME_BANK = "Banco Tucano"
SHARE_BANK = "Banco Tucano"
TOP_PAIR_BANK = "Banco Lince"
SLICE_BANKS = ("Banco Tucano", "Financeira Siriema")
SLICE_PRODUCTS: tuple[str, ...] = ()
SLICE_LOCATIONS = ("Vila Alegre", "Porto do Juá")
RISK_THRESHOLD = 0.10
RUN_TIME = datetime(2027, 1, 9, 10, 0, 0)
FILES_PER_TRIGGER = 64
WITHDRAWN_FILES = "remessa_202403"
MEASURES = ("financed_amount", "outstanding_balance", "units", "dpd_30", "risk_score")

# By session and folder, each with the state of the raw files it was made from.
_REFRESHED: dict[tuple[str, str], tuple[tuple, Warehouse]] = {}
_PLANS: dict[tuple[str, str], tuple[tuple, SilverPlan]] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, root.rstrip("/")


def raw_tables(spark: SparkSession, root: str) -> RawTables:
    return read_raw_tables(spark, root)


def silver_plan(spark: SparkSession, root: str) -> SilverPlan:
    """The lazy silver plan over ``root``, shared by the jobs of a session so
    that its stored crosswalk and size checks are computed once."""
    key, state = _key(spark, root), raw_state(spark, root)
    if key not in _PLANS or _PLANS[key][0] != state:
        _PLANS[key] = state, SilverPlan(raw_tables(spark, root))
    return _PLANS[key][1]


def refreshed_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse refreshed from ``root`` in this session, refreshed again
    whenever the raw files have changed."""
    key = _key(spark, root)
    if key not in _REFRESHED or _REFRESHED[key][0] != raw_state(spark, root):
        run_full_refresh(spark, root)
    return _REFRESHED[key][1]


def run_full_refresh(spark: SparkSession, root: str) -> Warehouse:
    """Run a full refresh into a new warehouse folder and remember it."""
    state = raw_state(spark, root)
    warehouse = Warehouse(fresh_dir(spark, "warehouse"))
    J.full_refresh(spark, raw_tables(spark, root), warehouse, RUN_TIME, HOME_BANK)
    _REFRESHED[_key(spark, root)] = state, warehouse
    return warehouse


def gold(spark: SparkSession, root: str) -> DataFrame:
    return read_gold(spark, refreshed_warehouse(spark, root).gold)


# ---- staging and validation ---------------------------------------------------------

def stage_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw contract feed staged as text, loader null tokens turned to null."""
    return stage_text(read_table(spark, root, FACT), FACT_SPEC.column_names)


def typed_contracts(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).typed_contracts


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).silver_products


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).silver_locations


def bank_dimension(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).dim_banks


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).dim_categoria


def bank_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).bank_crosswalk


def unmapped_bank_names(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).unmapped_banks


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).type_violations


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).range_violations


def foreign_key_report(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).foreign_key_report


def orphan_contracts(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan(spark, root).orphan_contracts


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    plan = silver_plan(spark, root)
    return (
        R.stage_row_counts(FACT, plan.fact_annotated)
        .unionByName(R.stage_row_counts(PRODUCTS, plan.products_staged))
        .unionByName(R.stage_row_counts(LOCATIONS, plan.locations_staged))
    )


def rejected_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by this session's silver refresh."""
    return spark.read.parquet(refreshed_warehouse(spark, root).quarantine)


# ---- refreshes -------------------------------------------------------------------------

def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run a silver refresh into a new warehouse and return the stored silver fact."""
    warehouse = Warehouse(fresh_dir(spark, "warehouse"))
    result = J.silver_refresh(spark, raw_tables(spark, root), warehouse, RUN_TIME)
    return result.table(spark, FACT)


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh gold from this session's stored silver and return it."""
    warehouse = refreshed_warehouse(spark, root)
    return J.gold_refresh(spark, warehouse, HOME_BANK)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    warehouse = run_full_refresh(spark, root)
    return read_gold(spark, warehouse.gold)


def withdraw_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new warehouse, take the wrongly delivered files out again and return gold."""
    warehouse = VersionedWarehouse(fresh_dir(spark, "versions"))
    D.refresh_all(spark, raw_tables(spark, root), warehouse, RUN_TIME, HOME_BANK)
    D.withdraw_files(spark, warehouse, WITHDRAWN_FILES, RUN_TIME + timedelta(days=1), HOME_BANK)
    return warehouse.gold(spark)


def semantic_view(spark: SparkSession, root: str) -> DataFrame:
    return publish_semantic_view(gold(spark, root))


# ---- quality reporting ---------------------------------------------------------------------

def _report(spark: SparkSession, root: str) -> DataFrame:
    return J.SilverResult(refreshed_warehouse(spark, root), RUN_TIME).report(spark)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root)


def errors_by_type(spark: SparkSession, root: str) -> DataFrame:
    return R.errors_by_type(_report(spark, root))


def errors_by_table(spark: SparkSession, root: str) -> DataFrame:
    return R.errors_by_table(_report(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return J.SilverResult(refreshed_warehouse(spark, root), RUN_TIME).summary(spark)


def quality_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    """The quality summary as one row, a column per metric."""
    return R.quality_summary_wide(quality_summary(spark, root))


def error_severity(spark: SparkSession, root: str) -> DataFrame:
    return R.error_severity(_report(spark, root))


def documented_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows breaking the documented, stricter limits (reported only)."""
    warehouse = refreshed_warehouse(spark, root)
    fact = spark.read.parquet(warehouse.silver(FACT))
    products = spark.read.parquet(warehouse.silver(PRODUCTS))

    def breaking(df: DataFrame, table: str, key, rules) -> DataFrame:
        err = range_error(rules)
        return df.withColumn("_err", err).where(F.col("_err").isNotNull()).select(
            F.lit(table).alias("tabela"),
            key.alias("row_key"),
            F.col("_err.coluna").alias("coluna"),
            F.col("_err.tipo_erro").alias("tipo_erro"),
            F.col("_err.valor").alias("valor"),
        )

    return breaking(fact, FACT, F.col("contract_id"), DOCUMENTED_FACT_RANGES).unionByName(
        breaking(products, PRODUCTS, F.col("product_id").cast("string"), DOCUMENTED_PRODUCT_RANGES)
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Declared primary keys occurring more than once in silver tables."""
    warehouse = refreshed_warehouse(spark, root)
    plan = silver_plan(spark, root)
    return (
        duplicate_key_values(spark.read.parquet(warehouse.silver(FACT)), FACT, "contract_id")
        .unionByName(duplicate_key_values(plan.products_typed, PRODUCTS, "product_id"))
        .unionByName(duplicate_key_values(plan.silver_locations, LOCATIONS, "location_id"))
    )


# ---- KPIs over gold --------------------------------------------------------------------------

def total_volume(spark, root):
    return K.total_volume(gold(spark, root))


def distinct_options(spark, root):
    return K.distinct_options(gold(spark, root))


def market_share(spark, root):
    return K.market_share(gold(spark, root), SHARE_BANK)


def active_contracts(spark, root):
    return K.active_contracts(gold(spark, root))


def mean_risk(spark, root):
    return K.mean_risk(gold(spark, root))


def volume_by_month(spark, root):
    return K.volume_by_month(gold(spark, root))


def volume_by_location_month(spark, root):
    return K.volume_by_location_month(gold(spark, root))


def volume_by_product(spark, root):
    return K.volume_by_product(gold(spark, root))


def top_location_product(spark, root):
    return K.top_location_product(gold(spark, root), TOP_PAIR_BANK)


def volume_by_location(spark, root):
    return K.volume_by_location(gold(spark, root))


def risk_volume_contracts(spark, root):
    return K.risk_volume_contracts(gold(spark, root))


def slice_filter(spark, root):
    return K.slice_filter(gold(spark, root), SLICE_BANKS, SLICE_PRODUCTS, SLICE_LOCATIONS)


def headline_kpis(spark, root):
    sliced = K.slice_filter(gold(spark, root), SLICE_BANKS, SLICE_PRODUCTS, SLICE_LOCATIONS)
    return K.headline_kpis(sliced, HOME_BANK)


def bank_volume_breakdown(spark, root):
    return K.bank_volume_breakdown(gold(spark, root))


def market_share_all_banks(spark, root):
    return K.market_share_all_banks(gold(spark, root))


def contracts_by_bank(spark, root):
    return K.contracts_by_bank(gold(spark, root))


def risk_band(spark, root):
    return K.risk_band_portfolio(gold(spark, root))


def risk_band_by_bank(spark, root):
    return K.risk_band_by_bank(gold(spark, root))


def high_risk_rate(spark, root):
    return K.high_risk_rate(gold(spark, root))


def period_coverage(spark, root):
    return K.period_coverage(gold(spark, root))


def dimension_cardinalities(spark, root):
    return K.dimension_cardinalities(gold(spark, root))


def bank_risk_summary(spark, root):
    return K.bank_risk_summary(gold(spark, root))


def rank_locations(spark, root):
    return K.rank_locations(gold(spark, root))


def risky_products(spark, root):
    return K.risky_products(gold(spark, root), RISK_THRESHOLD)


def risk_alerts(spark, root):
    return K.risk_alerts(gold(spark, root))


def monthly_market_share(spark, root):
    return K.monthly_market_share(gold(spark, root))


def bank_month_scorecard(spark, root):
    return K.bank_month_scorecard(gold(spark, root))


def category_volume_risk(spark, root):
    return K.category_volume_risk(gold(spark, root))


def macro_region_summary(spark, root):
    return K.macro_region_summary(gold(spark, root))


def delinquent_exposure_by_bank(spark, root):
    return K.delinquent_exposure_by_bank(gold(spark, root))


def location_product_share(spark, root):
    return K.location_product_share(gold(spark, root))


# ---- profiling -----------------------------------------------------------------------------------

def table_shape(spark, root):
    return P.table_shape(gold(spark, root))


def column_profile(spark, root):
    return P.column_profile(gold(spark, root))


def column_profile_approx(spark, root):
    return P.column_profile_approx(gold(spark, root))


def describe_measures(spark, root):
    return P.describe_measures(gold(spark, root), MEASURES)


def describe_measures_approx(spark, root):
    return P.describe_measures_approx(gold(spark, root), MEASURES)


def preview_rows(spark, root):
    return P.preview_rows(gold(spark, root))


# ---- ad-hoc SQL ------------------------------------------------------------------------------------

# The assistant's question shapes, written as screened SELECTs over the view.
MONTHLY_SERIES_SQL = (
    "SELECT ano_mes, SUM(financed_amount) AS volume, COUNT(*) AS contracts, "
    "AVG(risk_score) AS mean_risk FROM ai_contratos GROUP BY ano_mes ORDER BY ano_mes"
)
MARKET_SHARE_SQL = (
    "SELECT 100.0 * SUM(CASE WHEN bank_name = '{bank}' THEN financed_amount ELSE 0 END) "
    "/ NULLIF(SUM(financed_amount), 0) AS market_share FROM ai_contratos"
)
PRODUCT_LEADER_SQL = (
    "SELECT product_name, "
    "min_by(bank_name, struct(-total_volume, bank_name)) AS leader_bank, "
    "max(total_volume) AS total_volume, "
    "min_by(mean_risk, struct(-total_volume, bank_name)) AS mean_risk, "
    "min_by(mean_risk, struct(-total_volume, bank_name)) > 0.07 AS alert "
    "FROM (SELECT product_name, bank_name, SUM(financed_amount) AS total_volume, "
    "AVG(risk_score) AS mean_risk FROM ai_contratos "
    "WHERE product_name IS NOT NULL AND bank_name IS NOT NULL "
    "GROUP BY product_name, bank_name) GROUP BY product_name ORDER BY product_name"
)


def _view(spark: SparkSession, root: str) -> None:
    publish_semantic_view(gold(spark, root))


def adhoc_monthly_series(spark, root):
    _view(spark, root)
    return X.adhoc_select(spark, MONTHLY_SERIES_SQL)


def adhoc_market_share(spark, root):
    _view(spark, root)
    return X.adhoc_select(spark, MARKET_SHARE_SQL.format(bank=SHARE_BANK.replace("'", "''")))


def adhoc_product_leader(spark, root):
    _view(spark, root)
    return X.adhoc_select(spark, PRODUCT_LEADER_SQL)


def screen_sql_requests(spark, root):
    return X.screen_sql_requests(read_sql_requests(spark, root))


def run_sql_requests(spark, root):
    view = semantic_projection(gold(spark, root))
    return X.run_sql_requests(
        spark, read_sql_requests(spark, root), fresh_dir(spark, "sql-results"), view
    )


def silver_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored silver table (``dim_banks``, ``dim_categoria``, ...)."""
    return spark.read.parquet(refreshed_warehouse(spark, root).silver(name))



# ---- streaming -------------------------------------------------------------------------------------

def _feed_source(root: str) -> str:
    """The contract feed of ``root`` as a stream source (a one-file glob)."""
    return f"{root.rstrip('/')}/{{fato_contratos.parquet}}"


def stream_silver_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed as a stream until every delivered record is
    processed; returns the accepted rows written to silver."""
    base = fresh_dir(spark, "stream-validation")
    paths = S.StreamPaths(f"{base}/checkpoint", f"{base}/silver", f"{base}/quarantine")
    query = S.validate_stream(spark, _feed_source(root), raw_tables(spark, root), paths, max_files_per_trigger=FILES_PER_TRIGGER)
    query.awaitTermination()
    return S.read_accepted(spark, paths.silver)


def stream_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Keep monthly volume per canonical bank as the feed streams in;
    returns the totals table after every delivered record is counted."""
    base = fresh_dir(spark, "stream-volume")
    query = S.monthly_volume_stream(
        spark, _feed_source(root), raw_tables(spark, root), f"{base}/checkpoint", f"{base}/totals",
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/totals").select("ano_mes", "bank", "financed_amount", "rows")


def stream_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Follow re-sent records as the feed streams in; returns every correction found."""
    base = fresh_dir(spark, "stream-corrections")
    query = S.corrections_stream(
        spark, _feed_source(root), raw_tables(spark, root), f"{base}/checkpoint", f"{base}/corrections",
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    query.awaitTermination()
    return S.read_corrections(spark, f"{base}/corrections")


# ---- feed monitoring -------------------------------------------------------------------------------

def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    warehouse = refreshed_warehouse(spark, root)
    return FD.late_arrivals(spark.read.parquet(warehouse.silver(FACT)), spark.read.parquet(warehouse.silver(BANKS)))


def latest_contract_state(spark: SparkSession, root: str) -> DataFrame:
    return FD.latest_contract_state(spark.read.parquet(refreshed_warehouse(spark, root).silver(FACT)))


def file_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    return FD.file_rejection_rates(silver_plan(spark, root).fact_annotated)


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Months in which one kind of error rejected unusually many records."""
    return FD.quality_alerts(silver_plan(spark, root).fact_annotated)


# ---- explanations ----------------------------------------------------------------------------------

def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return E.volume_reconciliation(silver_table(spark, root, FACT), silver_table(spark, root, BANKS), gold(spark, root))


def share_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return E.share_change_drivers(gold(spark, root), ("product_name", "location_name"))


def score_backtest(spark: SparkSession, root: str) -> DataFrame:
    return E.score_backtest(silver_table(spark, root, FACT), silver_table(spark, root, BANKS))


# ---- published tables and views --------------------------------------------------------------------

def bank_share_shift(spark: SparkSession, root: str) -> DataFrame:
    return K.bank_share_shift(gold(spark, root))


def concentration_index(spark: SparkSession, root: str) -> DataFrame:
    return K.concentration_index(gold(spark, root))


def _publish(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` beside gold, replacing the table of that name, and read them back."""
    path = refreshed_warehouse(spark, root).mart(name)
    write_table(rows, path)
    return spark.read.parquet(path)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish the summary table from which a dashboard answers any slice."""
    return _publish(spark, root, "dashboard_summary", K.dashboard_summary(gold(spark, root)))


def monthly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Publish every month's alerts on risk, market share and concentration."""
    return _publish(spark, root, "monthly_alerts", K.monthly_alerts(gold(spark, root)))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """Publish every panel of the dashboard, made in one pass over gold."""
    return _publish(spark, root, "dashboard_panels", K.dashboard_panels(gold(spark, root)))


def period_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each month of gold; profile every year, and all of them, from those."""
    path = refreshed_warehouse(spark, root).mart("month_summaries")
    write_run_partition(SM.summarise_months(gold(spark, root), MEASURES), path, "ano_mes")
    periods = F.array(F.date_format("ano_mes", "yyyy"), F.lit("all"))
    return SM.profile_periods(spark.read.parquet(path), periods)


def volume_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a bank's, product's or location's volume moved to a new level."""
    return T.level_breaks(T.volume_series(gold(spark, root), ("bank_name", "product_name", "location_name")))


def proposed_limits(spark: SparkSession, root: str) -> DataFrame:
    """Propose limits for each product's amounts; contracts outside them go to a table for review."""
    warehouse = refreshed_warehouse(spark, root)
    limits, outside = T.amount_limits(spark.read.parquet(warehouse.silver(FACT)), ("financed_amount", "outstanding_balance"))
    write_table(outside, warehouse.mart("amounts_for_review"))
    return limits


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Publish proposed aliases of misspelt bank names for review; the alias table stays as it is."""
    names = silver_plan(spark, root).bank_crosswalk_names.groupBy(F.col("canonical_name").alias("name"))
    names = names.agg(F.sum("spelling_rows").alias("name_rows"))
    return _publish(spark, root, "alias_suggestions", suggest_aliases(names, raw_tables(spark, root).aliases))


def staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored silver tables as views ``stg_<table>``; one row for each, with its size."""
    tables = (FACT, PRODUCTS, LOCATIONS, BANKS, CATEGORIES)
    sizes = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count", F.lit(len(spark.table(view).columns)).cast("bigint").alias("column_count")
        )
        for view in register_staging_views(spark, refreshed_warehouse(spark, root), tables)
    ]
    return reduce(DataFrame.unionByName, sizes)
