"""Every job that has reference SQL returns the same rows and columns as the
SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, mismatches
from ledgerline.plans import queries as q
from ledgerline.plans import reference_sql as ref

CASES = {
    "stage_text_columns": ref.STAGE_TEXT_COLUMNS_SQL,
    "typed_contracts": ref.TYPED_CONTRACTS_SQL,
    "silver_products": ref.SILVER_PRODUCTS_SQL,
    "silver_locations": ref.SILVER_LOCATIONS_SQL,
    "bank_dimension": ref.BANK_DIMENSION_SQL,
    "category_dimension": ref.CATEGORY_DIMENSION_SQL,
    "bank_name_crosswalk": ref.BANK_NAME_CROSSWALK_SQL,
    "unmapped_bank_names": ref.UNMAPPED_BANK_NAMES_SQL,
    "type_violations": ref.TYPE_VIOLATIONS_SQL,
    "range_violations": ref.RANGE_VIOLATIONS_SQL,
    "foreign_key_report": ref.FOREIGN_KEY_REPORT_SQL,
    "orphan_contracts": ref.ORPHAN_CONTRACTS_SQL,
    "stage_row_counts": ref.STAGE_ROW_COUNTS_SQL,
    "silver_refresh": ref.SILVER_REFRESH_SQL,
    "full_refresh": ref.GOLD_SQL,
    "duplicate_keys": ref.DUPLICATE_KEYS_SQL,
    "documented_range_check": ref.DOCUMENTED_RANGE_CHECK_SQL,
    "total_volume": ref.TOTAL_VOLUME_SQL,
    "active_contracts": ref.ACTIVE_CONTRACTS_SQL,
    "mean_risk": ref.MEAN_RISK_SQL,
    "market_share": ref.MARKET_SHARE_SQL,
    "distinct_options": ref.DISTINCT_OPTIONS_SQL,
    "volume_by_month": ref.VOLUME_BY_MONTH_SQL,
    "volume_by_location_month": ref.VOLUME_BY_LOCATION_MONTH_SQL,
    "volume_by_product": ref.VOLUME_BY_PRODUCT_SQL,
    "volume_by_location": ref.VOLUME_BY_LOCATION_SQL,
    "top_location_product": ref.TOP_LOCATION_PRODUCT_SQL,
    "risk_volume_contracts": ref.RISK_VOLUME_CONTRACTS_SQL,
    "risky_products": ref.RISKY_PRODUCTS_SQL,
    "slice_filter": ref.SLICE_FILTER_SQL,
    "headline_kpis": ref.HEADLINE_KPIS_SQL,
    "bank_volume_breakdown": ref.BANK_VOLUME_BREAKDOWN_SQL,
    "market_share_all_banks": ref.MARKET_SHARE_ALL_BANKS_SQL,
    "contracts_by_bank": ref.CONTRACTS_BY_BANK_SQL,
    "risk_band": ref.RISK_BAND_SQL,
    "risk_band_by_bank": ref.RISK_BAND_BY_BANK_SQL,
    "high_risk_rate": ref.HIGH_RISK_RATE_SQL,
    "period_coverage": ref.PERIOD_COVERAGE_SQL,
    "dimension_cardinalities": ref.DIMENSION_CARDINALITIES_SQL,
    "bank_risk_summary": ref.BANK_RISK_SUMMARY_SQL,
    "rank_locations": ref.RANK_LOCATIONS_SQL,
    "risk_alerts": ref.RISK_ALERTS_SQL,
    "monthly_market_share": ref.MONTHLY_MARKET_SHARE_SQL,
    "bank_month_scorecard": ref.BANK_MONTH_SCORECARD_SQL,
    "category_volume_risk": ref.CATEGORY_VOLUME_RISK_SQL,
    "macro_region_summary": ref.MACRO_REGION_SUMMARY_SQL,
    "delinquent_exposure_by_bank": ref.DELINQUENT_EXPOSURE_BY_BANK_SQL,
    "location_product_share": ref.LOCATION_PRODUCT_SHARE_SQL,
    "table_shape": ref.TABLE_SHAPE_SQL,
    "describe_measures": ref.DESCRIBE_MEASURES_SQL,
    "preview_rows": ref.PREVIEW_ROWS_SQL,
    "adhoc_monthly_series": ref.ADHOC_MONTHLY_SERIES_SQL,
    "adhoc_market_share": ref.ADHOC_MARKET_SHARE_SQL,
    "adhoc_product_leader": ref.ADHOC_PRODUCT_LEADER_SQL,
    "screen_sql_requests": ref.SCREEN_SQL_REQUESTS_SQL,
    "stream_silver_validation": ref.STREAM_SILVER_VALIDATION_SQL,
    "stream_monthly_volume": ref.STREAM_MONTHLY_VOLUME_SQL,
    "late_arrivals": ref.LATE_ARRIVALS_SQL,
    "latest_contract_state": ref.LATEST_CONTRACT_STATE_SQL,
    "file_rejection_rates": ref.FILE_REJECTION_RATES_SQL,
    "bank_share_shift": ref.BANK_SHARE_SHIFT_SQL,
    "concentration_index": ref.CONCENTRATION_INDEX_SQL,
    "dashboard_summary": ref.DASHBOARD_SUMMARY_SQL,
    "monthly_alerts": ref.MONTHLY_ALERTS_SQL,
    "alias_suggestions": ref.ALIAS_SUGGESTIONS_SQL,
    "stream_corrections": ref.STREAM_CORRECTIONS_SQL,
    "quality_alerts": ref.QUALITY_ALERTS_SQL,
    "volume_reconciliation": ref.VOLUME_RECONCILIATION_SQL,
    "share_change_drivers": ref.SHARE_CHANGE_DRIVERS_SQL,
    "score_backtest": ref.SCORE_BACKTEST_SQL,
    "volume_breaks": ref.VOLUME_BREAKS_SQL,
    "proposed_limits": ref.PROPOSED_LIMITS_SQL,
}

# Rounded half-even to 4 decimals on both sides: a mean of means that lands
# on a rounding boundary may round either way depending on summation order,
# so those values are compared at the rounding unit.
ABSOLUTE_TOLERANCE = {"bank_risk_summary": 1.0001e-4}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    result = getattr(q, name)(spark, root)
    cols, expected = duckdb_rows(root, CASES[name])
    assert result.columns == cols
    bad = mismatches([tuple(r) for r in result.collect()], expected, 1e-9, ABSOLUTE_TOLERANCE.get(name, 1e-9))
    assert not bad, bad[:3]
