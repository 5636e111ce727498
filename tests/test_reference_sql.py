"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_root, duck_connection
from macropanel import jobs
from macropanel.plans import composites_sql as CS
from macropanel.plans import datasets_sql as DS
from macropanel.plans import workbooks_sql as WS
from macropanel.sources import annual_sql as AS
from macropanel.plans import feeds_sql as FS
from macropanel.plans import observations_sql as OS
from macropanel.plans import panels_sql as PS

CASES = {
    "ingest_observations": (jobs.ingest_observations, OS.INGEST_OBSERVATIONS_SQL),
    "quarantine_observations": (jobs.quarantine_observations, OS.QUARANTINE_OBSERVATIONS_SQL),
    "resample_by_catalog": (jobs.resample_by_catalog, OS.RESAMPLE_BY_CATALOG_SQL),
    "yoy_growth_panel": (jobs.yoy_growth_panel, PS.YOY_GROWTH_PANEL_SQL),
    "difference_panel": (jobs.difference_panel, PS.DIFFERENCE_PANEL_SQL),
    "log_difference_panel": (jobs.log_difference_panel, PS.LOG_DIFFERENCE_PANEL_SQL),
    "interpolate_quarterly_gaps": (jobs.interpolate_quarterly_gaps, PS.INTERPOLATE_QUARTERLY_GAPS_SQL),
    "standardize_panel": (jobs.standardize_panel, PS.STANDARDIZE_PANEL_SQL),
    "shock_flags": (jobs.shock_flags, PS.SHOCK_FLAGS_SQL),
    "exceedance_share": (jobs.exceedance_share, PS.EXCEEDANCE_SHARE_SQL),
    "missing_quarters": (jobs.missing_quarters, PS.MISSING_QUARTERS_SQL),
    "series_summary": (jobs.series_summary, PS.SERIES_SUMMARY_SQL),
    "dickey_fuller_screen": (jobs.dickey_fuller_screen, PS.DICKEY_FULLER_SCREEN_SQL),
    "autocorrelation_screen": (jobs.autocorrelation_screen, PS.AUTOCORRELATION_SCREEN_SQL),
    "series_diagnostics_report": (jobs.series_diagnostics_report, PS.SERIES_DIAGNOSTICS_REPORT_SQL),
    "inflation_gap_panel": (jobs.inflation_gap_panel, PS.INFLATION_GAP_PANEL_SQL),
    "wide_quarterly_panel": (jobs.wide_quarterly_panel, PS.WIDE_QUARTERLY_PANEL_SQL),
    "column_coverage": (jobs.column_coverage, PS.COLUMN_COVERAGE_SQL),
    "group_coverage": (jobs.group_coverage, PS.GROUP_COVERAGE_SQL),
    "null_periods": (jobs.null_periods, PS.NULL_PERIODS_SQL),
    "zone_composite_all_series": (jobs.zone_composite_all_series, PS.ZONE_COMPOSITE_ALL_SERIES_SQL),
    "feed_source_status": (jobs.feed_source_status, FS.FEED_SOURCE_STATUS_SQL),
    "revision_report": (jobs.revision_report, FS.REVISION_REPORT_SQL),
    "late_observations": (jobs.late_observations, FS.LATE_OBSERVATIONS_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, FS.DUPLICATE_DELIVERIES_SQL),
    "zone_weight_audit": (jobs.zone_weight_audit, CS.ZONE_WEIGHT_AUDIT_SQL),
    "zone_inflation_composite": (jobs.zone_inflation_composite, CS.ZONE_INFLATION_COMPOSITE_SQL),
    "external_series": (jobs.external_series, CS.EXTERNAL_SERIES_SQL),
    "normalize_period_labels": (jobs.normalize_period_labels, WS.NORMALIZE_PERIOD_LABELS_SQL),
    "workbook_row_series": (jobs.workbook_row_series, WS.WORKBOOK_ROW_SERIES_SQL),
    "workbook_column_series": (jobs.workbook_column_series, WS.WORKBOOK_COLUMN_SERIES_SQL),
    "workbook_inventory": (jobs.workbook_inventory, WS.WORKBOOK_INVENTORY_SQL),
    "workbook_release_revisions": (jobs.workbook_release_revisions, WS.WORKBOOK_RELEASE_REVISIONS_SQL),
    "national_accounts": (jobs.national_accounts, DS.NATIONAL_ACCOUNTS_SQL),
    "monetary_survey": (jobs.monetary_survey, DS.MONETARY_SURVEY_SQL),
    "credit_m2_violations": (jobs.credit_m2_violations, DS.CREDIT_M2_VIOLATIONS_SQL),
    "fx_reserves": (jobs.fx_reserves, DS.FX_RESERVES_SQL),
    "reserve_shock_summary": (jobs.reserve_shock_summary, DS.RESERVE_SHOCK_SUMMARY_SQL),
    "policy_rate_quarterly": (jobs.policy_rate_quarterly, DS.POLICY_RATE_QUARTERLY_SQL),
    "fiscal_accounts": (jobs.fiscal_accounts, DS.FISCAL_ACCOUNTS_SQL),
    "consumer_prices": (jobs.consumer_prices, DS.CONSUMER_PRICES_SQL),
    "domestic_panel": (jobs.domestic_panel, DS.DOMESTIC_PANEL_SQL),
    "regional_series": (jobs.regional_series, DS.REGIONAL_SERIES_SQL),
    "quarter_end_values": (jobs.quarter_end_values, DS.QUARTER_END_VALUES_SQL),
    "checkpoint_validation": (jobs.checkpoint_validation, DS.CHECKPOINT_VALIDATION_SQL),
    "domestic_stationarity": (jobs.domestic_stationarity, DS.DOMESTIC_STATIONARITY_SQL),
    "domestic_persistence_check": (jobs.domestic_persistence_check, DS.DOMESTIC_PERSISTENCE_CHECK_SQL),
    "flatten_annual_responses": (jobs.flatten_annual_responses, AS.FLATTEN_ANNUAL_RESPONSES_SQL),
    "annual_source_status": (jobs.annual_source_status, AS.ANNUAL_SOURCE_STATUS_SQL),
    "trade_indicators": (jobs.trade_indicators, AS.TRADE_INDICATORS_SQL),
    "consumer_prices_missing_link": (jobs.consumer_prices_missing_link, DS.CONSUMER_PRICES_MISSING_LINK_SQL),
    "monetary_rejected_cells": (jobs.monetary_rejected_cells, DS.MONETARY_REJECTED_CELLS_SQL),
    "fiscal_rejected_cells": (jobs.fiscal_rejected_cells, DS.FISCAL_REJECTED_CELLS_SQL),
    "overdue_series": (jobs.overdue_series, FS.OVERDUE_SERIES_SQL),
    "chained_zone_prices": (jobs.chained_zone_prices, CS.CHAINED_ZONE_PRICES_SQL),
}

# Statistics that amplify last-bit differences of the two engines' sums.
LOOSE = {
    "dickey_fuller_screen", "autocorrelation_screen", "series_diagnostics_report",
    "domestic_stationarity", "domestic_persistence_check",
}


@pytest.fixture(scope="module")
def duck(tables):
    return duck_connection(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, tables, duck):
    job, sql = CASES[name]
    rel = 1e-6 if name in LOOSE else 1e-9
    assert_same_rows(job(spark, str(tables)), duck, sql, rel=rel)


# Jobs checked again on the small tables with nulls, NaN, repeated rows,
# repeated keys and revisions.
ODD_ROWS = [
    "ingest_observations", "quarantine_observations", "resample_by_catalog", "yoy_growth_panel",
    "interpolate_quarterly_gaps", "revision_report", "late_observations", "duplicate_deliveries",
    "zone_weight_audit", "zone_inflation_composite", "flatten_annual_responses", "annual_source_status",
    "workbook_row_series", "workbook_column_series", "monetary_survey", "credit_m2_violations",
    "fiscal_accounts", "fx_reserves", "monetary_rejected_cells", "fiscal_rejected_cells",
    "consumer_prices_missing_link", "overdue_series", "chained_zone_prices",
]


@pytest.fixture(scope="module")
def odd_tables():
    folder = data_root() / "odd"
    if not folder.exists():
        pytest.skip("no odd-row tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_connection(odd_tables)


@pytest.mark.parametrize("name", ODD_ROWS)
def test_matches_reference_sql_on_odd_rows(name, spark, odd_tables, odd_duck):
    job, sql = CASES[name]
    assert_same_rows(job(spark, str(odd_tables)), odd_duck, sql)
