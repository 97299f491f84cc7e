import pytest

from quarry.plans import layers, reports
from tests.oracle import assert_matches

CASES = [
    ("financial_series", reports.financial_series, reports.FINANCIAL_SERIES_SQL),
    ("latest_financials", reports.latest_financials, reports.LATEST_FINANCIALS_SQL),
    ("recent_weather", reports.recent_weather, reports.RECENT_WEATHER_SQL),
    ("weather_stats", reports.weather_stats, reports.WEATHER_STATS_SQL),
    ("latest_rows", reports.latest_rows, reports.LATEST_ROWS_SQL),
    ("table_profile", reports.table_profile, reports.TABLE_PROFILE_SQL),
    ("freshness", reports.freshness, reports.FRESHNESS_SQL),
    ("validate_schema", reports.validate_schema, reports.VALIDATE_SCHEMA_SQL),
    ("check_not_null", layers.check_not_null, layers.CHECK_NOT_NULL_SQL),
    ("check_unique", layers.check_unique, layers.CHECK_UNIQUE_SQL),
    ("check_accepted_values", layers.check_accepted_values, layers.CHECK_ACCEPTED_VALUES_SQL),
    ("check_no_duplicate_facts", layers.check_no_duplicate_facts, layers.CHECK_NO_DUPLICATE_FACTS_SQL),
    ("check_non_negative", layers.check_non_negative, layers.CHECK_NON_NEGATIVE_SQL),
    ("run_checks", layers.run_checks, layers.RUN_CHECKS_SQL),
    ("materialize_layers", layers.materialize_layers, layers.MATERIALIZE_LAYERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(fn(spark, data_dir), sql, data_dir)


FORMAT_CASES = [
    ("format_company_stats", reports.format_company_stats, reports.FORMAT_COMPANY_STATS_SQL),
    ("format_weather_stats", reports.format_weather_stats, reports.FORMAT_WEATHER_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", FORMAT_CASES, ids=[c[0] for c in FORMAT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_format_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0
