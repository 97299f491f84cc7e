import pytest

from quarry.plans import marts
from tests.oracle import assert_matches

CASES = [
    ("stg_company_financials", marts.stg_company_financials, marts.STG_COMPANY_FINANCIALS_SQL),
    ("fct_company_financials", marts.fct_company_financials, marts.FCT_COMPANY_FINANCIALS_SQL),
    ("dim_company", marts.dim_company, marts.DIM_COMPANY_SQL),
    ("select_model_metrics", marts.select_model_metrics, marts.SELECT_MODEL_METRICS_SQL),
    ("pivot_metrics", marts.pivot_metrics, marts.PIVOT_METRICS_SQL),
    ("yoy_growth", marts.yoy_growth, marts.YOY_GROWTH_SQL),
    ("growth_features", marts.growth_features, marts.GROWTH_FEATURES_SQL),
    ("stg_weather_hourly", marts.stg_weather_hourly, marts.STG_WEATHER_HOURLY_SQL),
    ("fct_weather_hourly", marts.fct_weather_hourly, marts.FCT_WEATHER_HOURLY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(fn(spark, data_dir), sql, data_dir)
    assert n > 0
