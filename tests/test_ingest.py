import pytest

from quarry.plans import ingest
from tests.oracle import assert_matches

CASES = [
    ("validate_facts_payloads", ingest.validate_facts_payloads, ingest.VALIDATE_FACTS_PAYLOADS_SQL),
    ("read_company_facts", ingest.read_company_facts, ingest.READ_COMPANY_FACTS_SQL),
    ("match_concepts", ingest.match_concepts, ingest.MATCH_CONCEPTS_SQL),
    ("flatten_company_facts", ingest.flatten_company_facts, ingest.FLATTEN_COMPANY_FACTS_SQL),
    ("ingest_counts", ingest.ingest_counts, ingest.INGEST_COUNTS_SQL),
    ("annual_filings", ingest.annual_filings, ingest.ANNUAL_FILINGS_SQL),
    ("read_ticker_directory", ingest.read_ticker_directory, ingest.READ_TICKER_DIRECTORY_SQL),
    ("resolve_cik", ingest.resolve_cik, ingest.RESOLVE_CIK_SQL),
    ("validate_forecast_payloads", ingest.validate_forecast_payloads, ingest.VALIDATE_FORECAST_PAYLOADS_SQL),
    ("read_forecasts", ingest.read_forecasts, ingest.READ_FORECASTS_SQL),
    ("flatten_forecast", ingest.flatten_forecast, ingest.FLATTEN_FORECAST_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(fn(spark, data_dir), sql, data_dir)
    assert n > 0
