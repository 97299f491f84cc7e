import datetime as dt

import pytest

from quarry.catalog import REVENUE_CONCEPT
from quarry.operators import companies as ops
from quarry.plans import companies
from tests.oracle import assert_matches

CASES = [
    ("company_ratios", companies.company_ratios, companies.COMPANY_RATIOS_SQL),
    ("quarterly_results", companies.quarterly_results, companies.QUARTERLY_RESULTS_SQL),
    ("company_master", companies.company_master, companies.COMPANY_MASTER_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_company_report_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0


def test_fourth_quarter_is_worked_out(spark):
    """Made-up figures: a year of 100 with three reported quarters, and the quarters of the year before."""
    day = dt.date
    rows = [(day(2023, 3, 31), "CY2023Q1", 10.0), (day(2023, 6, 30), "CY2023Q2", 20.0), (day(2023, 9, 30), "CY2023Q3", 30.0),
            (day(2023, 12, 30), "CY2023", 100.0), (day(2022, 12, 31), "CY2022Q4", 0.0), (day(2022, 3, 31), "CY2022Q1", 5.0),
            (day(2022, 6, 30), "CY2022", 70.0), (day(2023, 3, 31), "CY2023Q1I", 99.0), (day(2023, 3, 31), None, 98.0)]
    stg = spark.createDataFrame([("AAA", REVENUE_CONCEPT.upper(), end, day(2024, 1, 1), frame, value) for end, frame, value in rows],
                                "ticker string, metric string, period_end date, filed_date date, frame string, value double")
    got = {r.quarter_end: (r.value, r.derived, r.yoy_growth, r.trailing_year) for r in ops.quarterly_results(stg).collect()}
    assert got == {
        day(2022, 3, 31): (5.0, False, None, None), day(2022, 12, 31): (0.0, False, None, None),
        day(2023, 3, 31): (10.0, False, 1.0, None), day(2023, 6, 30): (20.0, False, None, None),
        day(2023, 9, 30): (30.0, False, None, 60.0), day(2023, 12, 31): (40.0, True, None, 100.0),
    }


def test_names_and_tickers_of_a_registrant(spark):
    """Made-up registrants: padded and unpadded numbers are one, and the newest filing with a name decides."""
    day = dt.date
    fct = spark.createDataFrame(
        [("7", "Old", "aa", day(2020, 1, 1), 2019), ("0000000007", "New", "AA", day(2021, 1, 1), 2020),
         ("7", "Unknown", "AB", day(2022, 1, 1), None), ("7", "Newer", "AA", day(2021, 1, 1), 2020), ("12345678901", "", "B", None, None)],
        "cik string, entity_name string, ticker string, filed_date date, fiscal_year int")
    directory = spark.createDataFrame([("AC", "0000000007"), ("X", "0000000009")], "ticker string, cik string")
    rows = [tuple(r) for r in ops.company_master(fct, directory).orderBy("cik").collect()]
    assert rows == [("0000000007", "New", ["Newer", "Old"], ["AA", "AB", "AC"], 2019, 2020),
                    ("12345678901", "Unknown", [], ["B"], None, None)]
