import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from quarry.operators import history as ops
from quarry.plans import history, monitoring
from tests.oracle import assert_matches

CASES = [
    ("filing_restatements", history.filing_restatements, history.FILING_RESTATEMENTS_SQL),
    ("weather_gap_report", history.weather_gap_report, history.WEATHER_GAP_REPORT_SQL),
    ("forecast_accuracy", history.forecast_accuracy, history.FORECAST_ACCURACY_SQL),
    ("task_incidents", monitoring.task_incidents, monitoring.TASK_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0


def _hours_frame(spark, rows):
    return spark.createDataFrame(
        [Row(location_id=site, time=None if h is None else h * 3600) for site, h in rows],
        "location_id bigint, time bigint",
    )


def _brute_gaps(rows):
    out = {}
    for site in {s for s, h in rows if h is not None}:
        hs = sorted({h for s, h in rows if s == site and h is not None})
        steps = [b - a for a, b in zip(hs, hs[1:])]
        holes = [s - 1 for s in steps if s > 1]
        out[site] = (hs[-1] - hs[0] + 1, len(hs), hs[-1] - hs[0] + 1 - len(hs), len(holes), max(holes, default=0))
    return out


def test_gaps_across_block_edges(spark):
    # Blocks of 4 hours: holes inside a block, on its edge and spanning several blocks.
    rows = [(1, h) for h in [0, 1, 3, 4, 7, 8, 20, 21, 22, 23, 24]]
    rows += [(1, 3), (1, 3), (1, None), (2, 5), (3, -6), (3, -1), (3, 2)]
    got = {
        r.location_id: (r.expected_hours, r.stored_hours, r.missing_hours, r.gap_count, r.longest_gap_hours)
        for r in ops.weather_gaps(_hours_frame(spark, rows), block_hours=4).collect()
    }
    assert got == _brute_gaps(rows)
    assert got[2] == (1, 1, 0, 0, 0)


def test_gap_report_wall_clock_bounds(spark):
    rows = [(7, 0), (7, 49)]
    r = ops.weather_gaps(_hours_frame(spark, rows)).collect()[0]
    assert r.first_hour == dt.datetime(1970, 1, 1, 0, 0)
    assert r.last_hour == dt.datetime(1970, 1, 3, 1, 0)
    assert (r.missing_hours, r.gap_count, r.longest_gap_hours) == (48, 1, 48)


def _facts(spark, rows):
    return spark.createDataFrame(
        [
            Row(ticker=t, metric="Assets", period_end=dt.date(2023, 12, 31), fiscal_period=fp,
                frame=fr, filed_date=fd, value=v)
            for t, fp, fr, fd, v in rows
        ],
        "ticker string, metric string, period_end date, fiscal_period string, frame string, "
        "filed_date date, value double",
    )


def test_restatement_first_and_latest_filing(spark):
    d1, d2, d3 = dt.date(2024, 2, 1), dt.date(2024, 5, 1), dt.date(2025, 2, 1)
    rows = [
        ("AAA", "FY", "CY2023", d1, 10.0),
        ("AAA", "FY", "", d2, 11.0),
        ("AAA", "FY", "", d3, 12.0),
        ("AAA", "FY", "CY2023Q4", d1, 3.0),  # three-month figure of the same period: its own fact
        ("BBB", "FY", "", d1, 5.0),
        ("BBB", "FY", "", d3, 5.0),  # re-reported unchanged
        ("CCC", "FY", "", d1, 1.0),
        ("CCC", "FY", "", d1, 2.0),  # two values on one day only: not a restatement
        ("DDD", "FY", None, d1, 7.0),
        ("DDD", "FY", None, d2, None),  # no number
        ("EEE", None, "", d1, 1.0),
        ("EEE", None, "", d2, 4.0),
    ]
    got = {
        (r.ticker, r.three_month): (r.first_filed_date, r.first_value, r.latest_filed_date, r.latest_value,
                                    r.change, r.reported_rows)
        for r in ops.filing_restatements(_facts(spark, rows)).collect()
    }
    assert got == {
        ("AAA", False): (d1, 10.0, d3, 12.0, 2.0, 3),
        ("EEE", False): (d1, 1.0, d2, 4.0, 3.0, 2),
    }


PROPERTY_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@PROPERTY_SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 2, 3]), st.one_of(st.none(), st.integers(-30, 60))), min_size=1, max_size=40
    ),
    block=st.sampled_from([1, 2, 5, 720]),
)
def test_gaps_match_brute_force(spark, rows, block):
    got = {
        r.location_id: (r.expected_hours, r.stored_hours, r.missing_hours, r.gap_count, r.longest_gap_hours)
        for r in ops.weather_gaps(_hours_frame(spark, rows), block_hours=block).collect()
    }
    assert got == _brute_gaps(rows)


def _brute_restatements(rows):
    facts = {}
    for t, fp, fr, fd, v in rows:
        if fd is None or v is None:
            continue
        three = fr is not None and len(fr) == 8 and fr.startswith("CY") and fr[6] == "Q"
        facts.setdefault((t, fp, three), []).append((fd, v))
    out = {}
    for key, filings in facts.items():
        first, latest = min(filings), max(filings)
        if first[0] < latest[0] and first[1] != latest[1]:
            out[key] = (first[0], first[1], latest[0], latest[1], len(filings))
    return out


@PROPERTY_SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["A", "B"]),
            st.one_of(st.none(), st.sampled_from(["FY", "Q1"])),
            st.one_of(st.none(), st.sampled_from(["", "CY2023", "CY2023Q4", "CY2023Q4I"])),
            st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2025, 1, 1)])),
            st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.0, 3.0])),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_restatements_match_brute_force(spark, rows):
    got = {
        (r.ticker, r.fiscal_period, r.three_month): (
            r.first_filed_date, r.first_value, r.latest_filed_date, r.latest_value, r.reported_rows
        )
        for r in ops.filing_restatements(_facts(spark, rows)).collect()
    }
    assert got == _brute_restatements(rows)
