"""Property tests: operators against brute-force Python on generated rows with NULLs and ties."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import dedup, features, staging

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

RAW_COLS = "ticker string, cik string, entity_name string, metric string, label string, period_end string, " \
           "value string, filed_date string, form_type string, fiscal_year int, fiscal_period string, frame string"



def maybe(strategy):
    return st.one_of(st.none(), strategy)


fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        maybe(st.sampled_from(["1", "01"])),
        st.just("Acme"),
        st.sampled_from(["NetIncomeLoss", "Assets"]),
        st.just("L"),
        maybe(st.sampled_from(["2023-12-31", "2022-12-31", "2023-02-30"])),
        maybe(st.sampled_from(["1", "2", "-3", "x"])),
        maybe(st.sampled_from(["2024-01-01", "2024-02-01", ""])),
        st.sampled_from(["10-K", "10-K/A"]),
        maybe(st.sampled_from([2022, 2023])),
        st.sampled_from(["FY", "Q1"]),
        maybe(st.sampled_from(["", "CY2023", "CY2023Q4"])),
    ),
    min_size=1,
    max_size=25,
)


def _date(s):
    if s is None or len(s) != 10:
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _num(s):
    try:
        return float(s) if s is not None and s.lstrip("-").replace(".", "", 1).isdigit() else None
    except ValueError:
        return None


def _brute_fct(rows):
    staged = []
    for r in rows:
        if r[0] is None or r[3] is None:
            continue
        staged.append((r[0], r[1], r[2], r[3], r[4], _date(r[5]), _num(r[6]), _date(r[7]), r[8], r[9], r[10], r[11]))
    groups = {}
    for r in staged:
        if r[10] != "FY":
            continue
        groups.setdefault((r[0], r[3], r[5], r[10]), []).append(r)

    def asc(v):
        return (v is None, v if v is not None else 0)

    def desc(v):
        return (v is None, -v.toordinal() if isinstance(v, dt.date) else (-v if v is not None else 0))

    out = []
    for g in groups.values():
        g.sort(key=lambda r: (desc(r[7]), (r[11] is None, r[11] or ""), desc(r[6]), desc(r[9]),
                              (r[1] is None, r[1] or ""), (r[2] is None, r[2] or ""), (r[4] is None, r[4] or ""),
                              (r[8] is None, r[8] or "")))
        out.append(g[0])
    return sorted(out, key=repr)


@SETTINGS
@given(fact_rows)
def test_fact_mart_equals_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, RAW_COLS)
    got = dedup.fct_company_financials(staging.stg_company_financials(raw)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_fct(rows)


@SETTINGS
@given(fact_rows)
def test_fact_mart_is_idempotent(spark, rows):
    raw = spark.createDataFrame(rows, RAW_COLS)
    once = dedup.fct_company_financials(staging.stg_company_financials(raw))
    twice = dedup.fct_company_financials(once.unionByName(once))
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(2000, 2012), maybe(st.sampled_from([0.0, 1.0, -2.0, 5.5]))),
                min_size=1, max_size=10, unique_by=lambda t: t[0]))
def test_growth_equals_brute_force(spark, years):
    rows = [("T", y, v, v) for y, v in years]
    pivot = spark.createDataFrame(rows, "ticker string, fiscal_year int, revenue double, net_income double")
    got = {r["fiscal_year"]: r["revenue_yoy_pct"] for r in features.yoy_growth(pivot).collect()}
    ordered = sorted(years)
    for i, (y, v) in enumerate(ordered):
        prev = ordered[i - 1][1] if i else None
        want = None if prev in (None, 0.0) or v is None else v / prev - 1
        assert got[y] == want
