import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import alerts
from quarry.plans import monitoring
from tests.oracle import assert_matches

CASES = [
    ("alert_cooldown", monitoring.alert_cooldown, monitoring.ALERT_COOLDOWN_SQL),
    ("alert_recovery", monitoring.alert_recovery, monitoring.ALERT_RECOVERY_SQL),
    ("staleness_alerts", monitoring.staleness_alerts, monitoring.STALENESS_ALERTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_match_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0


def _events(spark, rows):
    base = dt.datetime(2026, 1, 5)
    data = [(i, "dag", "task", "run", 1, status, base + dt.timedelta(minutes=m)) for i, (m, status) in enumerate(rows)]
    return spark.createDataFrame(
        data, "event_id long, dag_id string, task_id string, run_id string, try_number int, status string, ts timestamp_ntz"
    )


def test_cooldown_counts_from_last_sent(spark):
    ev = _events(spark, [(0, "failed"), (40, "failed"), (60, "failed"), (100, "failed"), (130, "failed")])
    actions, _ = alerts.task_alerts(ev)
    got = [r["action"] for r in actions.orderBy("event_id").collect()]
    assert got == ["send", "suppress", "send", "suppress", "send"]


def test_recovery_clears_state(spark):
    ev = _events(spark, [(0, "up_for_retry"), (5, "failed"), (10, "success"), (15, "success"), (20, "failed"),
                         (25, "skipped")])
    actions, rec = alerts.task_alerts(ev)
    assert [r["action"] for r in actions.orderBy("event_id").collect()] == ["send", "suppress", "send"]
    rec_rows = rec.collect()
    assert [r["event_id"] for r in rec_rows] == [2]
    assert rec_rows[0]["alerted_at"] == dt.datetime(2026, 1, 5, 0, 0)


def test_result_ignores_arrival_order_and_duplicates(spark):
    rows = [(m, s) for m, s in [(0, "failed"), (30, "failed"), (61, "failed"), (200, "success"), (1500, "failed"),
                                (1530, "up_for_retry"), (1570, "failed"), (3000, "success")]]
    ev = _events(spark, rows)
    shuffled = ev.unionByName(ev.limit(3)).repartition(5).orderBy(F.rand(1))
    a1, r1 = alerts.task_alerts(ev)
    a2, r2 = alerts.task_alerts(shuffled)
    assert sorted(a1.collect()) == sorted(a2.collect())
    assert sorted(r1.collect()) == sorted(r2.collect())


def _simulate(events, cooldown=60):
    """Sequential brute-force model of the alert machine over (minute, status) events of one task."""
    last, out, rec = None, [], []
    for i, (m, status) in enumerate(events):
        if status in ("failed", "up_for_retry"):
            if last is None or m - last >= cooldown:
                out.append((i, "send"))
                last = m
            else:
                out.append((i, "suppress"))
        elif status == "success":
            if last is not None:
                rec.append(i)
            last = None
    return out, rec


@pytest.mark.parametrize("seed", [1, 2])
def test_long_runs_without_success_match_sequential_machine(spark, seed):
    import random

    rnd = random.Random(seed)
    minute, rows = 0, []
    for _ in range(400):
        minute += rnd.choice([1, 5, 20, 59, 60, 61, 200, 2000])
        rows.append((minute, rnd.choice(["failed", "up_for_retry", "failed", "skipped"] + ["success"] * (seed - 1))))
    actions, rec = alerts.task_alerts(_events(spark, rows))
    want, want_rec = _simulate(rows)
    assert [(r["event_id"], r["action"]) for r in actions.orderBy("event_id").collect()] == want
    assert [r["event_id"] for r in rec.orderBy("event_id").collect()] == want_rec
