"""The sliced cooldown against a plain walk through each key's events."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators import alerts
from quarry.operators.cooldown import DAY_US, Slices, cooldown_marks, outgoing

MINUTE = 60_000_000


def walked(events, cooldown):
    """``(sent, alerted_at)`` of every ``(time, clear)`` event of one key in order."""
    last, found = None, []
    for at, clear in events:
        if clear:
            found.append((False, last))
            last = None
        else:
            sent = last is None or at - last >= cooldown
            last = at if sent else last
            found.append((sent, None))
    return found


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 5, 20, 59, 60, 61, 200, 1400, 4000]), st.sampled_from([False] * 9 + [True])), min_size=1, max_size=80),
    st.sampled_from([0, 1, 60, 1440, 3000]),
)
def test_maps_of_days_lead_from_state_to_state(steps, minutes):
    at = np.cumsum([gap for gap, _ in steps]) * MINUTE
    clear = np.array([c for _, c in steps])
    cooldown = minutes * MINUTE
    slices = Slices(at // DAY_US, at, clear, cooldown)
    state, incoming = -1, []
    for change in slices.maps().itertuples(index=False):
        incoming.append(state)
        state = outgoing(state, cooldown, *change)
    sent = np.zeros(len(at), bool)
    sent[slices.alerts] = slices.sent(np.array(incoming))
    assert sent.tolist() == [s for s, _ in walked(zip(at.tolist(), clear.tolist()), cooldown)]


def test_a_task_that_never_succeeds_spreads_over_tasks(spark):
    """One key alerts every few minutes for a month; others come and go around it."""
    made, base = random.Random(4), dt.datetime(2026, 1, 5)
    events, minute = {("hot", None): []}, 0
    for _ in range(12_000):
        minute += made.choice([1, 2, 5, 7])
        events["hot", None].append((minute, False))
    for k in range(40):
        minute, events[f"key{k % 20}", k // 20] = 0, []
        for _ in range(60):
            minute += made.choice([1, 30, 59, 60, 600, 3000])
            events[f"key{k % 20}", k // 20].append((minute, made.random() < 0.2))
    rows = [(*key, i, base + dt.timedelta(minutes=m), c, "kept") for key, found in events.items() for i, (m, c) in enumerate(found)]
    made.shuffle(rows)
    frame = spark.createDataFrame(rows, "name string, part int, id long, ts timestamp_ntz, clear boolean, state string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        marked = cooldown_marks(frame, ["name", "part"], "ts", "id", "clear", 60)
        found = {((r.name, r.part), r.id): (r.sent, r.alerted_at) for r in marked.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {
        (key, i): (sent, None if last is None else base + dt.timedelta(minutes=last))
        for key, of_key in events.items() for i, (sent, last) in enumerate(walked(of_key, 60))
    }
    assert found == want


def test_no_events_give_no_rows(spark):
    frame = spark.createDataFrame([], "dag_id string, task_id string, event_id long, ts timestamp_ntz, status string")
    actions, recoveries = alerts.task_alerts(frame)
    assert actions.collect() == [] and recoveries.collect() == []
