"""Alert cooldown and recovery as a per-key state machine, evaluated in parallel.

State per key is one optional ``last_sent`` time. An alerting event is sent
when there is no state or the last sent alert is at least ``cooldown`` old,
and then becomes the state; otherwise it is suppressed and the state stays.
A clearing event (success, fresh check) that finds the state set emits one
recovery and clears it; with no state it does nothing.

How this runs side by side over the days of one key is told in
:mod:`quarry.operators.cooldown`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.cooldown import cooldown_marks

SEND = "send"
SUPPRESS = "suppress"
RECOVERY = "recovery"


def alert_actions(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    order_id: str,
    is_alert: str,
    is_clear: str,
    cooldown_minutes: int = 60,
    drop_copies: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(actions of alerting events: send/suppress, recoveries with ``alerted_at``).

    ``events`` carries the key columns, ``ts``, ``order_id`` (the tiebreak after
    ``ts``) and two boolean columns marking alerting and clearing events;
    other events should be removed beforehand. Extra columns are kept. With
    ``drop_copies`` identical repeated rows count once.
    """
    rows = events.filter(F.col(is_alert) | F.col(is_clear))
    marked = cooldown_marks(rows.dropDuplicates() if drop_copies else rows, keys, ts, order_id, is_clear, cooldown_minutes)
    action = F.when(F.col("sent"), SEND).otherwise(SUPPRESS)
    acted = marked.filter(~F.col(is_clear)).withColumn("action", action).drop("sent", "alerted_at")
    return acted, marked.filter(F.col("alerted_at").isNotNull()).drop("sent")


def task_alerts(task_events: DataFrame, cooldown_minutes: int = 60) -> tuple[DataFrame, DataFrame]:
    """Cooldown actions and recoveries of scheduler task events, keyed by (dag_id, task_id)."""
    ev = (
        task_events.filter(F.col("status").isin("failed", "up_for_retry", "success"))
        .withColumn("_alert", F.col("status").isin("failed", "up_for_retry"))
        .withColumn("_clear", F.col("status") == "success")
        .select("event_id", "dag_id", "task_id", "ts", "status", "_alert", "_clear")
    )
    acted, rec = alert_actions(
        ev, ["dag_id", "task_id"], "ts", "event_id", "_alert", "_clear", cooldown_minutes, drop_copies=True
    )
    return (
        acted.select("event_id", "dag_id", "task_id", "ts", "status", "action"),
        rec.select("event_id", "dag_id", "task_id", "ts", "alerted_at"),
    )


def notifications(actions: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Sends, suppressions and recoveries as one notification table with message texts."""
    rec = recoveries.select(
        "event_id", "dag_id", "task_id", "ts", F.lit("success").alias("status"), F.lit(RECOVERY).alias("action")
    )
    rows = actions.select("event_id", "dag_id", "task_id", "ts", "status", "action").unionByName(rec)
    text = F.format_string(
        "[%s] %s.%s %s at %s",
        F.upper(F.col("action")),
        F.col("dag_id"),
        F.col("task_id"),
        F.col("status"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss"),
    )
    return rows.withColumn("message", F.when(F.col("action") == SUPPRESS, F.lit(None)).otherwise(text))
