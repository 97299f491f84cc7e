"""Incidents of scheduled tasks: from the first failure to the next success."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.catalog import ALERT_COOLDOWN_MINUTES
from quarry.functions.casts import micros_between
from quarry.operators.alerts import SEND, task_alerts

TASK = ["dag_id", "task_id"]


def task_incidents(task_events: DataFrame, cooldown_minutes: int = ALERT_COOLDOWN_MINUTES) -> DataFrame:
    """One row per incident with its start, recovery, downtime, failures, retries and alerts sent.

    Events that follow the same number of successes of their task belong
    together, with the success that ends them. Successes are counted by day
    first, so that the events of a task are spread over as many tasks of Spark
    as it has days.
    """
    actions, _ = task_alerts(task_events, cooldown_minutes)
    successes = task_events.filter(F.col("status") == "success").select("event_id", *TASK, "ts", "status").dropDuplicates()
    events = actions.unionByName(successes, allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    success = F.count_if(F.col("status") == "success")
    before_day = Window.partitionBy(*TASK).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = successes.groupBy(*TASK, F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = events.select(*TASK, "day").distinct().join(days, [*TASK, "day"], "left")
    days = days.select(*TASK, "day", F.coalesce(F.sum("n").over(before_day), F.lit(0)).alias("before"))
    within_day = Window.partitionBy(*TASK, "day").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = events.withColumn("earlier", success.over(within_day)).join(days, [*TASK, "day"])
    failed = F.col("status") != "success"
    incidents = numbered.groupBy(*TASK, (F.col("before") + F.col("earlier")).alias("successes")).agg(
        F.min(F.when(failed, F.struct("ts", "event_id"))).alias("first"),
        F.max(F.when(~failed, F.col("ts"))).alias("recovered_at"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "up_for_retry").alias("n_retries"),
        F.count_if(F.col("action") == SEND).alias("n_alerts"),
    )
    return incidents.filter(F.col("first").isNotNull()).select(
        F.col("first.event_id").alias("first_event_id"), *TASK, F.col("first.ts").alias("started_at"), "recovered_at",
        (micros_between("recovered_at", "first.ts") / F.lit(6e7)).alias("minutes_down"), "n_failed", "n_retries", "n_alerts",
    )
