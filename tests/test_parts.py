"""Tables stored in parts, and marts that are refreshed part by part."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import dedup, staging
from quarry.plans import layers
from quarry.sources.sinks import PART, Warehouse, stored_version
from quarry.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def files_by_part(wh, table):
    """Names of the files in each part's folder."""
    root = stored_version(wh.spark, wh.location(table)).removeprefix("file:")
    return {d: sorted(f for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")) for d in os.listdir(root) if "=" in d}


def test_parts_are_replaced_alone(spark):
    wh = Warehouse(spark)
    part = F.when(F.col("id") % 4 > 0, F.col("id") % 4).cast("int")
    wh.replace("numbers", spark.range(20).withColumn("stored", F.lit("old")), part)
    before = files_by_part(wh, "numbers")
    changed = wh.read("numbers", [1, None]).withColumn("stored", F.lit("new")).unionByName(
        spark.createDataFrame([(101, "new")], "id long, stored string"))
    wh.replace_parts("numbers", changed, part)
    after = files_by_part(wh, "numbers")
    assert {d for d in after if after[d] != before.get(d)} == {f"{PART}=1", f"{PART}=__HIVE_DEFAULT_PARTITION__"}
    want = [(i, "new" if i % 4 < 2 else "old") for i in range(20)] + [(101, "new")]
    assert sorted(tuple(r) for r in wh.read("numbers").collect()) == want
    again = Warehouse(spark, root=wh.root)
    assert sorted(tuple(r) for r in again.read("numbers").collect()) == want
    assert {r.id for r in again.read("numbers", [3]).collect()} == {3, 7, 11, 15, 19}


def test_tables_change_between_whole_and_parts(spark):
    wh = Warehouse(spark)
    for n, part in ((3, None), (5, F.col("id") % 2), (0, F.col("id") % 2), (4, F.col("id") % 3), (6, None)):
        wh.replace("numbers", spark.range(n), part)
        assert sorted(r.id for r in wh.read("numbers").collect()) == list(range(n))
    wh.replace_parts("numbers", spark.createDataFrame([(1,), (7,)], "id long"), F.col("id") % 2)
    assert sorted(r.id for r in wh.read("numbers").collect()) == [0, 1, 2, 4, 7]


def test_refreshed_fact_marts_equal_a_rebuild_and_touch_only_their_years(spark, odd):
    raw = read_table(spark, odd, "reported_facts")
    late = F.coalesce(F.substring("period_end", 1, 4) == F.lit("2023"), F.lit(False)) & (F.xxhash64("ticker", "metric", "value") % 2 == 0)
    wh = Warehouse(spark)
    layers.refresh_stocks(wh, raw.filter(~late), raw.filter(~late))
    before = files_by_part(wh, "fct_company_financials")
    years = layers.refresh_stocks(wh, raw, raw.filter(late))
    after = files_by_part(wh, "fct_company_financials")
    assert years == [2023] and {d for d in after if after[d] != before.get(d)} == {f"{PART}=2023"}
    full = dedup.fct_company_financials(staging.stg_company_financials(raw))
    assert rows(wh.read("fct_company_financials")) == rows(full)
    assert rows(wh.read("dim_company")) == rows(dedup.dim_company(full))


def test_refreshed_hourly_mart_equals_a_rebuild_and_touches_only_its_week(spark, odd):
    raw = read_table(spark, odd, "weather_hourly")
    day = F.to_date(F.timestamp_seconds("time"))
    late = F.coalesce(day == F.lit("2026-02-03").cast("date"), F.lit(False)) & (F.col("location_id") % 2 == 0)
    wh = Warehouse(spark)
    layers.refresh_weather(wh, raw.filter(~late), raw.filter(~late))
    before = files_by_part(wh, "fct_weather_hourly")
    layers.refresh_weather(wh, raw, raw.filter(late))
    after = files_by_part(wh, "fct_weather_hourly")
    assert {d for d in after if after[d] != before.get(d)} == {f"{PART}=2026-02-02"}
    assert rows(wh.read("fct_weather_hourly")) == rows(dedup.fct_weather_hourly(staging.stg_weather_hourly(raw)))
