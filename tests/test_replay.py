from __future__ import annotations

import pytest

from quarry.plans import replay
from quarry.sources.sinks import Warehouse
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replayed_hours_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(replay.weather_replay(spark, data_dir), replay.WEATHER_REPLAY_SQL, data_dir) > 0


def test_a_repeated_replay_adds_nothing(spark, sf0001):
    wh = Warehouse(spark)
    first = sorted(map(repr, replay.weather_replay(spark, sf0001, wh).collect()))
    appended = spark.read.parquet(f"{wh.root}/weather_consumer/appended").count()
    again = replay.weather_replay(spark, sf0001, Warehouse(spark, root=wh.root))
    assert sorted(map(repr, again.collect())) == first
    assert spark.read.parquet(f"{wh.root}/weather_consumer/appended").count() == appended > 0
    messages = spark.read.parquet(f"{wh.root}/topics")
    assert messages.select("key").distinct().count() * 2 == messages.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_companies_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(replay.financials_refresh(spark, data_dir), replay.FINANCIALS_REFRESH_SQL, data_dir) > 0


def test_cuts_and_repeats_of_refreshes_change_nothing(spark, odd):
    def rows(df):
        return sorted(map(repr, df.select(sorted(df.columns)).collect()))

    whole = rows(replay.financials_refresh(spark, odd, run_days=1000))
    wh = Warehouse(spark)
    assert rows(replay.financials_refresh(spark, odd, wh, run_days=40)) == whole
    assert rows(replay.financials_refresh(spark, odd, Warehouse(spark, root=wh.root))) == whole
