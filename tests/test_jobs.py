import pytest

from quarry.plans import jobs
from quarry.sources import topics
from tests.oracle import assert_matches

CASES = [
    ("financials_producer", jobs.financials_producer, jobs.FINANCIALS_PRODUCER_SQL),
    ("weather_producer", jobs.weather_producer, jobs.WEATHER_PRODUCER_SQL),
    ("financials_end_to_end", jobs.financials_end_to_end, jobs.FINANCIALS_END_TO_END_SQL),
    ("weather_end_to_end", jobs.weather_end_to_end, jobs.WEATHER_END_TO_END_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(fn(spark, data_dir), sql, data_dir) > 0


def test_forecast_messages_decode_back(spark, sf001):
    from pyspark.sql import functions as F

    records = jobs.weather_producer(spark, sf001)
    msgs = jobs.forecast_messages(records, "run-x")
    rows = topics.as_topic_rows(msgs, "forecast-hourly").select(
        "*",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit("2026-01-05 00:00:00").cast("timestamp_ntz").alias("timestamp"),
    )
    decoded, bad = topics.cast_forecast_messages(rows)
    assert bad.count() == 0
    cols = ["location_id", "temperature_2m", "latitude", "longitude", "elevation", "timezone",
            "utc_offset_seconds", "imported_at"]
    got = decoded.select(F.date_format("time", "yyyy-MM-dd'T'HH:mm").alias("time"), *cols)
    assert sorted(got.collect(), key=repr) == sorted(records.select("time", *cols).collect(), key=repr)


def test_strict_mode_fails_on_rejects(spark, sf001):
    from quarry.operators.validate import RejectedDocuments

    with pytest.raises(RejectedDocuments):
        jobs.financials_producer(spark, sf001, strict=True)
