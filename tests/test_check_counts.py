"""Check reports added up from stored counts against a run over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import check_counts, quality
from quarry.operators.union import union_batches
from quarry.plans import layers


def test_counts_of_parts_add_up_to_the_full_report(spark, odd):
    wh, _ = layers.build(spark, odd)
    models = dict(layers.models(wh))
    # Rows that the marts' own rules would not let through, made up so that every kind of check fails.
    facts = models["fct_company_financials"]
    models["fct_company_financials"] = union_batches([facts, facts.limit(5), facts.limit(3).withColumn("ticker", F.lit(None).cast("string"))])
    hours = models["fct_weather_hourly"]
    models["fct_weather_hourly"] = union_batches([hours, hours.limit(7), hours.limit(2).withColumn("location_id", F.lit(None).cast("long"))])
    accepted = layers.accepted_tickers(spark, odd).filter("ticker > 'K'")
    parts = {
        "stg_company_financials": F.xxhash64("ticker", "value") % 3, "fct_company_financials": F.year("period_end"),
        "stg_weather_hourly": F.xxhash64("latitude", "imported_at") % 4, "fct_weather_hourly": F.to_date("observation_time"),
    }
    counts = union_batches([
        check_counts.partial_counts(m, models[m], p) for m, p in parts.items()
    ])
    found = check_counts.counted_report(counts, models["dim_company"], accepted, ("stocks", "weather"))
    want = quality.check_report(models, accepted)
    assert sorted(map(tuple, found.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_no_rows_pass_every_check(spark, odd):
    wh, _ = layers.build(spark, odd)
    none = {m: df.limit(0) for m, df in layers.models(wh).items()}
    counts = union_batches([check_counts.partial_counts(m, none[m]) for m in none if m != "dim_company"])
    report = check_counts.counted_report(counts, none["dim_company"], layers.accepted_tickers(spark, odd), ("stocks", "weather")).collect()
    assert len(report) == 20 and {(r.failures, r.status) for r in report} == {(0, "pass")}
