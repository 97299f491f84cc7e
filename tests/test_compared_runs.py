import math

from quarry.functions.casts import strict_date
from quarry.plans import anomaly, marts
from quarry.sources.sinks import Warehouse


def test_runs_are_compared_by_what_was_known(spark, sf001):
    wh = Warehouse(spark)
    rows = anomaly.compare_anomaly_runs(spark, sf001, wh=wh).collect()
    assert len({(r.ticker, r.fiscal_year) for r in rows}) == len(rows) > 0
    features = {(r.ticker, r.fiscal_year): (r.revenue_yoy_pct, r.net_income_yoy_pct) for r in marts.growth_features(spark, sf001).collect()}
    later = {(r.ticker, r.fiscal_year): (r.later_revenue_yoy_pct, r.later_net_income_yoy_pct) for r in rows if r.later_score is not None}
    assert later == features
    for side in ("earlier", "later"):
        flags = [r[f"{side}_is_anomaly"] for r in rows if r[f"{side}_score"] is not None]
        assert 0 < sum(flags) <= math.ceil(0.05 * len(flags))
    expected = {(True, False): "cleared", (False, True): "raised"}
    assert all(r.change == expected.get((bool(r.earlier_is_anomaly), bool(r.later_is_anomaly)), "same") for r in rows)
    runs = wh.read("model_runs")
    assert runs.count() == 2 and all(anomaly.stored_forest(wh, r.run_id).count() > 0 for r in runs.collect())
    assert wh.read("fct_anomalies").count() == len(later)


def test_runs_over_the_same_facts_agree(spark, odd, tmp_path):
    dated = marts.raw_financials(spark, odd).filter(strict_date("filed_date").isNotNull())
    dated.write.parquet(str(tmp_path / "reported_facts.parquet"))
    rows = anomaly.compare_anomaly_runs(spark, str(tmp_path), known_by="9999-12-31")
    differs = "NOT earlier_score <=> later_score OR NOT earlier_is_anomaly <=> later_is_anomaly OR change != 'same'"
    assert rows.count() > 0 and rows.filter(differs).isEmpty()
