"""Anomaly job: growth features, one isolation forest over all companies, scores and flags.

A run computes the feature table once (written, then read by both fit and
score), fits the forest, stores its nodes under the run id, scores every
company-year, writes the scored rows, flags them against the exact
contamination quantile, fully refreshes the anomalies table and appends the
run record to the model-run ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import CONTAMINATION, DEFAULT_AS_OF, FEATURES, N_ESTIMATORS, SEED
from quarry.functions.casts import strict_date
from quarry.operators import dedup, iforest, reports_model, staging
from quarry.plans import marts
from quarry.schemas import MODEL_RUNS
from quarry.session import new_run_id
from quarry.sources.sinks import Warehouse

KEYS = ["ticker", "fiscal_year"]

# Date of the earlier run when two runs are compared.
KNOWN_BY = "2025-12-31"


@dataclass
class AnomalyRun:
    run_id: str
    warehouse: Warehouse
    psi: int
    threshold: float | None
    n_total: int
    n_anomalies: int

    @property
    def features(self) -> DataFrame:
        return self.warehouse.read("model_features")

    @property
    def anomalies(self) -> DataFrame:
        return self.warehouse.read("fct_anomalies")

    @property
    def scores(self) -> DataFrame:
        return self.warehouse.read("model_scores")

    @property
    def ledger(self) -> DataFrame:
        return self.warehouse.read("model_runs")

    def forest(self) -> DataFrame:
        return stored_forest(self.warehouse, self.run_id)


def stored_forest(wh: Warehouse, run_id: str) -> DataFrame:
    """The node table stored by run ``run_id``."""
    nodes = wh.spark.read.parquet(wh.location("model_forests")).filter(F.col("run_id") == run_id)
    return nodes.select([f.name for f in iforest.NODE_SCHEMA.fields])


def forest_arrays(wh: Warehouse, run_id: str) -> iforest.ForestArrays:
    nodes = stored_forest(wh, run_id).toPandas()
    roots = nodes[nodes["node_id"] == 0]
    psi = int(roots["size"].max()) if len(roots) else 0
    return iforest.ForestArrays(nodes, FEATURES, psi)


def run_model(
    features: DataFrame,
    wh: Warehouse,
    contamination: float = CONTAMINATION,
    n_estimators: int = N_ESTIMATORS,
    seed: int = SEED,
    as_of: str = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> AnomalyRun:
    spark = wh.spark
    run_id = run_id or new_run_id()
    wh.replace("model_features", features.select(*KEYS, "revenue", "net_income", *FEATURES))
    feats = wh.read("model_features")
    nodes, psi = iforest.fit(feats, KEYS, FEATURES, n_estimators, seed)
    nodes.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(
        wh.location("model_forests")
    )
    forest = forest_arrays(wh, run_id) if psi > 0 else None
    inputs = feats.select(*KEYS, *FEATURES)
    unscored = inputs.withColumn("anomaly_score", F.lit(None).cast("double"))
    wh.replace("model_scores", unscored if forest is None else iforest.score(inputs, forest))
    scored = wh.read("model_scores")
    flagged, thr = iforest.flag(scored, contamination)
    result = flagged.select(
        *KEYS,
        *FEATURES,
        "is_anomaly",
        "anomaly_score",
        F.lit(as_of).cast("timestamp_ntz").alias("detected_at"),
        F.lit(run_id).alias("run_id"),
    )
    wh.replace("fct_anomalies", result)
    anomalies = wh.read("fct_anomalies")
    counts = anomalies.agg(F.count_if("is_anomaly").alias("a"), F.count(F.lit(1)).alias("n")).first()
    n_anom, n_total = int(counts["a"]), int(counts["n"])
    example = [
        [r[c] for c in FEATURES] for r in feats.orderBy(*KEYS).select(*FEATURES).limit(5).collect()
    ]
    ledger_row = (
        run_id, float(contamination), int(n_estimators), int(seed), n_anom, n_total,
        (n_anom / n_total) if n_total else 0.0, thr, list(FEATURES), example,
    )
    wh.append("model_runs", spark.createDataFrame([ledger_row], MODEL_RUNS))
    return AnomalyRun(run_id, wh, psi, thr, n_total, n_anom)


def anomaly_job(spark: SparkSession, data_dir: str, wh: Warehouse | None = None, **params) -> AnomalyRun:
    """Features from the fact mart of ``data_dir``, then :func:`run_model` in ``wh`` or a fresh warehouse."""
    return run_model(marts.growth_features(spark, data_dir), wh or Warehouse(spark), **params)


def known_facts(raw: DataFrame, known_by: str) -> DataFrame:
    """The raw facts that had been filed by a date; those without a real filing date are out."""
    return raw.filter(strict_date("filed_date") <= F.lit(known_by).cast("date"))


def compare_anomaly_runs(
    spark: SparkSession, data_dir: str, known_by: str = KNOWN_BY, wh: Warehouse | None = None, **params
) -> DataFrame:
    """What the anomaly job says of each company-year with the facts known by ``known_by`` and with all facts.

    Both runs go into one warehouse, whose anomalies table then has the later run.
    """
    wh = wh or Warehouse(spark)
    raw = marts.raw_financials(spark, data_dir)
    sides = []
    for side, facts in (("earlier", known_facts(raw, known_by)), ("later", raw)):
        fct = dedup.fct_company_financials(staging.stg_company_financials(facts))
        run = run_model(marts.growth_features_from_fct(fct), wh, **params)
        wh.replace(f"{side}_anomalies", run.anomalies)
        values = {c: c for c in FEATURES} | {"anomaly_score": "score", "is_anomaly": "is_anomaly"}
        sides.append(wh.read(f"{side}_anomalies").select(*KEYS, *[F.col(c).alias(f"{side}_{n}") for c, n in values.items()]))
    before, after = (F.coalesce(f"{side}_is_anomaly", F.lit(False)) for side in ("earlier", "later"))
    change = F.when(after & ~before, "raised").when(before & ~after, "cleared").otherwise("same")
    return sides[0].join(sides[1], KEYS, "full").withColumn("change", change)


def anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_job(spark, data_dir).anomalies


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, _ = iforest.fit(marts.growth_features(spark, data_dir), KEYS, FEATURES, N_ESTIMATORS, SEED)
    return nodes


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_job(spark, data_dir).scores.select(*KEYS, "anomaly_score")


def iforest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    run = anomaly_job(spark, data_dir)
    return run.anomalies.select(
        *KEYS, "anomaly_score", F.lit(run.threshold).cast("double").alias("threshold"), "is_anomaly"
    )


def model_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_job(spark, data_dir).ledger


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_model.anomaly_summary(anomaly_job(spark, data_dir).anomalies)


def write_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_job(spark, data_dir).anomalies


def rescore(wh: Warehouse, run_id: str, features: DataFrame) -> DataFrame:
    """Score ``features`` with the forest and threshold stored by run ``run_id``; no refitting."""
    forest = forest_arrays(wh, run_id)
    thr = wh.read("model_runs").filter(F.col("run_id") == run_id).select("threshold").first()["threshold"]
    scored = iforest.score(features.select(*KEYS, *FEATURES), forest)
    return scored.select(
        *KEYS,
        "anomaly_score",
        (F.col("anomaly_score") < F.lit(thr).cast("double")).alias("is_anomaly"),
        F.lit(run_id).alias("run_id"),
    )


def model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    run = anomaly_job(spark, data_dir)
    return rescore(run.warehouse, run.run_id, marts.growth_features(spark, data_dir))


def ranked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_model.ranked_anomalies(anomaly_job(spark, data_dir).anomalies)


def anomaly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_model.anomaly_points(anomaly_job(spark, data_dir).anomalies)


def format_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_model.format_anomaly_table(reports_model.ranked_anomalies(anomaly_job(spark, data_dir).anomalies))
