"""Payload validation: a reject reason per bad document instead of a failed run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.sources.documents import facts_object, parse_forecasts, payload_keys, us_gaap_keys


class RejectedDocuments(ValueError):
    """Raised in strict mode when any document is rejected."""


def facts_reject_reason() -> Column:
    keys = payload_keys()
    return (
        F.when(keys.isNull(), F.lit("corrupt"))
        .when(F.size(keys) == 0, F.lit("empty"))
        .when(facts_object().isNull(), F.lit("no_facts"))
        .when(us_gaap_keys().isNull(), F.lit("no_us_gaap"))
    )


def validate_facts_payloads(docs: DataFrame) -> DataFrame:
    """doc_id, ticker, valid, reject_reason for every filing document."""
    reason = facts_reject_reason()
    return docs.select("doc_id", "ticker", reason.isNull().alias("valid"), reason.alias("reject_reason"))


def forecast_reject_reason() -> Column:
    keys = payload_keys()
    hourly_keys = F.map_keys(F.from_json("payload", "hourly MAP<STRING, STRING>")["hourly"])
    times = F.col("doc.hourly.time")
    temps = F.col("doc.hourly.temperature_2m")
    return (
        F.when(keys.isNull(), F.lit("corrupt"))
        .when(~F.array_contains(keys, "hourly") | ~F.array_contains(keys, "hourly_units"), F.lit("missing_keys"))
        .when(F.coalesce(~F.array_contains(hourly_keys, "temperature_2m"), F.lit(True)), F.lit("no_temperature"))
        .when(times.isNull() | temps.isNull() | (F.size(times) != F.size(temps)), F.lit("length_mismatch"))
    )


def validate_forecast_payloads(docs: DataFrame) -> DataFrame:
    """doc_id, location_id, valid, reject_reason for every forecast document."""
    reason = forecast_reject_reason()
    return parse_forecasts(docs).select(
        "doc_id", "location_id", reason.isNull().alias("valid"), reason.alias("reject_reason")
    )


def split_valid(docs: DataFrame, reason: Column, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted documents, rejects with doc_id and reason)."""
    base = with_columns_once(parsed if parsed is not None else docs, {"reject_reason": reason})
    accepted = base.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = base.filter(F.col("reject_reason").isNotNull()).select("doc_id", "reject_reason")
    return accepted, rejects


def raise_if_rejected(rejects: DataFrame) -> None:
    """Strict mode: fail the run when any document was rejected."""
    first = rejects.limit(1).collect()
    if first:
        raise RejectedDocuments(f"document {first[0]['doc_id']} rejected: {first[0]['reject_reason']}")
