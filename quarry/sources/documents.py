"""Scans of landed JSON documents: company facts, hourly forecasts, the ticker directory.

Documents land as rows of (id, request, fetch time, payload text). Parsing
uses declared schemas. JSON functions stop reading at the end of the first
value, so a payload counts as complete only if it is still a single value when
set in brackets, alone and before another value. Whether a field is an object is
told by parsing it as one, as text that looks like an object is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.functions.identifiers import pad_cik
from quarry.schemas import COMPANY_FACTS, FORECAST


def one_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing but white space around it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    first_of_two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & first_of_two, F.lit(False))


def payload_keys(payload: str = "payload") -> Column:
    """Top-level keys of a JSON object; NULL when the text is not one complete JSON object."""
    return F.when(one_json_value(F.col(payload)), F.json_object_keys(F.col(payload)))


def facts_object(payload: str = "payload") -> Column:
    """The object ``facts``; NULL when it is missing or anything else."""
    return F.from_json(payload, "facts STRUCT<`us-gaap`: MAP<STRING, STRING>>")["facts"]


def us_gaap_keys(payload: str = "payload") -> Column:
    return F.map_keys(facts_object(payload)["us-gaap"])


def read_company_facts(docs: DataFrame) -> DataFrame:
    """One typed row per filing document, tagged with the ticker it was fetched for."""
    head = F.from_json("payload", "cik BIGINT, entityName STRING")
    corrupt = payload_keys().isNull()
    n_concepts = F.size(us_gaap_keys())
    return docs.select(
        "doc_id",
        "ticker",
        "fetched_at",
        corrupt.alias("corrupt"),
        F.when(~corrupt, head["cik"]).alias("cik"),
        F.when(~corrupt, head["entityName"]).alias("entity_name"),
        F.when(~corrupt & us_gaap_keys().isNotNull(), n_concepts).cast("int").alias("n_concepts"),
    )


def parse_company_facts(docs: DataFrame) -> DataFrame:
    """Adds ``doc``, the payload parsed with the company-facts schema."""
    return docs.withColumn("doc", F.from_json("payload", COMPANY_FACTS))


def read_ticker_directory(directory: DataFrame) -> DataFrame:
    """One lookup row per ticker; a repeated ticker keeps its largest entry number."""
    latest = directory.groupBy("ticker").agg(
        F.max_by(F.struct("cik_str", "title"), "entry_no").alias("e")
    )
    return latest.select("ticker", pad_cik(F.col("e.cik_str")).alias("cik"), F.col("e.title").alias("title"))


def parse_forecasts(docs: DataFrame) -> DataFrame:
    """Adds ``doc``, the payload parsed (once) with the forecast schema."""
    return with_columns_once(docs, {"doc": F.from_json("payload", FORECAST)})


def _len(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def read_forecasts(docs: DataFrame) -> DataFrame:
    """One typed row per forecast document with location scalars and array lengths."""
    p = parse_forecasts(docs)
    corrupt = payload_keys().isNull()
    d = F.col("doc")

    def ok(c: Column) -> Column:
        return F.when(~corrupt, c)

    return p.select(
        "doc_id",
        "location_id",
        "fetched_at",
        corrupt.alias("corrupt"),
        ok(d["latitude"]).alias("latitude"),
        ok(d["longitude"]).alias("longitude"),
        ok(d["elevation"]).alias("elevation"),
        ok(d["timezone"]).alias("timezone"),
        ok(d["utc_offset_seconds"]).alias("utc_offset_seconds"),
        ok(_len(d["hourly"]["time"])).cast("int").alias("n_times"),
        ok(_len(d["hourly"]["temperature_2m"])).cast("int").alias("n_temperatures"),
    )
