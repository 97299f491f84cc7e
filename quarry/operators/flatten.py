"""Flattening of nested documents into flat records.

Company facts: ``facts.us-gaap.CONCEPT.units.UNIT[]`` becomes one row per
entry for the catalogued (concept, unit) pairs. The catalog is a literal map
column, so matching is a JVM-side lookup with no join; uncatalogued concepts
are dropped with ``map_filter`` before anything is exploded.

Forecasts: the parallel ``hourly.time`` and ``hourly.temperature_2m`` arrays
are zipped into one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.catalog import CONCEPTS
from quarry.sources.documents import parse_company_facts, parse_forecasts


def catalog_map() -> Column:
    """concept -> struct(label, unit) for the catalogued concepts."""
    args = []
    for concept, label, unit in CONCEPTS:
        args += [F.lit(concept), F.struct(F.lit(label).alias("label"), F.lit(unit).alias("unit"))]
    return F.create_map(*args)


def catalogued_concepts(doc: Column) -> Column:
    """The us-gaap map restricted to catalogued concepts."""
    cat = catalog_map()
    return F.map_filter(doc["facts"]["us-gaap"], lambda k, v: F.map_contains_key(cat, k))


def concept_units(parsed: DataFrame) -> DataFrame:
    """One row per document and catalogued concept: label, unit and that unit's entry list."""
    cat = catalog_map()
    exploded = parsed.select("*", F.explode(catalogued_concepts(F.col("doc"))).alias("concept", "body"))
    info = F.element_at(cat, F.col("concept"))
    return exploded.select(
        "*",
        info["label"].alias("label"),
        info["unit"].alias("unit"),
        F.element_at(F.col("body.units"), info["unit"]).alias("entries"),
    ).drop("body")


def flatten_company_facts(valid_docs: DataFrame, annual_only: bool = True) -> DataFrame:
    """Twelve-field fact rows (plus doc_id) from accepted filing documents."""
    cu = concept_units(parse_company_facts(valid_docs))
    entries = cu.select(
        "doc_id", "ticker", "doc", "concept", "label", F.explode("entries").alias("e")
    )
    if annual_only:
        entries = entries.filter(F.col("e.form") == "10-K")
    e = F.col("e")
    blank = F.lit("")
    return entries.select(
        "doc_id",
        "ticker",
        F.col("doc.cik").cast("string").alias("cik"),
        F.coalesce(F.col("doc.entityName"), F.lit("Unknown")).alias("entity_name"),
        F.col("concept").alias("metric"),
        "label",
        F.coalesce(e["end"], blank).alias("period_end"),
        e["val"].alias("value"),
        F.coalesce(e["filed"], blank).alias("filed_date"),
        F.coalesce(e["form"], blank).alias("form_type"),
        e["fy"].alias("fiscal_year"),
        F.coalesce(e["fp"], blank).alias("fiscal_period"),
        F.coalesce(e["frame"], blank).alias("frame"),
    )


def annual_filings(facts: DataFrame, annual_only: bool = True) -> DataFrame:
    """Rows of annual reports only (form exactly '10-K'); all rows when switched off."""
    if not annual_only:
        return facts
    return facts.filter(F.col("form_type") == "10-K")


def match_concepts(valid_docs: DataFrame) -> DataFrame:
    """Catalogued (concept, unit) pairs each accepted document carries, with entry counts."""
    cu = concept_units(parse_company_facts(valid_docs))
    return cu.filter(F.col("entries").isNotNull()).select(
        "doc_id",
        "concept",
        "unit",
        "label",
        F.size("entries").cast("int").alias("n_entries"),
    )


def annual_entry_count(doc: Column) -> Column:
    """Number of rows :func:`flatten_company_facts` yields for one parsed document."""
    cat = catalog_map()
    entries = F.map_values(
        F.transform_values(
            catalogued_concepts(doc),
            lambda k, v: F.element_at(v["units"], F.element_at(cat, k)["unit"]),
        )
    )
    return F.aggregate(
        entries,
        F.lit(0).cast("bigint"),
        lambda acc, es: acc + F.coalesce(F.size(F.filter(es, lambda x: x["form"] == "10-K")), F.lit(0)),
    )


def ingest_counts(valid_docs: DataFrame) -> DataFrame:
    """Per requested ticker: accepted documents, concepts received, annual rows flattened."""
    parsed = parse_company_facts(valid_docs)
    per_doc = parsed.select(
        "ticker",
        F.coalesce(F.size(F.map_keys(F.col("doc.facts.us-gaap"))), F.lit(0)).alias("n_concepts"),
        F.coalesce(annual_entry_count(F.col("doc")), F.lit(0)).alias("n_rows"),
    )
    return per_doc.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_concepts").cast("bigint").alias("concepts_received"),
        F.sum("n_rows").cast("bigint").alias("rows_flattened"),
    )


def flatten_forecast(valid_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per forecast hour, repeating the location scalars, the import stamp and the columns in ``keep``."""
    if "doc" not in valid_docs.columns:
        valid_docs = parse_forecasts(valid_docs)
    zipped = valid_docs.select(
        "doc_id",
        "location_id",
        "fetched_at",
        "doc",
        *keep,
        F.inline(F.arrays_zip(F.col("doc.hourly.time").alias("t"), F.col("doc.hourly.temperature_2m").alias("v"))),
    )
    return zipped.select(
        "doc_id",
        "location_id",
        F.col("t").alias("time"),
        F.col("v").alias("temperature_2m"),
        F.col("doc.latitude").alias("latitude"),
        F.col("doc.longitude").alias("longitude"),
        F.col("doc.elevation").alias("elevation"),
        F.col("doc.timezone").alias("timezone"),
        F.col("doc.utc_offset_seconds").alias("utc_offset_seconds"),
        F.col("fetched_at").alias("imported_at"),
        *keep,
    )
