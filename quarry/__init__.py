"""quarry: company-filing and hourly-forecast ELT and anomaly analytics on Spark.

The package turns landed JSON documents and topic messages into typed,
deduplicated tables, checks them, derives year-over-year growth features,
scores them with a distributed isolation forest and serves report queries.

Layout:
    sources/    scans of landed documents, tables and topics; table sinks
    functions/  column expressions (strict casts, epoch conversion, formatting)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs and report queries that read a data folder and compose operators
    streaming/  Structured Streaming consumers and stateful alerting
"""

__all__ = ["catalog", "schemas", "session"]
