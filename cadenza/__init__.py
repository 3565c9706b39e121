"""Listening analytics on Spark.

The package turns a music app's operational data (sign-ups, songs, the event store,
raw telemetry and player events) into a star-schema warehouse with a reject log, and
computes marts, growth projections, skip-rate anomalies, retention scores and graph
tables from it. Everything is expressed as DataFrame plans so Catalyst and AQE choose
the physical strategy.

Layout:
    sources/    readers and writers (typed Parquet tables, CSV, TSV, object tables)
    functions/  Column -> Column helpers (text, dates, bands, fuzzy scores, hashing)
    operators/  DataFrame -> DataFrame building blocks (dimensions, facts, marts, ...)
    plans/      end-to-end jobs that write tables (warehouse load, cleaning loads, reports)
    streaming/  Structured Streaming jobs (telemetry ingest, player state)
"""

__version__ = "0.1.0"
