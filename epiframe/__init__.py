"""epiframe: distributed ETL, profiling, reporting and governance for
location-and-day indicator data, written as composable Spark DataFrame jobs.

Layout:
  functions/  column expressions (key normalization, numeric coercion, dates, ...)
  sources/    scans, writers and the shared work folder
  operators/  DataFrame -> DataFrame transforms (reshape, geo, reports, ...)
  plans/      end-to-end jobs, one per named query, taking (spark, tables_dir)
  streaming/  Structured Streaming jobs (incremental ingest, alerts, dedup)
"""

__version__ = "0.1.0"
