"""quarry: turn tables of stored web pages into analysis-ready advisory datasets on Spark.

Sub-packages:
  sources    explicit schemas, readers and sinks for the page-store tables
  functions  column-level helpers (text trimming, entities, URLs, dates, CVE IDs)
  operators  DataFrame -> DataFrame building blocks (HTML model, extraction, dedupe, quality)
  plans      the jobs: functions of (spark, table_dir) that read the tables and return results
  streaming  Structured Streaming forms of the incremental jobs
"""
