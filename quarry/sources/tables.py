"""Declared schemas of the page-store tables and a reader that enforces them.

Every source is read with its declared schema; nothing is inferred. Column pruning and filters
still reach the Parquet scan because the schema only fixes types, not what is read.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADVISORY_HTML = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("etag", T.StringType()),
    T.StructField("last_modified", T.StringType()),
    T.StructField("html", T.StringType()),
])

ODD_MARKUP_HTML = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

LISTING_HTML = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("section", T.StringType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

QUOTE_HTML = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

CVE_JSON = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CACHE_MANIFEST = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("json", T.StringType()),
])

# The flat export: the ten columns of an advisory CSV plus the record's position in the file.
EXPORT_COLUMNS = [
    "url", "title", "advisory_type", "release_date", "cve_ids", "cve_count",
    "cve_descriptions", "cve_descriptions_cveorg", "body_text", "fetched_at",
]
FLAT_ADVISORY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("advisory_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("cve_ids", T.StringType()),
    T.StructField("cve_count", T.IntegerType()),
    T.StructField("cve_descriptions", T.StringType()),
    T.StructField("cve_descriptions_cveorg", T.StringType()),
    T.StructField("body_text", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])
EXPORT_ROWS = T.StructType([T.StructField("record_no", T.LongType())] + list(FLAT_ADVISORY.fields))

GOLDEN_RECORDS = T.StructType([
    T.StructField("expect_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("advisory_type", T.StringType()),
    T.StructField("cve_ids", T.ArrayType(T.StringType())),
    T.StructField("release_original", T.StringType()),
    T.StructField("release_iso", T.StringType()),
    T.StructField("min_body_chars", T.IntegerType()),
    T.StructField("body_keyword", T.StringType()),
    T.StructField("link_keyword", T.StringType()),
])

SCHEMAS = {
    "advisory_html": ADVISORY_HTML,
    "odd_markup_html": ODD_MARKUP_HTML,
    "listing_html": LISTING_HTML,
    "quote_html": QUOTE_HTML,
    "cve_json": CVE_JSON,
    "cache_manifest": CACHE_MANIFEST,
    "export_rows": EXPORT_ROWS,
    "golden_records": GOLDEN_RECORDS,
}

# Nested advisory record, as written by the JSON-lines export.
CVE_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cveorg_description", T.StringType()),
])
LINK_ENTRY = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
])
RELEASE_DATE = T.StructType([
    T.StructField("original", T.StringType()),
    T.StructField("iso8601", T.StringType()),
])


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one page-store table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))
