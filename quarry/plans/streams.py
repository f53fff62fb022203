"""Stream jobs over the page-store tables: each runs its stream to the end of the available
input (``availableNow``), then returns the maintained result table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store as S
from quarry.session import run_folder
from quarry.sources.tables import table_path
from quarry.streaming import recent
from quarry.streaming import streams as ST


def stream_content_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each stored page content passed on once, across batches and restarts."""
    out = run_folder(spark, "stream_content_dedupe")
    ST.content_dedupe_stream(spark, table_path(table_dir, "advisory_html"), f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink").select("content_hash", "page_id", "url")


def stream_recent_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each page content passed on once, and again only after 90 days without it, as of the end of the input."""
    out = run_folder(spark, "stream_recent_dedupe")
    recent.recent_dedupe_stream(spark, table_path(table_dir, "advisory_html"), out, f"{out}/checkpoint")
    return recent.read_passed(spark, out)


def stream_latest_page(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current version of every stored URL, maintained as pages arrive."""
    out = run_folder(spark, "stream_latest_page")
    ST.latest_page_stream(spark, table_path(table_dir, "advisory_html"), f"{out}/table", f"{out}/checkpoint")
    return S.read_store(spark, f"{out}/table").select("url", "page_id", "fetched_at", "content_hash")


def stream_cve_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """CVE description lookup kept current while record fetches stream in."""
    out = run_folder(spark, "stream_cve_lookup")
    ST.cve_lookup_stream(spark, table_path(table_dir, "cve_json"), f"{out}/table", f"{out}/checkpoint")
    return S.read_store(spark, f"{out}/table").select("cve_id", "fetched_at", "description")


def stream_fetch_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored pages, distinct URLs and bad pages per fetch day, updated per batch."""
    out = run_folder(spark, "stream_fetch_daily")
    ST.fetch_daily_stream(spark, table_path(table_dir, "advisory_html"), out, f"{out}/checkpoint")
    return ST.read_daily(spark, out)


def advisory_stream_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flat records of newly stored pages, deduplicated by content, appended per batch."""
    out = run_folder(spark, "stream_ingest")
    ST.ingest_stream(spark, table_path(table_dir, "advisory_html"), table_dir, f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records").drop("batch_id")
