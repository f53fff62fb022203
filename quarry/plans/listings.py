"""Listing and quote jobs: card counts, pager links, discovery walks, frontier, exports."""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import listing as L
from quarry.operators import store as S
from quarry.operators.html import page_nodes
from quarry.session import run_folder
from quarry.sources import sinks
from quarry.sources.tables import read_table


def _listing_nodes(spark: SparkSession, table_dir: str):
    pages = L.usable(read_table(spark, table_dir, "listing_html"), L.LISTING_KEY).select(*L.LISTING_KEY, "html")
    return pages, page_nodes(pages, L.LISTING_KEY)


def cards_per_page(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cards on each stored listing page, by form (div.views-row, article)."""
    pages, nodes = _listing_nodes(spark, table_dir)
    counts = L.card_counts(nodes)
    out = pages.select(*L.LISTING_KEY).join(counts, L.LISTING_KEY, "left")
    views = F.coalesce("n_views_rows", F.lit(0)).cast("int")
    arts = F.coalesce("n_articles", F.lit(0)).cast("int")
    return out.select(*L.LISTING_KEY, views.alias("n_views_rows"), arts.alias("n_articles"),
                      F.when(views > 0, views).otherwise(arts).alias("cards"))


def listing_has_next(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each stored listing page links to the next page."""
    pages, nodes = _listing_nodes(spark, table_dir)
    nxt = L.pager_next(nodes, L.LISTING_KEY)
    return (pages.select(*L.LISTING_KEY).join(nxt, L.LISTING_KEY, "left")
            .select(*L.LISTING_KEY, F.coalesce("has_next", F.lit(False)).alias("has_next")))


def _discovery(spark: SparkSession, table_dir: str):
    return L.discovery(read_table(spark, table_dir, "listing_html"))


def discovered_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Advisory URLs each listing walk discovers, first page and first-seen order."""
    _, found = _discovery(spark, table_dir)
    return found.select("crawl_id", "section", "url", "first_page", "seq")


def pagination_prefix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages each listing walk keeps, new URLs per page, and why the walk stops."""
    kept, _ = _discovery(spark, table_dir)
    return kept.select("crawl_id", "section", "page_num", "n_new", "stop")


def cap_urls(spark: SparkSession, table_dir: str, n: int | None = None) -> DataFrame:
    """First ``n`` discovered URLs of each listing, cut before any advisory page is parsed.
    0 or None (the default) means no cap, as for a run started without one."""
    _, found = _discovery(spark, table_dir)
    if n:
        found = found.filter(F.col("seq") <= n)
    return found.select("crawl_id", "section", "seq", "url")


def _usable_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return (read_table(spark, table_dir, "advisory_html")
            .filter(F.col("html").isNotNull() & (F.col("html") != "")).dropDuplicates(["page_id"])
            .select("url", "page_id", "fetched_at"))


def frontier_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Discovered URLs without a usable stored page, and how many listings found them."""
    _, found = _discovery(spark, table_dir)
    per_url = found.groupBy("url").agg(F.countDistinct("crawl_id", "section").alias("n_listings"))
    stored = _usable_pages(spark, table_dir).select("url").distinct()
    return per_url.join(stored, "url", "left_anti")


def frontier_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each discovered URL with its latest usable stored page (the input of extraction)."""
    _, found = _discovery(spark, table_dir)
    latest = S.latest_by_key(_usable_pages(spark, table_dir), ["url"], ["fetched_at", "page_id"], [])
    return found.join(latest, "url").select("crawl_id", "section", "seq", "url", "page_id", "fetched_at")


def listing_card_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cards without a link, with a first link lacking href, or pointing outside the allowlist."""
    _, nodes = _listing_nodes(spark, table_dir)
    return L.card_gaps(nodes)


# Columns of the card file, in file order.
CARD_COLUMNS = ["title", "date", "summary", "url"]


def listing_cards_export(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Card rows of the kept listing pages, written as CSV to ``path`` (fails on no rows) and returned."""
    out = path or run_folder(spark, "listing_cards")
    # Kept for the CSV write and the returned rows (one row per card, small next to the pages).
    rows = L.listing_cards(read_table(spark, table_dir, "listing_html")).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_csv_nonempty(rows.select(*CARD_COLUMNS), out)
    return rows


def _quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.quotes(read_table(spark, table_dir, "quote_html"))


def quotes_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quote rows of the kept quote pages, written as CSV (fails on no rows) and returned."""
    rows = _quotes(spark, table_dir).select(
        "crawl_id", "page_num", "quote_pos", "quote", "author",
        F.array_join("tag_list", ", ").alias("tags"), "author_about")
    out = run_folder(spark, "quotes")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_csv_nonempty(rows.select("quote", "author", "tags", "author_about"), out)
    return rows


def quote_tag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per tag: exported quotes carrying it and distinct authors among them."""
    rows = _quotes(spark, table_dir)
    tags = (rows.select("crawl_id", "page_num", "quote_pos", "author",
                        F.explode(F.array_distinct(F.filter("tag_list", lambda t: t != ""))).alias("tag")))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_quotes"), F.countDistinct("author").alias("n_authors"))


def advisory_watch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per section and advisory URL: the first and last crawl that listed it, in how many it was, and whether the
    section's latest crawl still lists it. Crawls that discovered nothing in a section don't count there."""
    listing = read_table(spark, table_dir, "listing_html")
    times = listing.groupBy("crawl_id", "section").agg(F.min("fetched_at").alias("at"))
    _, found = L.discovery(listing)
    return L.watch(found, times)
