"""Page-store, manifest and CVE-record jobs: load, latest versions, upserts, gaps, lookups."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (ALLOWLIST_RE, allowlisted, content_hash, parse_iso_timestamp,
                                   strip_ws, url_key, url_type)
from quarry.operators import cve as C
from quarry.operators import store as S
from quarry.session import run_folder
from quarry.sources import sinks
from quarry.sources.page_files import read_page_files
from quarry.sources.tables import read_table

MANIFEST_ENTRY = "map<string,struct<etag:string,last_modified:string,cached_at:string>>"


def _pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "advisory_html")


def _has_html():
    return F.col("html").isNotNull() & (F.col("html") != "")


def page_store_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load stored pages with the declared schema; rows without html go to a quarantine table with
    a reason; the rest get their store key and content hash and are written, html included, partitioned by
    fetch date. Returns the loaded table as written, without the html."""
    pages = _pages(spark, table_dir)
    out = run_folder(spark, "page_store")
    reason = F.when(F.col("html").isNull(), F.lit("null_html")).when(F.col("html") == "", F.lit("empty_html"))
    (pages.select("page_id", "url", "fetched_at", "etag", "last_modified", reason.alias("reason"))
     .filter("reason is not null").dropDuplicates(["page_id"]).write.parquet(f"{out}/quarantine"))
    # Hashed in the scan; the dedupe is the only step that moves html.
    loaded = pages.filter(_has_html()).select(
        "page_id", "url", url_key("url").alias("url_key"), "fetched_at", "etag", "last_modified",
        content_hash("html").alias("content_hash"), "html", F.to_date("fetched_at").alias("fetch_date"))
    loaded.dropDuplicates(["page_id"]).write.partitionBy("fetch_date").parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages").drop("fetch_date", "html")


def latest_page_per_url(spark: SparkSession, table_dir: str) -> DataFrame:
    """Last write per exact URL (greatest fetched_at, then page_id), null html included."""
    # Hashed before the dedupe, so that no html is shuffled.
    pages = _pages(spark, table_dir).select(
        "url", "page_id", "fetched_at", "etag", "last_modified", content_hash("html").alias("html_sha256"),
    ).dropDuplicates(["page_id"])
    latest = S.latest_by_key(pages, ["url"], ["fetched_at", "page_id"], ["etag", "last_modified", "html_sha256"],
                             count_as="n_versions")
    return latest.select("url", "page_id", "fetched_at", "etag", "last_modified", "html_sha256", "n_versions")


STORE_ORDER = ["fetched_at", "page_id"]
STORE_PAYLOAD = ["url", "etag", "last_modified", "content_hash"]


def store_batch(pages: DataFrame) -> DataFrame:
    """Rows of advisory_html as page-store rows keyed by url_key (rows without html ignored)."""
    return pages.filter(_has_html()).select(
        url_key("url").alias("url_key"), "url", "page_id", "fetched_at", "etag", "last_modified",
        content_hash("html").alias("content_hash"))


def page_store_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert the stored pages into an empty page store in two batches by fetch time, then rerun the
    second batch; the final store keeps the latest fetch per url_key."""
    store = run_folder(spark, "page_store_merge")
    rows = store_batch(_pages(spark, table_dir))
    cut = F.lit("2026-01-01").cast("timestamp")
    for batch in (rows.filter(F.col("fetched_at") < cut), rows.filter(F.col("fetched_at") >= cut),
                  rows.filter(F.col("fetched_at") >= cut)):
        S.merge_into_store(spark, batch, store, "url_key", STORE_ORDER, STORE_PAYLOAD)
    return S.read_store(spark, store).select("url_key", "url", "page_id", "fetched_at", "etag",
                                            "last_modified", "content_hash")


def content_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """One stored page per distinct content: the smallest page_id wins; pages and URLs sharing it."""
    pages = (_pages(spark, table_dir).filter(_has_html())
             .select("page_id", "url", "fetched_at", content_hash("html").alias("content_hash"))
             .dropDuplicates(["page_id"]))
    return (pages.groupBy("content_hash")
            .agg(F.min(F.struct("page_id", "url", "fetched_at")).alias("_k"),
                 F.count(F.lit(1)).alias("n_pages"), F.countDistinct("url").alias("n_urls"))
            .select("content_hash", F.col("_k.page_id").alias("page_id"), F.col("_k.url").alias("url"),
                    F.col("_k.fetched_at").alias("fetched_at"), "n_pages", "n_urls"))


def page_churn(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per URL: fetches, distinct contents, content changes between consecutive fetches, first and
    last fetch time, and fetches without html."""
    pages = _pages(spark, table_dir).select(
        "url", "page_id", "fetched_at", F.when(_has_html(), content_hash("html")).alias("h"),
    ).dropDuplicates(["page_id"])
    stats = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.countDistinct("h").alias("n_contents"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        F.count(F.when(F.col("h").isNull(), 1)).alias("n_bad"))
    changes = S.count_changes(pages.filter(F.col("h").isNotNull()), "url", ["fetched_at", "page_id"], "h")
    return (stats.join(changes, "url", "left")
            .select("url", "n_fetches", "n_contents", F.coalesce("n_changes", F.lit(0)).alias("n_changes"),
                    "first_fetch", "last_fetch", "n_bad"))


def resume_pending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored URLs not yet in the earlier export, with their latest usable fetch. The anti-join runs
    on one row per URL, before any page is parsed."""
    pages = _pages(spark, table_dir).filter(_has_html()).dropDuplicates(["page_id"]).select(
        "url", "page_id", "fetched_at")
    latest = S.latest_by_key(pages, ["url"], ["fetched_at", "page_id"], [], count_as="n_fetches")
    done = (read_table(spark, table_dir, "export_rows").filter(F.col("url").isNotNull())
            .select(strip_ws("url").alias("url")).distinct())
    return (latest.join(done, "url", "left_anti")
            .select("url", F.col("page_id").alias("latest_page_id"),
                    F.col("fetched_at").alias("latest_fetched_at"), "n_fetches"))


def frequent_urls(spark: SparkSession, table_dir: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """URLs taking more than ``share`` of all fetches, by bounded-memory summaries in one pass."""
    pages = _pages(spark, table_dir).select("page_id", "url").dropDuplicates(["page_id"])
    return S.heavy_hitters(pages, "url", share, error)


def url_section_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per distinct URL: type implied by its section, allowlist match and the date in its path."""
    urls = _pages(spark, table_dir).select("url").distinct()
    ok = allowlisted("url")
    ymd = F.regexp_extract("url", ALLOWLIST_RE, 0)
    parts = F.regexp_extract("url", r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    date = F.try_to_date(F.regexp_replace(F.regexp_replace(parts, "^/|/$", ""), "/", "-"), "yyyy-MM-dd")
    return urls.select("url", url_type("url").alias("url_type"), ok.alias("allowed"),
                       F.when(ok & (ymd != ""), date).alias("url_date"))


def url_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store key of each distinct URL and whether another URL shares it."""
    urls = _pages(spark, table_dir).select("url").distinct().withColumn("url_key", url_key("url"))
    shared = urls.groupBy("url_key").agg((F.count(F.lit(1)) > 1).alias("key_shared"))
    return urls.join(shared, "url_key").select("url", "url_key", "key_shared")


def manifest_entries_df(manifests: DataFrame) -> DataFrame:
    m = manifests.select("manifest_id", "written_at", F.from_json("json", MANIFEST_ENTRY).alias("_m"))
    e = m.select("manifest_id", "written_at", F.explode("_m").alias("url", "_v"))
    return e.select("manifest_id", "written_at", "url", url_key("url").alias("url_key"),
                    F.col("_v.etag").alias("etag"), F.col("_v.last_modified").alias("last_modified"),
                    parse_iso_timestamp(F.col("_v.cached_at")).alias("cached_at"))


def manifest_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per (manifest, URL) of the page-store metadata files, with typed cache time."""
    return manifest_entries_df(read_table(spark, table_dir, "cache_manifest"))


def manifest_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current metadata per URL: the entry of the most recently written manifest."""
    return manifest_latest_df(read_table(spark, table_dir, "cache_manifest"))


def manifest_latest_df(manifests: DataFrame) -> DataFrame:
    e = manifest_entries_df(manifests)
    latest = S.latest_by_key(e, ["url"], ["written_at", "manifest_id"], ["etag", "last_modified", "cached_at"],
                             count_as="n_manifests")
    return latest.select("url", "manifest_id", "etag", "last_modified", "cached_at", "n_manifests")


def import_page_files(spark: SparkSession, folder: str, manifests: DataFrame) -> DataFrame:
    """Import a page store of gzip files named by hashed URL, with URL and headers from the manifests.

    Files that can't be unpacked or aren't UTF-8 go to a quarantine table with the reason. The others are written as a
    table with their html, also if no manifest lists a URL with their key; what is returned leaves the html out."""
    out = run_folder(spark, "page_file_import")
    files = sinks.written(read_page_files(spark, folder), "unpacked_files")
    files.filter("problem is not null").select("url_key", "problem").write.parquet(f"{out}/quarantine")
    known = (manifest_latest_df(manifests).groupBy(url_key("url").alias("url_key"))
             .agg(F.min(F.struct("url", "etag", "last_modified", "cached_at")).alias("_m")).select("url_key", "_m.*"))
    pages = files.filter("problem is null").join(known, "url_key", "left").select(
        "url_key", "url", "etag", "last_modified", "cached_at", content_hash("html").alias("content_hash"), "html")
    pages.write.parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages").drop("html")


def manifest_page_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """URLs listed in manifests without a stored page, and stored pages in no manifest."""
    listed = manifest_entries(spark, table_dir).select("url").distinct().withColumn("_m", F.lit(True))
    stored = _pages(spark, table_dir).filter(_has_html()).select("url").distinct().withColumn("_s", F.lit(True))
    both = listed.join(stored, "url", "full_outer")
    gap = F.when(F.col("_s").isNull(), F.lit("no_page")).when(F.col("_m").isNull(), F.lit("no_manifest"))
    return both.select("url", gap.alias("gap")).filter(F.col("gap").isNotNull())


def cve_record_descriptions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Preferred description of every usable CVE record fetch."""
    return C.record_descriptions(read_table(spark, table_dir, "cve_json"))


def cve_latest_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lookup table of the current description per CVE ID, written keyed by cve_id and read back."""
    out = run_folder(spark, "cve_lookup")
    lookup = C.latest_records(read_table(spark, table_dir, "cve_json"))
    lookup.repartition("cve_id").sortWithinPartitions("cve_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cve_json_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unusable CVE record fetches with their reason; the raw bodies go to a quarantine table."""
    out = run_folder(spark, "cve_quarantine")
    C.quarantine(read_table(spark, table_dir, "cve_json")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("cve_id", "fetched_at", "http_status", "reason")


# Reference SQL (DuckDB) for some of the jobs above, over the tables registered as views.
URL_KEYS_SQL = """
WITH k AS (SELECT url, substr(sha256(url), 1, 16) AS url_key FROM (SELECT DISTINCT url FROM advisory_html))
SELECT url, url_key, count(*) OVER (PARTITION BY url_key) > 1 AS key_shared FROM k
"""

LATEST_PAGE_PER_URL_SQL = """
WITH d AS (SELECT DISTINCT * FROM advisory_html),
     r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
                  count(*) OVER (PARTITION BY url) AS n_versions FROM d)
SELECT url, page_id, fetched_at, etag, last_modified,
       CASE WHEN html IS NULL THEN NULL ELSE sha256(html) END AS html_sha256, n_versions::BIGINT AS n_versions
FROM r WHERE rn = 1
"""

CONTENT_DEDUPE_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at, html FROM advisory_html WHERE html IS NOT NULL AND html <> ''),
     h AS (SELECT page_id, url, fetched_at, sha256(html) AS content_hash FROM d)
SELECT content_hash, min(page_id) AS page_id, arg_min(url, page_id) AS url, arg_min(fetched_at, page_id) AS fetched_at,
       count(DISTINCT page_id)::BIGINT AS n_pages, count(DISTINCT url)::BIGINT AS n_urls
FROM h GROUP BY content_hash
"""

PAGE_STORE_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM advisory_html WHERE html IS NOT NULL AND html <> '')
SELECT page_id, url, substr(sha256(url), 1, 16) AS url_key, fetched_at, etag, last_modified,
       sha256(html) AS content_hash
FROM d
"""

PAGE_CHURN_SQL = """
WITH d AS (SELECT DISTINCT page_id, url, fetched_at, html FROM advisory_html),
g AS (SELECT url, html, lag(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev
      FROM d WHERE html IS NOT NULL AND html <> ''),
c AS (SELECT url, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> html)::BIGINT AS n FROM g GROUP BY url)
SELECT d.url, count(DISTINCT d.page_id)::BIGINT AS n_fetches,
       count(DISTINCT CASE WHEN d.html <> '' THEN d.html END)::BIGINT AS n_contents,
       coalesce(any_value(c.n), 0)::BIGINT AS n_changes,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) FILTER (WHERE d.html IS NULL OR d.html = '')::BIGINT AS n_bad
FROM d LEFT JOIN c ON c.url = d.url GROUP BY d.url
"""

RESUME_PENDING_SQL = r"""
WITH d AS (SELECT DISTINCT page_id, url, fetched_at FROM advisory_html WHERE html IS NOT NULL AND html <> ''),
done AS (SELECT DISTINCT regexp_replace(url, '^\s+|\s+$', '', 'g') AS url FROM export_rows WHERE url IS NOT NULL)
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS latest_page_id, max(fetched_at) AS latest_fetched_at,
       count(DISTINCT page_id)::BIGINT AS n_fetches
FROM d WHERE url NOT IN (SELECT url FROM done) GROUP BY url
"""

URL_SECTION_TYPE_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM advisory_html),
a AS (SELECT url, regexp_full_match(url, 'https://www\.advisories\.example/news-events/'
                 || '(alerts|cybersecurity-advisories|ics-advisories)/[0-9]{4}/[0-9]{2}/[0-9]{2}/.+') AS allowed
      FROM u)
SELECT url, CASE WHEN contains(url, '/alerts/') THEN 'ALERT' WHEN contains(url, '/ics-advisories/') THEN 'ICS ADVISORY'
                 ELSE 'ADVISORY' END AS url_type,
       allowed,
       CASE WHEN allowed THEN try_strptime(regexp_extract(url, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE
       END AS url_date
FROM a
"""

# Usable CVE record fetches: status 200 and an array at containers.cna.descriptions.
_DUCK_CVE_PARSED = """f AS (SELECT DISTINCT * FROM cve_json),
parsed AS (SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                          AND json_type(body, '$.containers.cna.descriptions') = 'ARRAY' THEN TRUE ELSE FALSE END AS usable
           FROM f)"""

CVE_RECORD_DESCRIPTIONS_SQL = f"""
WITH {_DUCK_CVE_PARSED},
u AS (SELECT cve_id, fetched_at, CAST(json_extract(body, '$.containers.cna.descriptions') AS JSON[]) AS d
      FROM parsed WHERE usable),
c AS (SELECT cve_id, fetched_at, len(d) AS n,
             coalesce(list_filter(d, lambda e: starts_with(coalesce(e->>'lang', ''), 'en'))[1], d[1]) AS e FROM u)
SELECT cve_id, fetched_at, e->>'lang' AS lang,
       coalesce(regexp_replace(e->>'value', '^\\s+|\\s+$', '', 'g'), '') AS description, n::INTEGER AS n_descriptions
FROM c
"""

CVE_JSON_QUARANTINE_SQL = """
WITH f AS (SELECT DISTINCT * FROM cve_json)
SELECT cve_id, fetched_at, http_status, reason FROM (
  SELECT *, CASE WHEN http_status <> 200 THEN 'status' WHEN body IS NULL THEN 'null_body'
                 WHEN NOT json_valid(body) THEN 'bad_json'
                 WHEN coalesce(json_type(body, '$.containers.cna.descriptions'), '') <> 'ARRAY'
                 THEN 'no_descriptions' END AS reason
  FROM f) WHERE reason IS NOT NULL
"""

# One row per (manifest, URL key) of the manifests whose json is an object.
_DUCK_MANIFEST_ENTRIES = """entries AS (
  SELECT manifest_id, written_at, kv.key AS url, kv.value->>'etag' AS etag,
         kv.value->>'last_modified' AS last_modified, try_cast(kv.value->>'cached_at' AS TIMESTAMPTZ) AS cached_at
  FROM (SELECT manifest_id, written_at,
               unnest(map_entries(json_transform(json, '"MAP(VARCHAR, JSON)"'))) AS kv
        FROM cache_manifest
        WHERE CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT' ELSE FALSE END))"""

MANIFEST_ENTRIES_SQL = f"""
WITH {_DUCK_MANIFEST_ENTRIES}
SELECT manifest_id, written_at, url, substr(sha256(url), 1, 16) AS url_key, etag, last_modified, cached_at
FROM entries
"""

MANIFEST_LATEST_SQL = f"""
WITH {_DUCK_MANIFEST_ENTRIES},
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY written_at DESC, manifest_id DESC) AS rn,
             count(DISTINCT manifest_id) OVER (PARTITION BY url) AS n FROM entries)
SELECT url, manifest_id, etag, last_modified, cached_at, n::BIGINT AS n_manifests FROM r WHERE rn = 1
"""

MANIFEST_PAGE_GAPS_SQL = f"""
WITH {_DUCK_MANIFEST_ENTRIES},
mu AS (SELECT DISTINCT url FROM entries),
su AS (SELECT DISTINCT url FROM advisory_html WHERE html IS NOT NULL AND html <> '')
SELECT url, 'no_page' AS gap FROM mu WHERE url NOT IN (SELECT url FROM su)
UNION ALL
SELECT url, 'no_manifest' AS gap FROM su WHERE url NOT IN (SELECT url FROM mu)
"""

# Per cve_id: the description of the latest usable fetch (same-time ties to the greatest body).
CVE_LOOKUP_CTE_SQL = _DUCK_CVE_PARSED + r""",
u AS (SELECT cve_id, fetched_at, body, CAST(json_extract(body, '$.containers.cna.descriptions') AS JSON[]) AS d
      FROM parsed WHERE usable),
l AS (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY fetched_at DESC, body DESC) AS rn FROM u),
lookup AS (
  SELECT cve_id, fetched_at,
         coalesce(regexp_replace(coalesce(list_filter(d, lambda e: starts_with(coalesce(e->>'lang', ''), 'en'))[1],
                                          d[1])->>'value', '^\s+|\s+$', '', 'g'), '') AS description
  FROM l WHERE rn = 1)"""

CVE_LATEST_RECORDS_SQL = f"""
WITH {CVE_LOOKUP_CTE_SQL},
n AS (SELECT cve_id, count(*)::BIGINT AS n_fetches FROM f GROUP BY cve_id)
SELECT cve_id, fetched_at, description, n_fetches FROM lookup JOIN n USING (cve_id)
"""
