"""Jobs over the flat advisory export: quality, validation, trends, round trips, enrichment.

Every job reads its tables with the declared schemas. Aggregations are grouped (combined
map-side before the shuffle); where a rule asks for "one record per URL" the export is compacted
with a grouped max, never by sorting a URL's rows in one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import CVE_RE, content_hash, iso_date, parse_iso_timestamp, strip_ws
from quarry.operators import cve as C
from quarry.operators import export as E
from quarry.operators.summaries import summaries
from quarry.operators.topics import topics
from quarry.plans.store import CVE_LOOKUP_CTE_SQL
from quarry.session import run_folder
from quarry.sources import sinks
from quarry.sources.tables import read_table

EXPORT_NESTED = T.StructType([
    T.StructField("record_no", T.LongType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("advisory_type", T.StringType()),
    T.StructField("release_iso", T.StringType()),
    T.StructField("cves", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("cveorg_description", T.StringType()),
    ]))),
    T.StructField("body_text", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])


def _export(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "export_rows")


def quality_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-row profile of the export: records, CVEs, types, date range, mean body length."""
    return E.quality_summary(_export(spark, table_dir))


def validation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records breaking the title, release-date or KEV-without-CVE rules."""
    return E.validation_issues(_export(spark, table_dir))


def golden_record_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per failed expectation of the golden records against the latest exported record."""
    golden = read_table(spark, table_dir, "golden_records")
    export = _export(spark, table_dir)
    # The expectation URLs prune the export before compaction (a semi join; adaptive execution
    # broadcasts them when their measured size is small, which an expectation table usually is).
    wanted = golden.select(F.col("url").alias("_g")).distinct()
    subset = export.join(wanted, strip_ws("url") == F.col("_g"), "left_semi")
    rec = E.compact(subset).select(
        F.col("url").alias("r_url"), F.coalesce("title", F.lit("")).alias("r_title"),
        F.coalesce("advisory_type", F.lit("")).alias("r_type"),
        F.coalesce("release_date", F.lit("")).alias("r_release"),
        F.array_sort(F.array_distinct(E.ids())).alias("r_ids"),
        F.coalesce("body_text", F.lit("")).alias("r_body"))
    j = golden.join(rec, golden["url"] == rec["r_url"], "left")
    missing = F.col("r_url").isNull()
    g_ids = F.array_sort(F.array_distinct(F.coalesce("cve_ids", F.array().cast("array<string>"))))
    rules = F.when(missing, F.array(F.lit("missing"))).otherwise(F.array_compact(F.array(
        F.when((F.coalesce(golden["title"], F.lit("")) != "") & (F.coalesce(golden["title"], F.lit("")) != F.col("r_title")),
               F.lit("title")),
        F.when(F.coalesce(golden["advisory_type"], F.lit("")) != F.col("r_type"), F.lit("type")),
        F.when(g_ids != F.col("r_ids"), F.lit("cves")),
        F.when(F.coalesce("release_iso", F.lit("")) != F.col("r_release"), F.lit("release_iso")),
        F.when(F.char_length("r_body") < F.col("min_body_chars"), F.lit("body_length")),
        F.when(F.col("body_keyword").isNotNull()
               & ~F.lower(F.col("r_body")).contains(F.lower(F.col("body_keyword"))), F.lit("body_keyword")))))
    return j.select("expect_id", F.explode(rules).alias("rule"))


def normalize_release_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Release date text to ISO date by the three accepted formats, original kept."""
    return E.release_normalized(_export(spark, table_dir))


def cve_count_mismatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records whose stored CVE count disagrees with their ID list, or whose list repeats an ID."""
    return E.cve_count_mismatch(_export(spark, table_dir))


def body_cve_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """CVE IDs written in a record's body but missing from its ID list."""
    return E.body_cve_ids(_export(spark, table_dir))


def export_compaction(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current record per URL (later records win), written as a table and read back."""
    out = run_folder(spark, "export_compaction")
    cols = ["url", "record_no", "title", "advisory_type", "release_date", "cve_ids", "cve_count",
            "body_text", "fetched_at", "n_records"]
    E.compact(_export(spark, table_dir)).select(*cols).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_csv_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the flat export as CSV (fixed header, multi-line cells) and read it back unchanged."""
    export = _export(spark, table_dir)
    out = run_folder(spark, "export_csv")
    return sinks.csv_roundtrip(spark, export, out)


def export_nested_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flat rows as nested records (CVE list of structs), written as JSON lines and read back."""
    out = run_folder(spark, "export_json")
    E.nested_records(_export(spark, table_dir)).write.mode("overwrite").json(out)
    return spark.read.schema(EXPORT_NESTED).json(out)


def sample_head(spark: SparkSession, table_dir: str) -> DataFrame:
    """First two records with their first two CVEs and shortened descriptions."""
    return E.sample_head(_export(spark, table_dir))


def cves_per_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per release month: advisories, CVE citations (distinct within a record), distinct CVEs."""
    rec = E.compact(_export(spark, table_dir)).withColumn("month", E.month_of()).filter(F.col("month").isNotNull())
    per = rec.select("month", "url", F.explode_outer(F.array_distinct(E.ids())).alias("cve_id"))
    return per.groupBy("month").agg(
        F.countDistinct("url").alias("n_advisories"),
        F.count("cve_id").alias("n_cves"),
        F.countDistinct("cve_id").alias("n_distinct_cves"))


def cves_per_id_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per year written in the CVE ID: distinct CVEs, citing records and citing URLs."""
    ids = E.record_ids(_export(spark, table_dir)).filter(F.col("cve_id").rlike("^" + CVE_RE + "$"))
    return (ids.withColumn("year", F.substring("cve_id", 5, 4).cast("int"))
            .groupBy("year").agg(F.countDistinct("cve_id").alias("n_cves"),
                                 F.countDistinct("record_no").alias("n_records"),
                                 F.countDistinct("url").alias("n_urls")))


def kev_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per release month: advisories mentioning KEV, the distinct CVEs they cite, all advisories."""
    rec = (E.compact(_export(spark, table_dir)).withColumn("month", E.month_of())
           .filter(F.col("month").isNotNull()).withColumn("kev", E.mentions_kev()))
    per = rec.select("month", "url", "kev", F.explode_outer(F.when(F.col("kev"), E.ids())).alias("cve_id"))
    return (per.groupBy("month")
            .agg(F.countDistinct(F.when(F.col("kev"), F.col("url"))).alias("n_kev_advisories"),
                 F.countDistinct("cve_id").alias("n_kev_cves"),
                 F.countDistinct("url").alias("n_advisories"))
            .filter(F.col("n_kev_advisories") > 0))


def top_cves(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The k CVEs cited by the most distinct advisory URLs (ties by ID)."""
    ids = E.record_ids(_export(spark, table_dir))
    counts = ids.groupBy("cve_id").agg(F.countDistinct("url").alias("n_advisories"))
    ranked = E.top_by_rank(counts, [F.col("n_advisories").desc(), F.col("cve_id").asc()], k)
    return ranked.select("rank", "cve_id", "n_advisories")


def cve_first_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per CVE: earliest and latest valid release dates citing it, first URL, citing advisories."""
    rec = E.compact(_export(spark, table_dir)).withColumn("rel", iso_date("release_date"))
    per = rec.select("url", "rel", F.explode(F.array_distinct(E.ids())).alias("cve_id"))
    first = F.min(F.when(F.col("rel").isNotNull(), F.struct("rel", "url")))
    return (per.groupBy("cve_id")
            .agg(F.min("rel").alias("first_release"), F.max("rel").alias("last_release"),
                 first["url"].alias("first_url"), F.count(F.lit(1)).alias("n_advisories")))


def cve_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of CVEs cited together by at least two advisories.

    Only IDs cited by two or more records can form such a pair, so records are first reduced to
    those IDs; pairs are then generated from its sorted distinct list, the partners of one ID at a
    time, so that no row ever holds all pairs of a record.
    """
    rec = E.compact(_export(spark, table_dir)).select("url", F.array_distinct(E.ids()).alias("ids"))
    per = rec.select("url", F.explode("ids").alias("cve_id"))
    shared = per.groupBy("cve_id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2").select("cve_id")
    kept = (per.join(shared, "cve_id", "left_semi").groupBy("url")
            .agg(F.array_sort(F.collect_list("cve_id")).alias("ids")).filter(F.size("ids") >= 2))
    firsts = kept.select("ids", F.posexplode("ids").alias("_i", "cve_a"))
    pairs = firsts.select("cve_a", F.explode(F.slice("ids", F.col("_i") + 2, F.size("ids"))).alias("cve_b"))
    return (pairs.groupBy("cve_a", "cve_b")
            .agg(F.count(F.lit(1)).alias("n_advisories")).filter("n_advisories >= 2"))


def section_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per advisory type: records, missing titles and dates, bad dates, mean CVEs and body length."""
    rec = E.compact(_export(spark, table_dir))
    rel = strip_ws("release_date")
    return (rec.groupBy(E.type_group().alias("advisory_type"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.coalesce(strip_ws("title"), F.lit("")) == "", 1)).alias("n_no_title"),
                 F.count(F.when(F.coalesce(rel, F.lit("")) == "", 1)).alias("n_no_date"),
                 F.count(F.when((F.coalesce(rel, F.lit("")) != "") & iso_date("release_date").isNull(), 1))
                 .alias("n_bad_date"),
                 F.avg(F.size(E.ids())).cast("double").alias("mean_cves"),
                 F.avg(F.coalesce(F.char_length("body_text"), F.lit(0))).cast("double").alias("mean_body_chars")))


def advisory_topics(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Each exported advisory's theme, one of ``k`` found by the words of title and body, with the theme's main words."""
    records = E.compact(_export(spark, table_dir))
    return topics(records.select("url", F.concat_ws("\n", "title", "body_text").alias("text")), k)


def advisory_summaries(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Each exported advisory's ``n`` sentences that say most of what sets it apart from the others."""
    return summaries(E.compact(_export(spark, table_dir)).select("url", F.col("body_text").alias("text")), n)


def approx_distinct_cves_per_month(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct CVEs cited per release month (HyperLogLog++, relative error ``rsd``)."""
    export = _export(spark, table_dir).withColumn("month", E.month_of()).filter(F.col("month").isNotNull())
    ids = export.select("month", F.explode(E.ids()).alias("cve_id"))
    return ids.groupBy("month").agg(F.approx_count_distinct("cve_id", rsd).cast("long").alias("approx_distinct_cves"))


def body_length_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of body length per advisory type."""
    export = _export(spark, table_dir)
    length = F.coalesce(F.char_length("body_text"), F.lit(0))
    q = F.percentile_approx(length, [0.25, 0.5, 0.75, 0.99], accuracy)
    return (export.groupBy(E.type_group().alias("advisory_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("advisory_type", "n_rows", *[F.col("_q")[i].cast("long").alias(n)
                                                 for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def cve_enrichment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each cited CVE of each record with the current description of its latest usable fetch."""
    ids = E.record_ids(_export(spark, table_dir))
    lookup = C.latest_records(read_table(spark, table_dir, "cve_json")).select("cve_id", "description")
    return (ids.join(lookup, "cve_id", "left")
            .select("record_no", "pos", "cve_id", F.coalesce("description", F.lit("")).alias("cveorg_description"),
                    F.col("description").isNotNull().alias("has_record")))


def vendor_vulnerabilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per vendor and release year: distinct CVEs cited, advisories citing them, and how many mention KEV.

    Vendors are named by the latest usable record of each CVE; an ID with several counts for each of them."""
    records = (E.compact(_export(spark, table_dir)).withColumn("year", F.substring(E.valid_release(), 1, 4).cast("int"))
               .filter(F.col("year").isNotNull())
               .select("url", "year", E.mentions_kev().alias("kev"), F.explode(F.array_distinct(E.ids())).alias("cve_id")))
    vendors = C.vendors(read_table(spark, table_dir, "cve_json"))
    return (records.join(vendors, "cve_id").groupBy("vendor", "year")
            .agg(F.count_distinct("cve_id").alias("n_cves"), F.count_distinct("url").alias("n_advisories"),
                 F.count_distinct(F.when(F.col("kev"), F.col("url"))).alias("n_kev_advisories")))


def cve_records_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cited CVE IDs without a usable fetched record, with how many records cite them."""
    cited = (E.record_ids(_export(spark, table_dir)).groupBy("cve_id")
             .agg(F.countDistinct("record_no").alias("n_records")))
    status = C.fetch_status(read_table(spark, table_dir, "cve_json"))
    return (cited.join(status, "cve_id", "left")
            .filter(~F.coalesce(F.col("has_usable"), F.lit(False)))
            .select("cve_id", "n_records", F.col("has_usable").isNotNull().alias("has_any_fetch")))


def export_orphans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exported URLs with no stored page at all."""
    export = _export(spark, table_dir).filter(F.col("url").isNotNull())
    urls = export.groupBy(strip_ws("url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_records"), F.max("record_no").alias("last_record_no"))
    stored = (read_table(spark, table_dir, "advisory_html")
              .filter(F.col("html").isNotNull() & (F.col("html") != "")).select("url").distinct())
    return urls.join(stored, "url", "left_anti")


# Parts that the fetches of one URL are compared in: a URL stored very often isn't left to one task.
FETCH_PARTS = 32


def export_stale_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exported records whose page was stored again after the record was made."""
    return stale_records(E.compact(_export(spark, table_dir)), read_table(spark, table_dir, "advisory_html"))


def stale_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Which ``records`` (one per URL) have a newer page in ``stored``, and whether its content differs."""
    rec = (records
           .select("url", "record_no", parse_iso_timestamp("fetched_at").alias("record_time"))
           .filter(F.col("record_time").isNotNull()))
    # Hashed before the copies are dropped, so that no html is moved.
    pages = (stored.filter(F.col("html").isNotNull() & (F.col("html") != ""))
             .select("url", "page_id", "fetched_at", content_hash("html").alias("h"))
             .dropDuplicates(["page_id"]))
    parts = F.explode(F.sequence(F.lit(0), F.lit(FETCH_PARTS - 1))).alias("_part")
    j = (pages.withColumn("_part", F.pmod(F.xxhash64("page_id"), F.lit(FETCH_PARTS)).cast("int"))
         .join(rec.select("*", parts), ["url", "_part"]))
    after = F.col("fetched_at") > F.col("record_time")
    per_part = j.groupBy("url", "_part", "record_no").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_latest"),
        F.count(F.when(after, F.lit(1))).alias("n_newer"),
        F.max(F.when(~after, F.struct("fetched_at", "page_id", "h"))).alias("_base"),
        F.min(F.when(after, F.col("h"))).alias("_newer_min"),
        F.max(F.when(after, F.col("h"))).alias("_newer_max"))
    per = per_part.groupBy("url", "record_no").agg(
        F.max("_latest")["page_id"].alias("latest_page_id"), F.sum("n_newer").alias("n_newer"),
        F.max("_base")["h"].alias("_base"), F.min("_newer_min").alias("_newer_min"),
        F.max("_newer_max").alias("_newer_max"))
    # All newer contents equal the base exactly when their smallest and greatest hash both do;
    # two bounded values per URL, however many times a hot URL was stored again.
    changed = F.when(F.col("_base").isNull(), F.lit(True)).otherwise(
        (F.col("_newer_min") != F.col("_base")) | (F.col("_newer_max") != F.col("_base")))
    return (per.filter(F.col("n_newer") > 0)
            .select("url", "record_no", "latest_page_id", "n_newer", changed.alias("content_changed")))


# Reference SQL (DuckDB) for some of the jobs above, over the tables registered as views.
_DUCK_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_DUCK_IDS = ("list_filter(list_transform(string_split(coalesce(cve_ids, ''), ','), lambda x: "
             + _DUCK_STRIP.format(x="x") + "), lambda x: x <> '')")
_DUCK_VALID = ("(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
               "AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")

VENDOR_VULNERABILITIES_SQL = f"""
WITH latest AS (
  SELECT url_key, arg_max(struct_pack(rel, ids, body), record_no) AS r FROM (
    SELECT record_no, {_DUCK_STRIP.format(x="url")} AS url_key, {_DUCK_STRIP.format(x="release_date")} AS rel,
           {_DUCK_IDS} AS ids, lower(coalesce(body_text, '')) AS body FROM export_rows WHERE url IS NOT NULL)
  GROUP BY url_key),
cited AS (
  SELECT DISTINCT url_key, year(r.rel::DATE)::INT AS year, unnest(r.ids) AS cve_id,
         contains(r.body, 'kev') OR contains(r.body, 'known exploited vulnerabilities') AS kev
  FROM latest WHERE {_DUCK_VALID.format(x="r.rel")}),
fetches AS (
  SELECT cve_id, fetched_at, body, json_extract(body, '$.containers.cna.affected') AS affected
  FROM cve_json WHERE http_status = 200 AND json_valid(body)),
newest AS (
  SELECT cve_id, arg_max(affected, (fetched_at, body)) AS affected FROM fetches
  WHERE json_type(affected) = 'ARRAY' GROUP BY cve_id),
named AS (
  SELECT cve_id, json_extract(unnest(json_extract(affected, '$[*]')), '$.vendor') AS v FROM newest),
vendors AS (
  SELECT DISTINCT cve_id, lower({_DUCK_STRIP.format(x="(v ->> '$')")}) AS vendor FROM named WHERE json_type(v) = 'VARCHAR')
SELECT vendor, year, count(DISTINCT cve_id) AS n_cves, count(DISTINCT url_key) AS n_advisories,
       count(DISTINCT CASE WHEN kev THEN url_key END) AS n_kev_advisories
FROM cited JOIN vendors USING (cve_id) WHERE vendor <> '' GROUP BY vendor, year"""

QUALITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT *, len({_DUCK_IDS}) AS n_ids, {_DUCK_STRIP.format(x="release_date")} AS rel FROM export_rows)
SELECT count(*)::BIGINT AS n_records,
       coalesce(sum(n_ids), 0)::BIGINT AS total_cves,
       list_sort(list_distinct(list(coalesce(advisory_type, '')))) AS types,
       min(CASE WHEN {_DUCK_VALID.format(x="rel")} THEN rel END) AS min_release_date,
       max(CASE WHEN {_DUCK_VALID.format(x="rel")} THEN rel END) AS max_release_date,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE floor(sum(coalesce(length(body_text), 0)) / count(*))::BIGINT END AS mean_body_chars
FROM r
"""

VALIDATION_REPORT_SQL = f"""
SELECT record_no, url, issues FROM (
  SELECT record_no, url, array_to_string(list_filter([
      CASE WHEN title IS NULL OR title = '' THEN 'Missing title' END,
      CASE WHEN release_date IS NULL OR release_date = '' THEN 'Missing release date' END,
      CASE WHEN contains(lower(coalesce(body_text, '')), 'kev') AND len({_DUCK_IDS}) = 0
           THEN 'Mentions KEV but no CVEs extracted' END], lambda x: x IS NOT NULL), ', ') AS issues
  FROM export_rows)
WHERE issues <> ''
"""

CVE_COUNT_MISMATCH_SQL = f"""
WITH r AS (SELECT record_no, url, cve_count, {_DUCK_IDS} AS ids FROM export_rows)
SELECT record_no, url, cve_count, len(ids)::INTEGER AS n_ids, len(list_distinct(ids))::INTEGER AS n_distinct
FROM r
WHERE cve_count IS NULL OR cve_count <> len(ids) OR len(list_distinct(ids)) < len(ids)
"""

EXPORT_ORPHANS_SQL = f"""
WITH e AS (SELECT {_DUCK_STRIP.format(x="url")} AS url, record_no FROM export_rows WHERE url IS NOT NULL),
     s AS (SELECT DISTINCT url FROM advisory_html WHERE html IS NOT NULL AND html <> '')
SELECT url, count(*)::BIGINT AS n_records, max(record_no) AS last_record_no
FROM e WHERE url NOT IN (SELECT url FROM s) GROUP BY url
"""

TOP_CVES_SQL = f"""
WITH ids AS (SELECT {_DUCK_STRIP.format(x="url")} AS url, unnest({_DUCK_IDS}) AS cve_id FROM export_rows),
     c AS (SELECT cve_id, count(DISTINCT url)::BIGINT AS n_advisories FROM ids GROUP BY cve_id)
SELECT (row_number() OVER (ORDER BY n_advisories DESC, cve_id ASC))::INTEGER AS rank, cve_id, n_advisories
FROM c QUALIFY rank <= 20
"""

CVES_PER_ID_YEAR_SQL = f"""
WITH ids AS (SELECT record_no, {_DUCK_STRIP.format(x="url")} AS url, unnest({_DUCK_IDS}) AS cve_id FROM export_rows)
SELECT CAST(substr(cve_id, 5, 4) AS INTEGER) AS year, count(DISTINCT cve_id)::BIGINT AS n_cves,
       count(DISTINCT record_no)::BIGINT AS n_records, count(DISTINCT url)::BIGINT AS n_urls
FROM ids WHERE regexp_full_match(cve_id, 'CVE-[0-9]{{4}}-[0-9]{{4,}}') GROUP BY 1
"""

# Export compacted to one record per stripped URL, the greatest record_no winning.
_DUCK_COMPACT = f"""compacted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE ({_DUCK_STRIP.format(x="url")} AS url),
           row_number() OVER (PARTITION BY {_DUCK_STRIP.format(x="url")} ORDER BY record_no DESC) AS rn
    FROM export_rows WHERE url IS NOT NULL) WHERE rn = 1)"""
_DUCK_REL = _DUCK_STRIP.format(x="release_date")

CVES_PER_MONTH_SQL = f"""
WITH {_DUCK_COMPACT},
m AS (SELECT url, date_trunc('month', CAST({_DUCK_REL} AS DATE)) AS month, list_distinct({_DUCK_IDS}) AS ids
      FROM compacted WHERE {_DUCK_VALID.format(x=_DUCK_REL)})
SELECT CAST(month AS DATE) AS month, count(*)::BIGINT AS n_advisories, sum(len(ids))::BIGINT AS n_cves,
       (SELECT count(DISTINCT x) FROM m m2, unnest(m2.ids) t(x) WHERE m2.month = m.month)::BIGINT AS n_distinct_cves
FROM m GROUP BY month
"""

KEV_TIMELINE_SQL = f"""
WITH {_DUCK_COMPACT},
m AS (SELECT url, CAST(date_trunc('month', CAST({_DUCK_REL} AS DATE)) AS DATE) AS month, {_DUCK_IDS} AS ids,
             (contains(lower(coalesce(body_text, '')), 'kev')
              OR contains(lower(coalesce(body_text, '')), 'known exploited vulnerabilities')) AS kev
      FROM compacted WHERE {_DUCK_VALID.format(x=_DUCK_REL)}),
k AS (SELECT month, count(DISTINCT x)::BIGINT AS n FROM m, unnest(m.ids) t(x) WHERE kev GROUP BY month)
SELECT m.month, count(*) FILTER (WHERE kev)::BIGINT AS n_kev_advisories,
       coalesce(any_value(k.n), 0)::BIGINT AS n_kev_cves, count(*)::BIGINT AS n_advisories
FROM m LEFT JOIN k ON m.month = k.month GROUP BY m.month HAVING count(*) FILTER (WHERE kev) > 0
"""

CVE_FIRST_SEEN_SQL = f"""
WITH {_DUCK_COMPACT},
ids AS (SELECT DISTINCT url, CASE WHEN {_DUCK_VALID.format(x=_DUCK_REL)} THEN CAST({_DUCK_REL} AS DATE) END AS rel,
               x AS cve_id
        FROM compacted, unnest({_DUCK_IDS}) t(x))
SELECT cve_id, min(rel) AS first_release, max(rel) AS last_release,
       arg_min(url, (rel, url)) FILTER (WHERE rel IS NOT NULL) AS first_url, count(*)::BIGINT AS n_advisories
FROM ids GROUP BY cve_id
"""

CVE_PAIRS_SQL = f"""
WITH {_DUCK_COMPACT},
ids AS (SELECT DISTINCT url, x AS id FROM compacted, unnest({_DUCK_IDS}) t(x))
SELECT a.id AS cve_a, b.id AS cve_b, count(*)::BIGINT AS n_advisories
FROM ids a JOIN ids b ON a.url = b.url AND a.id < b.id GROUP BY 1, 2 HAVING count(*) >= 2
"""

SECTION_QUALITY_SQL = f"""
WITH {_DUCK_COMPACT}
SELECT coalesce(upper({_DUCK_STRIP.format(x="advisory_type")}), '') AS advisory_type, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE coalesce({_DUCK_STRIP.format(x="title")}, '') = '')::BIGINT AS n_no_title,
       count(*) FILTER (WHERE coalesce({_DUCK_REL}, '') = '')::BIGINT AS n_no_date,
       count(*) FILTER (WHERE coalesce({_DUCK_REL}, '') <> ''
                        AND NOT {_DUCK_VALID.format(x=_DUCK_REL)})::BIGINT AS n_bad_date,
       avg(len({_DUCK_IDS}))::DOUBLE AS mean_cves, avg(coalesce(length(body_text), 0))::DOUBLE AS mean_body_chars
FROM compacted GROUP BY 1
"""

EXPORT_COMPACTION_SQL = f"""
SELECT url, record_no, title, advisory_type, release_date, cve_ids, cve_count, body_text, fetched_at, n_records FROM (
  SELECT * REPLACE ({_DUCK_STRIP.format(x="url")} AS url),
         row_number() OVER (PARTITION BY {_DUCK_STRIP.format(x="url")} ORDER BY record_no DESC) AS rn,
         count(*) OVER (PARTITION BY {_DUCK_STRIP.format(x="url")})::BIGINT AS n_records
  FROM export_rows WHERE url IS NOT NULL) WHERE rn = 1
"""

BODY_CVE_IDS_SQL = f"""
SELECT DISTINCT record_no, x AS cve_id
FROM export_rows, unnest(regexp_extract_all(coalesce(body_text, ''), 'CVE-[0-9]{{4}}-[0-9]{{4,}}')) t(x)
WHERE NOT list_contains({_DUCK_IDS}, x)
"""

GOLDEN_RECORD_CHECK_SQL = f"""
WITH rec AS (
  SELECT * FROM (SELECT *, {_DUCK_STRIP.format(x="url")} AS k,
                        row_number() OVER (PARTITION BY {_DUCK_STRIP.format(x="url")} ORDER BY record_no DESC) AS rn
                 FROM export_rows WHERE url IS NOT NULL) WHERE rn = 1),
j AS (SELECT g.*, r.k, coalesce(r.title, '') AS r_title, coalesce(r.advisory_type, '') AS r_type,
             list_sort(list_distinct({_DUCK_IDS.replace("cve_ids", "r.cve_ids")})) AS r_ids,
             coalesce(r.release_date, '') AS r_rel, coalesce(r.body_text, '') AS r_body
      FROM golden_records g LEFT JOIN rec r ON r.k = g.url),
rules AS (
  SELECT expect_id, unnest(CASE WHEN k IS NULL THEN ['missing'] ELSE list_filter([
    CASE WHEN title <> '' AND title <> r_title THEN 'title' END,
    CASE WHEN advisory_type <> r_type THEN 'type' END,
    CASE WHEN list_sort(list_distinct(cve_ids)) <> r_ids THEN 'cves' END,
    CASE WHEN release_iso <> r_rel THEN 'release_iso' END,
    CASE WHEN length(r_body) < min_body_chars THEN 'body_length' END,
    CASE WHEN body_keyword IS NOT NULL AND NOT contains(lower(r_body), lower(body_keyword)) THEN 'body_keyword' END],
    lambda x: x IS NOT NULL) END) AS rule FROM j)
SELECT expect_id, rule FROM rules
"""

CVE_RECORDS_MISSING_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM cve_json),
usable AS (SELECT cve_id FROM f WHERE CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
           AND json_type(body, '$.containers.cna.descriptions') = 'ARRAY' THEN TRUE ELSE FALSE END),
cited AS (SELECT x AS cve_id, count(DISTINCT record_no)::BIGINT AS n_records
          FROM export_rows, unnest({_DUCK_IDS}) t(x) GROUP BY 1)
SELECT cve_id, n_records, cve_id IN (SELECT cve_id FROM cve_json) AS has_any_fetch
FROM cited WHERE cve_id NOT IN (SELECT cve_id FROM usable)
"""

EXPORT_STALE_RECORDS_SQL = f"""
WITH {_DUCK_COMPACT},
rec AS (SELECT url, record_no, try_cast({_DUCK_STRIP.format(x="fetched_at")} AS TIMESTAMPTZ) AS record_time
        FROM compacted),
p AS (SELECT DISTINCT page_id, url, fetched_at, sha256(html) AS h
      FROM advisory_html WHERE html IS NOT NULL AND html <> ''),
j AS (SELECT p.*, rec.record_no, p.fetched_at > rec.record_time AS after
      FROM p JOIN rec ON p.url = rec.url WHERE rec.record_time IS NOT NULL),
per AS (SELECT url, record_no, arg_max(page_id, (fetched_at, page_id)) AS latest_page_id,
               count(*) FILTER (WHERE after)::BIGINT AS n_newer,
               arg_max(h, (fetched_at, page_id)) FILTER (WHERE NOT after) AS base
        FROM j GROUP BY url, record_no),
diff AS (SELECT j.url, bool_or(j.h <> per.base) AS changed FROM j JOIN per ON j.url = per.url
         WHERE j.after GROUP BY j.url)
SELECT per.url, record_no, latest_page_id, n_newer,
       CASE WHEN base IS NULL THEN TRUE ELSE coalesce(diff.changed, FALSE) END AS content_changed
FROM per LEFT JOIN diff ON per.url = diff.url WHERE n_newer > 0
"""

CVE_ENRICHMENT_SQL = f"""
WITH {CVE_LOOKUP_CTE_SQL},
r AS (SELECT record_no, {_DUCK_IDS} AS ids FROM export_rows),
ids AS (SELECT record_no, unnest(ids) AS cve_id, unnest(range(1, len(ids) + 1)) AS pos FROM r)
SELECT record_no, pos::INTEGER AS pos, cve_id, coalesce(description, '') AS cveorg_description,
       description IS NOT NULL AS has_record
FROM ids LEFT JOIN lookup USING (cve_id)
"""

SAMPLE_HEAD_SQL = f"""
WITH head AS (SELECT * FROM export_rows ORDER BY record_no LIMIT 2),
r AS (SELECT record_no, coalesce(title, '') AS title, {_DUCK_IDS}[1:2] AS ids,
             string_split(coalesce(cve_descriptions, ''), ' | ') AS d FROM head),
p AS (SELECT record_no, title, ids, d,
             unnest(CASE WHEN len(ids) = 0 THEN [0] ELSE range(1, len(ids) + 1) END) AS pos FROM r),
t AS (SELECT record_no, title, pos, CASE WHEN pos = 0 THEN '' ELSE ids[pos] END AS cve_id,
             CASE WHEN pos = 0 THEN '' ELSE coalesce(d[pos], '') END AS piece FROM p)
SELECT record_no, title, pos::INTEGER AS pos, cve_id,
       (CASE WHEN pos > 0 AND starts_with(piece, cve_id || ': ') THEN substr(piece, length(cve_id) + 3)
             ELSE piece END)[1:60] || '...' AS short_description
FROM t
"""
