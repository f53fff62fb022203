"""Operators over the flat advisory export (one row per record, ten columns plus record_no).

Shared rules: a record's IDs are the pieces of ``cve_ids`` split on ',', stripped, empties dropped
(order and repeats kept); a release date counts when its stripped text is a valid yyyy-mm-dd date;
compaction keeps one record per stripped URL, the greatest record_no winning.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (CVE_RE, iso_date, normalize_date, iso_text, shorten, split_ids,
                                   strip_ws)
from quarry.sources.tables import EXPORT_COLUMNS

KEV_WORDS = ["kev", "known exploited vulnerabilities"]


def ids(c: str = "cve_ids") -> Column:
    return split_ids(c)


def valid_release(c: str = "release_date") -> Column:
    """Stripped release text when it is a valid yyyy-mm-dd date, else null."""
    return F.when(iso_date(c).isNotNull(), strip_ws(c))


def compact(export: DataFrame) -> DataFrame:
    """One record per stripped URL, the greatest record_no winning; url replaced by the key and
    n_records = rows with that key. A grouped max of a struct, so a URL appended in every run
    is combined map-side instead of landing whole in one task."""
    cols = ["record_no"] + [c for c in EXPORT_COLUMNS if c != "url"]
    key = strip_ws("url")
    latest = (export.filter(F.col("url").isNotNull())
              .groupBy(key.alias("url"))
              .agg(F.max(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("n_records")))
    return latest.select("url", *[F.col("_r")[c].alias(c) for c in cols], "n_records")


def record_ids(export: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per (record, ID position): record_no, url (stripped), pos (1-based), cve_id."""
    arr = F.array_distinct(ids()) if distinct else ids()
    return export.select("record_no", strip_ws("url").alias("url"), F.posexplode(arr).alias("pos", "cve_id")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def quality_summary(export: DataFrame) -> DataFrame:
    """One row: record count, total CVEs, sorted distinct types, valid release-date range, mean
    body length (floor of code points per record; null without records)."""
    rel = valid_release()
    return export.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.size(ids())), F.lit(0)).cast("long").alias("total_cves"),
        F.array_sort(F.collect_set(F.coalesce("advisory_type", F.lit("")))).alias("types"),
        F.min(rel).alias("min_release_date"),
        F.max(rel).alias("max_release_date"),
        F.floor(F.try_divide(F.sum(F.coalesce(F.char_length("body_text"), F.lit(0))), F.count(F.lit(1))))
        .cast("long").alias("mean_body_chars"),
    )


def validation_issues(export: DataFrame) -> DataFrame:
    """Records breaking a record rule, with the broken rules' messages joined by ', '."""
    rules = F.array(
        F.when(_empty("title"), F.lit("Missing title")),
        F.when(_empty("release_date"), F.lit("Missing release date")),
        F.when(F.lower(F.coalesce("body_text", F.lit(""))).contains("kev") & (F.size(ids()) == 0),
               F.lit("Mentions KEV but no CVEs extracted")))
    broken = F.array_compact(rules)
    return (export.select("record_no", "url", broken.alias("_b")).filter(F.size("_b") > 0)
            .select("record_no", "url", F.array_join("_b", ", ").alias("issues")))


def release_normalized(export: DataFrame) -> DataFrame:
    original = F.coalesce("release_date", F.lit(""))
    dt = normalize_date(original)
    return export.select("record_no", original.alias("original"), dt.alias("release_dt"), iso_text(dt).alias("iso"))


def cve_count_mismatch(export: DataFrame) -> DataFrame:
    n_ids = F.size(ids())
    n_distinct = F.size(F.array_distinct(ids()))
    return (export.select("record_no", "url", "cve_count", n_ids.cast("int").alias("n_ids"),
                          n_distinct.cast("int").alias("n_distinct"))
            .filter(F.col("cve_count").isNull() | (F.col("cve_count") != F.col("n_ids"))
                    | (F.col("n_distinct") < F.col("n_ids"))))


def body_cve_ids(export: DataFrame) -> DataFrame:
    """IDs written in the body text but absent from the record's ID list."""
    body = F.array_distinct(F.regexp_extract_all(F.coalesce("body_text", F.lit("")), F.lit(CVE_RE), 0))
    missing = F.array_except(body, ids())
    return export.select("record_no", F.explode(missing).alias("cve_id"))


def description_piece(c: str, pos: Column, cve: Column) -> Column:
    """Text after 'ID: ' in the piece at ``pos`` (1-based) of a ' | '-joined list, else ''."""
    piece = F.get(F.split(F.coalesce(F.col(c), F.lit("")), r" \| ", -1), pos - 1)
    prefix = F.concat(cve, F.lit(": "))
    return F.when(F.startswith(piece, prefix), F.substring(piece, F.char_length(prefix) + 1, 1 << 30)) \
        .otherwise(F.lit(""))


def nested_records(export: DataFrame) -> DataFrame:
    """Flat rows as nested advisory records with a CVE list of structs."""
    arr = ids()
    cves = F.transform(arr, lambda x, i: F.struct(
        x.alias("id"),
        description_piece("cve_descriptions", i + 1, x).alias("description"),
        description_piece("cve_descriptions_cveorg", i + 1, x).alias("cveorg_description")))
    return export.select(
        "record_no", _or_empty("url").alias("source_url"), _or_empty("title").alias("title"),
        _or_empty("advisory_type").alias("advisory_type"),
        F.coalesce(valid_release(), F.lit("")).alias("release_iso"),
        cves.alias("cves"), _or_empty("body_text").alias("body_text"), _or_empty("fetched_at").alias("fetched_at"))


def sample_head(export: DataFrame, n_records: int = 2, n_cves: int = 2) -> DataFrame:
    """Console sample: the first records by record_no with their first IDs and 60-char descriptions."""
    first = export.orderBy("record_no").limit(n_records)
    arr = F.slice(ids(), 1, n_cves)
    per = first.select("record_no", F.coalesce("title", F.lit("")).alias("title"), "cve_descriptions",
                       F.when(F.size(arr) > 0, F.arrays_zip(F.sequence(F.lit(1), F.size(arr)), arr))
                       .otherwise(F.array(F.struct(F.lit(0).alias("0"), F.lit("").alias("1")))).alias("_z"))
    z = per.select("record_no", "title", "cve_descriptions", F.explode("_z").alias("_e"))
    pos = F.col("_e").getItem("0")
    cve = F.col("_e").getItem("1")
    piece = F.get(F.split(F.coalesce(F.col("cve_descriptions"), F.lit("")), r" \| ", -1), pos - 1)
    prefix = F.concat(cve, F.lit(": "))
    piece = F.coalesce(piece, F.lit(""))
    desc = F.when(pos == 0, F.lit("")).otherwise(
        F.when(F.startswith(piece, prefix), F.substring(piece, F.char_length(prefix) + 1, 1 << 30))
        .otherwise(piece))
    return z.select("record_no", "title", pos.cast("int").alias("pos"), cve.alias("cve_id"),
                    shorten(desc).alias("short_description"))


def mentions_kev(c: str = "body_text") -> Column:
    low = F.lower(F.coalesce(F.col(c), F.lit("")))
    hit = F.lit(False)
    for w in KEV_WORDS:
        hit = hit | low.contains(w)
    return hit


def month_of(c: str = "release_date") -> Column:
    return F.trunc(iso_date(c), "month")


def type_group(c: str = "advisory_type") -> Column:
    return F.coalesce(F.upper(strip_ws(c)), F.lit(""))


def top_by_rank(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The k first rows of ``df`` in ``order`` with a unique 1-based rank (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
