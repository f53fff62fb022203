"""Fetched CVE records: parse, choose the preferred description, keep the latest usable fetch.

A fetch is usable when its status is 200 and its body parses as JSON with an array at
``containers.cna.descriptions``. Bodies are parsed once into a VARIANT (``try_parse_json``), so
an unparseable body is told apart from a parsed one without the description path.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

DESCRIPTIONS_PATH = "$.containers.cna.descriptions"
AFFECTED_PATH = "$.containers.cna.affected"


def parse_records(cve_json: DataFrame) -> DataFrame:
    """Distinct fetch rows with reason (null when usable), chosen lang/description and array size."""
    d = cve_json.dropDuplicates()
    v = F.try_parse_json("body")
    arr = F.try_variant_get(v, DESCRIPTIONS_PATH, "array<variant>")
    items = F.transform(arr, lambda e: F.struct(
        F.try_variant_get(e, "$.lang", "string").alias("lang"),
        F.try_variant_get(e, "$.value", "string").alias("value")))
    p = d.withColumn("_items", items).withColumn("_parsed", v.isNotNull())
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.col("_parsed"), F.lit("bad_json"))
              .when(F.col("_items").isNull(), F.lit("no_descriptions")))
    english = F.get(F.filter("_items", lambda x: F.coalesce(x["lang"].startswith("en"), F.lit(False))), 0)
    chosen = F.coalesce(english, F.get(F.col("_items"), 0))
    return p.select(
        "cve_id", "fetched_at", "http_status", "body", reason.alias("reason"),
        chosen["lang"].alias("lang"),
        F.when(F.col("_items").isNotNull(),
               F.coalesce(strip_ws(chosen["value"]), F.lit(""))).alias("description"),
        F.size("_items").cast("int").alias("n_descriptions"))


def record_descriptions(cve_json: DataFrame) -> DataFrame:
    """Usable fetches with the preferred description (first 'en*' lang, else first; stripped)."""
    return (parse_records(cve_json).filter(F.col("reason").isNull())
            .select("cve_id", "fetched_at", "lang", "description", "n_descriptions"))


def quarantine(cve_json: DataFrame) -> DataFrame:
    """Unusable fetches with the first reason that applies, raw body kept."""
    return (parse_records(cve_json).filter(F.col("reason").isNotNull())
            .select("cve_id", "fetched_at", "http_status", "reason", "body"))


def latest_records(cve_json: DataFrame) -> DataFrame:
    """Lookup table: per cve_id with a usable fetch, the latest one's description.

    Latest = greatest fetched_at, same-time ties to the lexically greatest body; n_fetches counts
    all distinct fetch rows of the ID. One grouped max, combined map-side for hot IDs.
    """
    p = parse_records(cve_json)
    usable = F.col("reason").isNull()
    latest = F.max(F.when(usable, F.struct("fetched_at", "body", "description")))
    return (p.groupBy("cve_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_fetches"),
                 F.max(usable).alias("_usable"))
            .filter(F.col("_usable"))
            .select("cve_id", F.col("_l.fetched_at").alias("fetched_at"),
                    F.col("_l.description").alias("description"), "n_fetches"))


def with_record_descriptions(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pages (page_id, cves) with the description of its record (``cveorg_description``, '' without one) in each of their CVEs.

    Only the IDs are joined with ``lookup``; each page then takes up the descriptions of its own.
    """
    cited = pages.select("page_id", F.explode("cves.cve_id").alias("cve_id")).join(lookup.select("cve_id", "description"), "cve_id")
    known = cited.groupBy("page_id").agg(F.map_from_entries(F.collect_set(F.struct("cve_id", "description"))).alias("_known"))
    cves = F.transform("cves", lambda c: F.struct(
        c["cve_id"].alias("id"), c["url"].alias("url"), c["description"].alias("description"),
        F.coalesce(F.try_element_at("_known", c["cve_id"]), F.lit("")).alias("cveorg_description")))
    return pages.join(known, "page_id", "left").withColumn("cves", cves).drop("_known")


def fetch_status(cve_json: DataFrame) -> DataFrame:
    """Per cve_id: whether any fetch is usable (every ID with any fetch row appears)."""
    p = parse_records(cve_json)
    return p.groupBy("cve_id").agg(F.max(F.col("reason").isNull()).alias("has_usable"))


def vendors(cve_json: DataFrame) -> DataFrame:
    """Each CVE with each vendor (stripped, lower case) that its latest record with a list of affected products names."""
    body = F.try_parse_json("body")
    affected = F.try_variant_get(body, AFFECTED_PATH, "array<variant>")
    latest = (cve_json.filter(F.col("http_status") == 200).withColumn("_affected", affected.isNotNull())
              .filter("_affected").groupBy("cve_id").agg(F.max(F.struct("fetched_at", "body"))["body"].alias("body")))
    entries = latest.select("cve_id", F.explode(affected).alias("_entry"))
    vendor = F.try_variant_get("_entry", "$.vendor", "variant")
    named = entries.filter(F.schema_of_variant(vendor) == "STRING").select(
        "cve_id", F.lower(strip_ws(F.try_variant_get("_entry", "$.vendor", "string"))).alias("vendor"))
    return named.filter(F.col("vendor") != "").distinct()
