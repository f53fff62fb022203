"""Jobs over repeated fetches of advisory pages: what changed, and bringing an export up to date."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import advisory as A
from quarry.operators import export as E
from quarry.operators import store as S
from quarry.plans.exports import stale_records
from quarry.plans.runs import flatten, read_lookup, records
from quarry.session import run_folder
from quarry.sources.sinks import written
from quarry.sources.tables import EXPORT_COLUMNS, read_table

# Fields that versions of a page are compared by, in the order in which changes are named.
FIELDS = ["title", "advisory_type", "release_date", "cves", "body_text"]


def advisory_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """What changed between consecutive stored versions of each page, with the CVEs added and removed.

    Versions that differ in markup alone give no row; neither does the first version of a URL."""
    return revisions(A.usable_pages(read_table(spark, table_dir, "advisory_html")))


def revisions(pages: DataFrame, slices: int | None = None) -> DataFrame:
    """Versions (page_id, url, fetched_at, html) that differ in a field from the one before under the same URL.

    Pages are taken apart once; what is ordered and compared is one narrow row for each. A URL that was stored very
    often is spread over several ``slices``.
    """
    nodes = A.with_field_places(A.advisory_nodes(pages, ["page_id", "url", "fetched_at"]))
    facts = (nodes.select("page_id", "url", "fetched_at", *A.field_columns(),
                          F.array_sort(F.transform(A.mention_list(), lambda m: m["cve_id"])).alias("cves"),
                          F.sha2(F.to_json(A.paragraph_list()), 256).alias("body_text"))
             .select("url", "fetched_at", "page_id", "title", *A.type_columns(), *A.date_columns(), "cves", "body_text")
             .withColumn("release_date", F.col("release_original")).select("url", "fetched_at", "page_id", *FIELDS))
    # Written, as dealing rows out by range reads them twice.
    pairs = S.with_previous(written(facts, "page_facts"), "url", ["fetched_at", "page_id"], FIELDS, slices).filter(F.col("previous").isNotNull())
    before = F.col("previous")
    changed = F.array_compact(F.array(*[F.when(F.col(f) != before[f], F.lit(f)) for f in FIELDS]))
    return pairs.select(
        "url", "page_id", before["page_id"].alias("previous_page_id"), "fetched_at", changed.alias("changed"),
        F.array_except("cves", before["cves"]).alias("added_cves"),
        F.array_except(before["cves"], "cves").alias("removed_cves")).filter(F.size("changed") > 0)


def export_refresh(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """Extract anew each exported record whose page was stored again since, and keep the others as they are.

    The result, one record for each URL, takes the place of the export ``table`` in one step. A later run on the
    same table starts from there, so it refreshes only what was stored in between. Without a version in ``table``
    (a new one by default), the run starts from the earlier flat export.
    """
    table = table or run_folder(spark, "export")
    current = S.current_table(spark, table)
    export = E.compact(current if current is not None else read_table(spark, table_dir, "export_rows"))
    stored = read_table(spark, table_dir, "advisory_html")
    stale = stale_records(export, stored).select("url", "record_no", F.col("latest_page_id").alias("page_id"))
    pages = (A.with_html(stored).join(stale.select("page_id"), "page_id").select("page_id", "url", "fetched_at", "html")
             .dropDuplicates(["page_id"]))
    fresh = flatten(records(pages, read_lookup(spark, table_dir))).join(stale.select("url", "record_no"), "url")
    columns = ["record_no", *EXPORT_COLUMNS]
    kept = export.join(stale.select("url"), "url", "left_anti").select(*columns, F.lit(False).alias("refreshed"))
    return S.replace_table(kept.union(fresh.select(*columns, F.lit(True))), table)
