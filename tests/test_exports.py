"""Export, store and CVE-record jobs against DuckDB SQL and Python re-computations."""
import json

import pyarrow.parquet as pq
import pytest

from quarry.plans import exports, store
from quarry.operators import cve as C
from quarry.sources.tables import read_table
from tests.oracle import duck_rows, spark_rows

CASES = [
    (exports.quality_summary, exports.QUALITY_SUMMARY_SQL),
    (exports.validation_report, exports.VALIDATION_REPORT_SQL),
    (exports.cve_count_mismatch, exports.CVE_COUNT_MISMATCH_SQL),
    (exports.export_orphans, exports.EXPORT_ORPHANS_SQL),
    (exports.top_cves, exports.TOP_CVES_SQL),
    (exports.cves_per_id_year, exports.CVES_PER_ID_YEAR_SQL),
    (store.url_keys, store.URL_KEYS_SQL),
    (store.latest_page_per_url, store.LATEST_PAGE_PER_URL_SQL),
    (store.content_dedupe, store.CONTENT_DEDUPE_SQL),
    (exports.cves_per_month, exports.CVES_PER_MONTH_SQL),
    (exports.kev_timeline, exports.KEV_TIMELINE_SQL),
    (exports.cve_first_seen, exports.CVE_FIRST_SEEN_SQL),
    (exports.cve_pairs, exports.CVE_PAIRS_SQL),
    (exports.vendor_vulnerabilities, exports.VENDOR_VULNERABILITIES_SQL),
    (exports.section_quality, exports.SECTION_QUALITY_SQL),
    (exports.export_compaction, exports.EXPORT_COMPACTION_SQL),
    (exports.body_cve_ids, exports.BODY_CVE_IDS_SQL),
    (exports.golden_record_check, exports.GOLDEN_RECORD_CHECK_SQL),
    (exports.cve_records_missing, exports.CVE_RECORDS_MISSING_SQL),
    (exports.export_stale_records, exports.EXPORT_STALE_RECORDS_SQL),
    (store.page_store_load, store.PAGE_STORE_LOAD_SQL),
    (store.page_churn, store.PAGE_CHURN_SQL),
    (store.resume_pending, store.RESUME_PENDING_SQL),
    (store.url_section_type, store.URL_SECTION_TYPE_SQL),
    (store.cve_record_descriptions, store.CVE_RECORD_DESCRIPTIONS_SQL),
    (store.cve_json_quarantine, store.CVE_JSON_QUARANTINE_SQL),
    (store.cve_latest_records, store.CVE_LATEST_RECORDS_SQL),
    (exports.cve_enrichment, exports.CVE_ENRICHMENT_SQL),
    (exports.sample_head, exports.SAMPLE_HEAD_SQL),
    (store.manifest_entries, store.MANIFEST_ENTRIES_SQL),
    (store.manifest_latest, store.MANIFEST_LATEST_SQL),
    (store.manifest_page_gaps, store.MANIFEST_PAGE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    cols, want = duck_rows(table_dir, sql)
    got = spark_rows(job(spark, table_dir), cols)
    assert got == want


def test_csv_roundtrip_is_exact(spark, odd):
    source = {r["record_no"]: r for r in pq.read_table(f"{odd}/export_rows.parquet").to_pylist()}
    back = {r.record_no: r.asDict() for r in exports.export_csv_roundtrip(spark, odd).collect()}
    assert back.keys() == source.keys()
    for k, row in source.items():
        for c, v in row.items():
            want = "" if v is None and c != "cve_count" else v
            assert back[k][c] == want, (k, c)


def _py_description(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    d = doc.get("containers", {}) if isinstance(doc, dict) else {}
    d = d.get("cna", {}) if isinstance(d, dict) else {}
    items = d.get("descriptions") if isinstance(d, dict) else None
    if not isinstance(items, list):
        return None
    if not items:
        return ""
    pick = next((x for x in items if str(x.get("lang") or "").startswith("en")), items[0])
    return (pick.get("value") or "").strip()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_record_descriptions_match_python_json(spark, request, which):
    table_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{table_dir}/cve_json.parquet").to_pylist()
    want = set()
    for r in rows:
        if r["http_status"] == 200:
            d = _py_description(r["body"])
            if d is not None:
                want.add((r["cve_id"], r["fetched_at"].replace(tzinfo=None), d))
    got = {(r.cve_id, r.fetched_at, r.description)
           for r in store.cve_record_descriptions(spark, table_dir).collect()}
    assert got == want


def test_quarantine_and_usable_split_every_fetch(spark, odd):
    raw = read_table(spark, odd, "cve_json").dropDuplicates()
    parsed = C.parse_records(raw)
    assert parsed.count() == raw.count()
    reasons = {r.reason for r in parsed.select("reason").distinct().collect()}
    assert reasons <= {None, "status", "null_body", "bad_json", "no_descriptions"}


def _export_rows(table_dir):
    return pq.read_table(f"{table_dir}/export_rows.parquet").to_pylist()


def _ids(text):
    return [x.strip() for x in (text or "").split(",") if x.strip()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nested_json_round_trip(spark, request, which):
    table_dir = request.getfixturevalue(which)
    from quarry.operators import export as E
    written = {r.record_no: r.asDict(recursive=True)
               for r in E.nested_records(read_table(spark, table_dir, "export_rows")).collect()}
    back = {r.record_no: r.asDict(recursive=True) for r in exports.export_nested_json(spark, table_dir).collect()}
    assert back == written
    for rec in _export_rows(table_dir):
        assert [c["id"] for c in written[rec["record_no"]]["cves"]] == _ids(rec["cve_ids"])
