"""Streams over page-store files split into batches, restarted midway, against the batch jobs."""
import os

import pyarrow.parquet as pq

from quarry.plans import store
from quarry.operators import store as S
from quarry.streaming import streams as ST


def _split(src: str, folder: str, parts: int, order: str = "page_id"):
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def test_content_dedupe_stream_across_batches_and_restart(spark, sf001, scratch):
    src = f"{scratch}/in"
    _split(f"{sf001}/advisory_html.parquet", src, 6)
    sink, chk = f"{scratch}/sink", f"{scratch}/chk"
    ST.content_dedupe_stream(spark, src, sink, chk, files_per_batch=2)
    # restart on the same checkpoint with one more file
    _split(f"{sf001}/advisory_html.parquet", f"{scratch}/more", 1)
    os.replace(f"{scratch}/more/part-000.parquet", f"{src}/part-999.parquet")
    ST.content_dedupe_stream(spark, src, sink, chk, files_per_batch=2)
    got = spark.read.parquet(sink)
    hashes = [r.content_hash for r in got.select("content_hash").collect()]
    want = {r.content_hash for r in store.content_dedupe(spark, sf001).collect()}
    assert len(hashes) == len(set(hashes)) and set(hashes) == want


def test_latest_page_stream_matches_batch(spark, sf001, scratch):
    src = f"{scratch}/in"
    _split(f"{sf001}/advisory_html.parquet", src, 5, order="page_id")
    table, chk = f"{scratch}/table", f"{scratch}/chk"
    ST.latest_page_stream(spark, src, table, chk, files_per_batch=2)
    got = {(r.url, r.page_id) for r in S.read_store(spark, table).collect()}
    batch = store.latest_page_per_url(spark, sf001).filter("html_sha256 is not null")
    usable = (store._pages(spark, sf001).filter("html is not null and html != ''")
              .dropDuplicates(["page_id"]))
    want = {(r.url, r.page_id) for r in S.latest_by_key(usable.select("url", "page_id", "fetched_at"),
                                                       ["url"], ["fetched_at", "page_id"], []).collect()}
    assert got == want and batch.count() > 0


def test_fetch_daily_stream_matches_batch_counts(spark, sf001, scratch):
    src = f"{scratch}/in"
    _split(f"{sf001}/advisory_html.parquet", src, 4)
    ST.fetch_daily_stream(spark, src, f"{scratch}/out", f"{scratch}/chk", files_per_batch=1)
    got = {tuple(r) for r in ST.read_daily(spark, f"{scratch}/out").collect()}
    rows = pq.read_table(f"{sf001}/advisory_html.parquet").to_pylist()
    days = {}
    for r in rows:
        d = days.setdefault(r["fetched_at"].date(), (set(), set(), set()))
        d[0].add(r["page_id"]); d[1].add(r["url"])
        if not r["html"]:
            d[2].add(r["page_id"])
    want = {(k, len(a), len(b), len(c)) for k, (a, b, c) in days.items()}
    assert got == want


def test_cve_lookup_stream_keeps_newest_under_late_and_replayed_input(spark, sf001, scratch):
    from quarry.operators import cve as C
    from quarry.sources.tables import read_table
    src = f"{scratch}/in"
    table = pq.read_table(f"{sf001}/cve_json.parquet")
    # newest fetches first, so every later batch brings older fetches of the same IDs
    table = table.sort_by([("fetched_at", "descending")])
    os.makedirs(src, exist_ok=True)
    size = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * size, size), f"{src}/part-{i:03d}.parquet")
    lookup, chk = f"{scratch}/lookup", f"{scratch}/chk"
    ST.cve_lookup_stream(spark, src, lookup, chk, files_per_batch=1)
    # restart with a replay of the first (newest) part under a new name
    pq.write_table(table.slice(0, size), f"{src}/part-900.parquet")
    ST.cve_lookup_stream(spark, src, lookup, chk, files_per_batch=1)
    got = {(r.cve_id, r.fetched_at, r.description) for r in S.read_store(spark, lookup).collect()}
    want = {(r.cve_id, r.fetched_at, r.description)
            for r in C.latest_records(read_table(spark, sf001, "cve_json")).collect()}
    assert got == want


def test_ingest_stream_writes_each_pending_content_once(spark, sf001, scratch):
    import hashlib
    src = f"{scratch}/in"
    _split(f"{sf001}/advisory_html.parquet", src, 3)
    out, chk = f"{scratch}/records", f"{scratch}/chk"
    os.makedirs(f"{out}/batch_id=0/_temporary")  # a first batch that was cut short
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    ST.ingest_stream(spark, src, sf001, out, chk, files_per_batch=1)
    ST.ingest_stream(spark, src, sf001, out, chk, files_per_batch=1)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    done = {r["url"].strip() for r in pq.read_table(f"{sf001}/export_rows.parquet", columns=["url"]).to_pylist()
            if r["url"] is not None}
    pages = pq.read_table(f"{sf001}/advisory_html.parquet", columns=["url", "html"]).to_pylist()
    want = {hashlib.sha256(p["html"].encode()).hexdigest() for p in pages if p["html"] and p["url"] not in done}
    got = [r.content_hash for r in spark.read.parquet(out).select("content_hash").collect()]
    assert len(got) == len(set(got)) and set(got) == want
