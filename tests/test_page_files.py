"""Import of a made-up folder of page files, some of them broken."""
import gzip
import hashlib
import os

from quarry.plans.store import import_page_files


def test_broken_files_are_set_aside(spark, scratch):
    urls = [f"https://x.example/{i}" for i in range(3)]
    keys = [hashlib.sha256(u.encode()).hexdigest()[:16] for u in urls]
    html = " <p>é\r\nx</p>\r \n"
    files = {keys[0]: gzip.compress(html.encode()), keys[1]: gzip.compress(b"\xff\xfe"), keys[2]: gzip.compress(b"cut short" * 99)[:-9],
             "0000000000000000": gzip.compress(b""), "1111111111111111": b"no gzip"}
    os.makedirs(f"{scratch}/files")
    for key, content in files.items():
        with open(f"{scratch}/files/{key}.html.gz", "wb") as file:
            file.write(content)
    manifests = [(1, '{"%s": {"etag": "old"}}' % urls[0]), (2, '{"%s": {"etag": "new", "cached_at": "2025-03-01T00:00:00Z"}, "https://x.example/9": {}}' % urls[0])]
    manifests = spark.createDataFrame(manifests, "manifest_id long, json string").selectExpr("manifest_id", "timestamp_seconds(manifest_id) written_at", "json")
    imported = import_page_files(spark, f"{scratch}/files", manifests)
    found = {r.url_key: (r.url, r.etag, r.content_hash) for r in imported.collect()}
    assert found == {keys[0]: (urls[0], "new", hashlib.sha256(html.encode()).hexdigest()), "0000000000000000": (None, None, hashlib.sha256(b"").hexdigest())}
    table = os.path.dirname(imported.inputFiles()[0]).removeprefix("file://").removeprefix("file:")
    assert {r.html for r in spark.read.parquet(table).collect()} == {html, ""}
    assert {(r.url_key, r.problem) for r in spark.read.parquet(f"{table}/../quarantine").collect()} == {
        (keys[1], "not_utf8"), (keys[2], "not_gzip"), ("1111111111111111", "not_gzip")}
