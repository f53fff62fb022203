"""Bounded content dedupe of a made-up stream, in batches, with restarts and late pages."""
import datetime as dt
import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.operators import store as S
from quarry.streaming import recent

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def write(rows, path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = ["page_id", "url", "fetched_at", "etag", "last_modified", "html"]
    types = [pa.int64(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.string(), pa.string()]
    pq.write_table(pa.table([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names), path)


def expected(rows, quiet):
    last, passed = {}, set()
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        if r["html"]:
            if r["html"] not in last or r["fetched_at"] - last[r["html"]] > quiet:
                passed.add(r["page_id"])
            last[r["html"]] = r["fetched_at"]
    return passed


def test_passes_once_and_again_after_a_quiet_time(spark, scratch):
    pick, quiet = random.Random(5), 10 * DAY
    rows = [{"page_id": i, "url": f"u{i % 7}", "fetched_at": START + i // 2 * DAY, "html": pick.choice(["hot"] * 4 + [f"c{pick.randrange(12)}", "", None])} for i in range(240)]
    rows.append({"page_id": 900, "url": "u", "fetched_at": rows[-1]["fetched_at"], "html": "the last"})
    rows += rows[30:35]  # rows that come twice
    arrival = sorted(rows, key=lambda r: r["fetched_at"] + pick.random() * 2 * DAY)
    too_late = {"page_id": 950, "url": "u", "fetched_at": START + 20 * DAY, "html": "late"}
    just_in_time = {"page_id": 951, "url": "u", "fetched_at": arrival[149]["fetched_at"], "html": "in time"}
    source, out = f"{scratch}/in", f"{scratch}/out"
    parts = [arrival[:50], arrival[50:150], [too_late, just_in_time, *arrival[150:]]]
    for i, part in enumerate(parts):  # the stream stops and starts again after each file
        write(part, f"{source}/part-{i}.parquet")
        recent.recent_dedupe_stream(spark, source, out, f"{scratch}/checkpoint", quiet, files_per_batch=1)
    found = recent.read_passed(spark, out, quiet).collect()
    assert sorted(r.page_id for r in found) == sorted(expected([*rows, just_in_time], quiet))
    assert all(r.content_hash == hashlib.sha256(next(x for x in [*rows, just_in_time] if x["page_id"] == r.page_id)["html"].encode()).hexdigest() for r in found)
    assert [r.page_id for r in spark.read.parquet(f"{out}/too_late").collect()] == [950]
    remembered = S.current_table(spark, f"{out}/memory").collect()
    assert min(r.fetched_at for r in remembered).astimezone(dt.timezone.utc) >= rows[239]["fetched_at"] - quiet - 2 * DAY
    assert len(remembered) < 30
