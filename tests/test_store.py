"""Keyed upserts, change counts and heavy hitters against exact brute-force answers."""
import os
import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.operators import store as S
from quarry.plans import store
from quarry.sources.tables import read_table


def test_merge_does_not_depend_on_batches_or_reruns(spark, sf001, scratch):
    rows = store.store_batch(read_table(spark, sf001, "advisory_html"))
    whole, split = f"{scratch}/whole", f"{scratch}/split"
    S.merge_into_store(spark, rows, whole, "url_key", store.STORE_ORDER, store.STORE_PAYLOAD)
    parts = [rows.filter(F.col("page_id") % 3 == i) for i in (2, 0, 1)]
    for part in parts + parts[:1]:
        S.merge_into_store(spark, part, split, "url_key", store.STORE_ORDER, store.STORE_PAYLOAD)
    a = sorted(map(tuple, S.read_store(spark, whole).select("url_key", "page_id", "content_hash").collect()))
    b = sorted(map(tuple, S.read_store(spark, split).select("url_key", "page_id", "content_hash").collect()))
    assert a == b and len(a) == rows.select("url_key").distinct().count()


def test_store_outlives_merges_cut_short_and_can_change_its_buckets(spark, scratch):
    # made-up fetches: key, time, content
    store, columns = f"{scratch}/store", "k string, t int, h string"

    def merge(rows, **options):
        S.merge_into_store(spark, spark.createDataFrame(rows, columns), store, "k", ["t"], ["h"], **options)

    def held():
        return {tuple(r) for r in S.read_store(spark, store).collect()}

    os.makedirs(f"{store}/merge-1/_temporary/0")  # a first merge that wrote no data
    merge([], buckets=4)
    assert held() == set()
    merge([("a", 1, "x"), ("b", 5, "y"), (None, 1, "n")])
    before = held()
    assert before == {("a", 1, "x"), ("b", 5, "y"), (None, 1, "n")}
    # a later merge that wrote its rows, but ended before it named them as current
    newest = max(int(name.split("-")[1]) for name in os.listdir(store))
    shutil.copytree(f"{store}/merge-{newest}", f"{store}/merge-{newest + 1}")
    os.makedirs(f"{store}/state-{newest + 1}/_temporary")
    assert held() == before
    merge([("a", 2, "z"), ("b", 4, "late")])
    merge([("a", 2, "z"), ("b", 4, "late")])
    assert held() == {("a", 2, "z"), ("b", 5, "y"), (None, 1, "n")}
    merge([("c", 1, "w")], buckets=7)
    merge([("c", 0, "v"), ("d", 1, "u")])
    assert held() == {("a", 2, "z"), ("b", 5, "y"), (None, 1, "n"), ("c", 1, "w"), ("d", 1, "u")}


def test_merge_computes_its_batch_once(spark, scratch):
    # made-up fetches: key, time, content; one key comes twice, one is null
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    for t in (1, 2):
        rows = [("a", t, "x"), ("a", t, "y"), (None, t, None), (f"only{t}", t, "z")]
        batch = spark.createDataFrame(rows, "k string, t int, h string").mapInArrow(counted, "k string, t int, h string")
        S.merge_into_store(spark, batch, f"{scratch}/store", "k", ["t"], ["h"])
        assert computed.value == 4 * t
    held = {tuple(r) for r in S.read_store(spark, f"{scratch}/store").collect()}
    assert held == {("a", 2, "y"), (None, 2, None), ("only1", 1, "z"), ("only2", 2, "z")}


def test_count_changes_with_a_hot_key_split_over_slices(spark):
    rnd = random.Random(7)
    rows = [("hot", t, rnd.choice("ab")) for t in range(400)]  # made-up fetch sequence
    rows += [(f"k{i}", t, rnd.choice("abc")) for i in range(20) for t in range(rnd.randint(1, 6))]
    df = spark.createDataFrame(rows, "url string, t long, h string")
    got = {r.url: r.n_changes for r in S.count_changes(df, "url", ["t"], "h", slices=7).collect()}
    want = {}
    for url in {r[0] for r in rows}:
        seq = [h for u, _, h in sorted(r for r in rows if r[0] == url)]
        want[url] = sum(1 for x, y in zip(seq, seq[1:]) if x != y)
    assert got == want


def test_heavy_hitters_bounds(spark, sf001):
    pages = pq.read_table(f"{sf001}/advisory_html.parquet", columns=["page_id", "url"]).to_pylist()
    first = {}
    for r in pages:
        first.setdefault(r["page_id"], r["url"])
    counts, n = Counter(first.values()), len(first)
    got = {r.url: r.est_fetches for r in store.frequent_urls(spark, sf001).collect()}
    for url, c in counts.items():
        if c > 0.01 * n:
            assert url in got
    for url, est in got.items():
        assert counts[url] > 0.009 * n
        assert counts[url] - 0.001 * n <= est <= counts[url]


def test_numbers_follow_the_order_across_slices(spark):
    rows = spark.range(500).selectExpr("struct(id * 7 % 500 as k) as o", "id").repartition(5)
    got = sorted((r.o.k, r.n) for r in S.numbered(rows, "o", "n", start=10).collect())
    assert got == [(k, k + 11) for k in range(500)]
    assert S.numbered(rows.limit(0), "o", "n").count() == 0
