"""Importance resampling of made-up documents, against one loop over all of them."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from quarry.llm.resampling import resample

#: Made-up texts: near to and far from the target, null, empty, without words, not ASCII, repeated and very long.
TEXTS = ["Solve for x and y", "solve THE sum of y", None, "", " -- ", "été 漢字 x", "pay the tax", "pay the tax", "the tax " * 40_000, *(f"the sum of {i} and {i * i}" for i in range(60))]
TARGET = ["solve for the sum of x and y", None, "sum x"]


def expected(rows, longest, buckets, least, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return words, [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, target = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[1])
    for text in TARGET:
        target.update(features(text)[1])
    size, goal, found, ranked = source.total(), target.total(), {}, []
    for number, text in rows:
        words, keys = features(text)
        gains = [math.floor(1000 * math.log((target[k] + 1) * (size + buckets) / ((source[k] + 1) * (goal + buckets)))) for k in keys]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[number] = (len(keys), weight, score)
        if len(words) >= least:
            ranked.append((-score, number))
    ranks = {number: i for i, (_, number) in enumerate(sorted(ranked)[: percent * len(ranked) // 100], 1)}
    return {number: (*values, ranks.get(number)) for number, values in found.items()}


@pytest.mark.parametrize(("longest", "buckets", "least", "percent"), [(1, 10_000, 3, 50), (2, 50, 1, 100), (3, 7, 99, 10)])
def test_draws_equal_a_loop_over_all_documents(spark, longest, buckets, least, percent):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, rank string, weight int").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resample(docs, target, longest=longest, buckets=buckets, least_words=least, percent=percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r["score"], r["rank"]) for r in found} == expected(rows, longest, buckets, least, percent)


def test_equal_ids_get_a_rank_each_and_empty_tables_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    ranks = [r["rank"] for r in resample(docs, docs.select("text"), least_words=1, percent=100).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3] and ranks.count(None) == 1
    assert resample(docs.where("false"), docs, least_words=1).count() == 0
    assert {r["weight"] for r in resample(docs.where("text is null"), docs.where("false")).collect()} == {0}
