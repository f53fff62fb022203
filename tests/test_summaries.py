"""Summaries of made-up texts, against a direct evaluation."""
import math
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from quarry.operators.summaries import _best, summaries


def expected(texts, n):
    split = {}
    for url, text in texts:
        parts = [" ".join(p.split()) for p in re.split(r"[\r\n]+|(?<=[.!?])(?=\s)", text or "")]
        split[url] = list(dict.fromkeys(p for p in parts if re.search(r"[^\W\d_]", p)))
    counts = {url: [Counter(w.lower() for w in re.findall(r"[^\W\d_]+", p)) for p in parts] for url, parts in split.items()}
    having = Counter(w for found in counts.values() for w in set().union(*found))
    weight = {w: math.log(len(texts) / k) for w, k in having.items()}
    rows = {}
    for url, found in counts.items():
        whole = sum(found, Counter())
        norm = [math.sqrt(sum((c[w] * weight[w]) ** 2 for w in c)) for c in (*found, whole)]
        scores = [sum(c[w] * whole[w] * weight[w] ** 2 for w in c) / (a * norm[-1]) if a * norm[-1] else 0 for c, a in zip(found, norm, strict=False)]
        order = sorted(range(len(scores)), key=lambda i: (-round(scores[i], 7), i))[:n]
        rows |= {(url, i + 1): (split[url][i], scores[i]) for i in order}
    return rows


@pytest.mark.parametrize("n", [1, 3])
def test_summaries_are_the_sentences_nearest_to_the_text(spark, n):
    pick = random.Random(n)
    words = [a + b for a in "pqrstué" for b in "aeiou"]
    texts = [(f"u{i}", "".join(" ".join(pick.choices(words[i % 9 : i % 9 + 12], k=pick.randint(1, 6))) + pick.choice([". ", "!\n", "\r\n\r\n", "? ", " 1.5 "])
                               for _ in range(pick.randint(1, 9))) + "All. All!  all\tsame. All.") for i in range(60)]
    texts += [("null", None), ("empty", ""), ("digits", "1. 2."), ("everywhere", "all"), ("ties", "Xa yb. Yb xa. xa  YB.\nXa yb.")]
    found = summaries(spark.createDataFrame(texts, "url string, text string").repartition(5), n).collect()
    wanted = expected(texts, n)
    assert {(r.url, r.pos): r.sentence for r in found} == {key: sentence for key, (sentence, _) in wanted.items()}
    assert len(found) == len(wanted)
    assert all(r.score == pytest.approx(wanted[r.url, r.pos][1], abs=1e-9) for r in found)


def test_the_greatest_score_is_looked_for_once_for_each_sentence_taken(spark):
    scored = spark.createDataFrame([([(0.5, 0), (0.7, 1), (0.7 + 1e-12, 2), (0.1, 3)],)], "scored array<struct<score: double, pos: int>>")
    best = scored.select(_best(F.col("scored"), 3).alias("best"))
    assert best._jdf.queryExecution().analyzed().toString().count("array_max") == 1
    assert [s.pos for s in best.first()["best"]] == [1, 2, 0]


def test_only_the_words_of_each_part_leave_it(spark):
    found = summaries(spark.createDataFrame([("a", "Red fox. Blue fox ran."), ("b", "Red hen.")], "url string, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["word"]


def test_texts_without_url_or_with_a_repeated_one(spark):
    texts = [("a", "Red fox. Blue fox ran."), ("b", "Red hen. Hen sat!"), ("b", "Red hen. Hen sat!"), (None, "Blue cat."), (None, "Blue dog. Cat.")]
    found = summaries(spark.createDataFrame(texts, "url string, text string"), 1).collect()
    # Those without url have no summary, but count as one text that has all their words.
    assert sorted((r.url, r.pos, r.sentence, round(r.score, 6)) for r in found) == [
        ("a", 2, "Blue fox ran.", 0.917467), ("b", 2, "Hen sat!", 0.919352), ("b", 2, "Hen sat!", 0.919352)]
