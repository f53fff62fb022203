"""Topics of made-up texts, against dense vectors in one process."""
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.operators.topics import topics


def vectors_of(texts):
    counts = {url: Counter(w.lower() for w in re.findall(r"[^\W\d_]+", text or "")) for url, text in texts}
    having = Counter(w for c in counts.values() for w in c)
    words = sorted(having)
    raw = {url: np.array([c[w] * math.log(len(texts) / having[w]) for w in words]) for url, c in counts.items()}
    return words, {url: v / np.linalg.norm(v) for url, v in raw.items() if v.any()}


@pytest.mark.parametrize("k", [1, 4, 9])
def test_texts_are_nearest_to_the_mean_of_their_topic(spark, k):
    pick = random.Random(k)
    themes = [[f"{a}{b}é" for b in "abcdefghij"] for a in "pqrst"]
    texts = [(f"u{i}", "all " + " ".join(pick.choices(themes[i % 5], k=12) + pick.choices(sum(themes, []), k=3))) for i in range(150)]
    texts += [(f"same{i}", " ".join(pick.sample("All PAÉ, qaé 7 qaé saé".split(), 5))) for i in range(20)]
    texts += [("null", None), ("empty", ""), ("common", "All")]
    words, vectors = vectors_of(texts)
    found = {r.url: (r.topic, r.terms) for r in topics(spark.createDataFrame(texts, "url string, text string"), k).collect()}
    assert found.keys() == vectors.keys() and {t for t, _ in found.values()} == set(range(1, k + 1))
    assert len({found[u][0] for u in found if u.startswith("same")}) == 1
    means = {t: np.mean([vectors[u] for u in found if found[u][0] == t], axis=0) for t in range(1, k + 1)}
    near = [np.linalg.norm(vectors[u] - means[t]) <= min(np.linalg.norm(vectors[u] - m) for m in means.values()) + 1e-9 for u, (t, _) in found.items()]
    assert np.mean(near) >= 0.95
    for topic, terms in found.values():
        weights = dict(zip(words, means[topic]))
        assert [round(weights[w], 9) for w in terms] == [round(x, 9) for x in sorted((x for x in weights.values() if x > 0), reverse=True)[:5]]


def test_fewer_different_texts_than_topics(spark):
    texts = [("a", "x y"), ("b", "y x"), ("c", "z"), ("d", "z z")]
    found = {r.url: r.topic for r in topics(spark.createDataFrame(texts, "url string, text string"), 3).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert topics(spark.createDataFrame([], "url string, text string"), 3).count() == 0
