"""Spelling variants in made-up texts, against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from quarry.llm.spelling import Acceptor, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, letters, count, ratio):
    words = Counter()
    for text in texts:
        words.update(re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in text or "")))
    words = {w: n for w, n in words.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * n:
            forms[word] = best
    roots = {}
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        roots[word] = root
    return {(w, forms.get(w), roots[w], n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def made_up(seed):
    """Words of few letters, so that many are one edit apart, some far more frequent than others."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("aabé") for _ in range(pick.randrange(1, 9))) for _ in range(150)]
    return [" ".join(w.upper() if pick.random() < 0.1 else w for w in words for _ in range(pick.choice([0, 1, 2, 9, 50]))) for _ in range(6)]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = [*made_up(1), *made_up(2), None, "", "12 -- !", "ab" * 5000, "É × ÷ Straße"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    for letters, count, ratio in [(1, 1, 2), (3, 2, 5), (6, 5, 1)]:
        found = spelling_variants(docs, least_letters=letters, least_count=count, ratio=ratio).collect()
        assert len(found) == len({r.word for r in found})
        assert {tuple(r) for r in found} == expected(texts, letters, count, ratio)
    assert spelling_variants(docs.where("false")).count() == 0


def test_words_with_equal_endings_share_states():
    acceptor = Acceptor()
    acceptor.add(iter(["baking", "making", "taking"]))
    assert len(acceptor.arcs) == 7
