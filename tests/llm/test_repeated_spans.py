"""Removal of repeated passages in made-up documents, against a dictionary of all windows."""

import random
import re

import pytest

from quarry.llm.repeated_spans import remove_repeats


def expected(rows, width):
    words = {number: re.findall(r"[^\x20\x09-\x0D]+", text or "") for number, text in rows}
    first = {}
    for number in sorted(words):
        for i in range(len(words[number]) - width + 1):
            first.setdefault(tuple(words[number][i : i + width]), number)
    result = {}
    for number, own in words.items():
        stays = [True] * len(own)
        for i in range(len(own) - width + 1):
            if first[tuple(own[i : i + width])] < number:
                stays[i : i + width] = [False] * width
        result[number] = (len(own), stays.count(False), " ".join(w for w, kept in zip(own, stays) if kept))
    return result


def made_up(seed, n_docs):
    """Documents of few different words that copy passages of each other, whole or with changes."""
    pick = random.Random(seed)
    shared = [[pick.choice("abcdefgh") for _ in range(pick.randrange(3, 60))] for _ in range(8)]
    for number in range(n_docs):
        words = []
        for _ in range(pick.randrange(6)):
            words += pick.choice(shared) if pick.random() < 0.6 else [pick.choice(["a", "b", "é", "漢"]) for _ in range(pick.randrange(9))]
            if words and pick.random() < 0.4:
                words[pick.randrange(len(words))] = "changed"
        yield number, pick.choice([" ", "\n ", "\t"]).join(words)


@pytest.mark.parametrize("width", [1, 2, 5, 12])
def test_removed_words_equal_those_of_a_window_dictionary(spark, width):
    rows = [*made_up(width, 150), (900, None), (901, ""), (902, " \n"), (903, "a " * 20_000), (904, "b " + "a " * 20_000)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*row, "x", 7) for row in rows], "doc_id long, text string, kept_text string, id int").repartition(4)
    found = remove_repeats(docs, width=width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected(rows, width)
    assert {r["id"] for r in found} == {7}


def test_rows_with_one_id_take_nothing_from_each_other(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "x a b c"), (2, "z a b c"), (None, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.kept_text) for r in remove_repeats(docs, width=3).collect())
    assert found == [(1, "a b c"), (1, "a b c"), (1, "x a b c"), (2, "z"), (9, "")]
    assert remove_repeats(docs.where("false")).count() == 0
