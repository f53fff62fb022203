"""Groups of spelling variants: frequent words one edit apart, found by composing finite-state acceptors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import quoted, slices, written

#: Letters of the languages that use the Latin script of Western Europe, in text whose ASCII capitals are lowered.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Different words and pairs that a task holds before it passes them on.
HELD = 200_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """`word` and `n`, how often it occurs in the whole texts of all rows; ASCII case is ignored."""

    def passed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for piece in slices(batches, text):
            joined = "\n".join(piece.column(0).fill_null("").to_pylist())
            counts.update(WORD.findall(joined.encode().lower().decode()))
            if len(counts) > HELD:
                yield passed(counts)
                counts = Counter()
        yield passed(counts)

    found = docs.select(F.col(quoted(text)).cast("string").alias(text)).mapInArrow(count, "word string, n long")
    return found.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised acceptor: states that accept the same endings are one state, also across several word lists."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        state = self._known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def add(self, words: Iterator[str]) -> int:
        """The initial state for sorted words. States are settled as soon as no later word can pass through them."""
        open_states, last = [({}, False)], ""

        def settle(depth: int) -> None:
            while len(open_states) > depth + 1:
                state = self._state(*open_states.pop())
                open_states[-1][0][last[len(open_states) - 1]] = state

        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(same)
            open_states += [({}, False) for _ in word[same:]]
            open_states[-1] = (open_states[-1][0], True)
            last = word
        settle(0)
        return self._state(*open_states[0])

    def _common(self, one: int, other: int) -> Iterator[str]:
        """Endings that both states accept."""
        waiting = [(one, other, "")]
        while waiting:
            a, b, read = waiting.pop()
            if self.final[a] and self.final[b]:
                yield read
            waiting += [(state, self.arcs[b][letter], read + letter) for letter, state in self.arcs[a].items() if letter in self.arcs[b]]

    def one_edit_apart(self, initial: int) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words of which one replaced or added letter makes the second from the first.

        This is the acceptor composed with a transducer of one edit and the acceptor again. Up to the edit both
        copies are in the same state; afterwards they must accept the same ending.
        """
        waiting = [(initial, "")]
        while waiting:
            state, read = waiting.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                waiting.append((after, read + letter))
                for other, instead in arcs[i + 1 :]:
                    yield from ((read + letter + end, read + other + end) for end in self._common(after, instead))
                # In a row of equal letters, the added one is taken as the last.
                yield from ((read + end, read + letter + end) for end in self._common(state, after) if not end.startswith(letter))


def near_words(words: DataFrame) -> DataFrame:
    """Each `word` (with its `n`) next to each other one (`near`, `near_n`) that is one edit away.

    Two words one edit apart share their first or their last half, so both acceptors are only needed for words
    with a half in common. Each length and half has an initial state of its own. Tasks share these out; no task or
    driver holds the whole vocabulary.
    """
    parts = []
    for backwards in (False, True):
        spelled = F.reverse("word") if backwards else F.col("word")
        for longer in (0, 1):
            length = F.char_length("word") - longer
            parts.append(words.select(
                F.lit(backwards).alias("backwards"), length.alias("length"), F.substring(spelled, F.lit(1), F.floor(length / 2).cast("int")).alias("half"),
                spelled.alias("spelled"), "n"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[str, int, str, int]]:
            read = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
            for (backwards, length, half), group in groupby(read, itemgetter(0, 1, 2)):
                counts = {spelled[len(half) :]: n for *_, spelled, n in group}
                if len(counts) == 1:
                    continue
                acceptor = Acceptor()
                for one, other in acceptor.one_edit_apart(acceptor.add(iter(counts))):
                    if min(len(one), len(other)) + len(half) > length:
                        continue  # both are the longer word here; they meet under their own length
                    a, b = half + one, half + other
                    if backwards:
                        a, b = a[::-1], b[::-1]
                        if a[: len(half)] == b[: len(half)]:
                            continue  # found forwards
                    yield a, counts[one], b, counts[other]
                    yield b, counts[other], a, counts[one]

        found = pairs()
        while block := list(islice(found, HELD)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*block)], names=["word", "n", "near", "near_n"])

    keys = ["backwards", "length", "half"]
    grouped = rows.repartition(*keys).sortWithinPartitions(*keys, "spelled")
    return grouped.mapInArrow(compose, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following `form` from each `word` leads to. Each join doubles the steps taken."""
    links = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """All frequent words of the texts, each with the much more frequent word that it is a variant of.

    Words are runs of Latin letters (ASCII case ignored) of `least_letters` or more that occur `least_count` times or
    more. `form` is the most frequent word that differs by one added, missing or replaced letter, if it
    is at least `ratio` times as frequent (ties go to the first in code-point order); else null. `root` is where
    following the forms ends. Further columns: `n`, `n_near` (words one edit away) and `form_n`.

    Null texts have no words; repeated rows count each time. Other columns of `docs` are not looked at. An empty table
    gives no rows.
    """
    words = written(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    best_n = -F.col("best.rarity")
    is_form = best_n >= ratio * F.col("n")
    known = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, best_n).alias("form_n")), "near-words")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
