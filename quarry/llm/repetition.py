"""Quality rules on text that repeats itself, found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.suffixes import SuffixArray
from quarry.llm.words import NOT_SPACE, Words, filter_texts, map_texts, mix, per_document

_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
_NEW = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_passage_words long, longest_repeat long"


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in at least one span."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, per document."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    full = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[full], end[full]
    doc = np.searchsorted(words.offsets, start, side="right") - 1
    keys = words.span_keys(start, end) + mix(doc.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(doc, minlength=words.n_docs) - np.bincount(doc[first], minlength=words.n_docs)


def _measure(texts: pa.Array, window: int, passage: int) -> list[pa.Array]:
    words = Words(texts, NOT_SPACE, lower=False)
    n, docs = len(words), words.n_docs
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    # A word's number also stands for its document, so common prefixes never join two documents.
    suffixes = SuffixArray(words.key + mix(words.doc.astype(np.uint64) + np.uint64(1)), keep_levels=True)
    prefix = suffixes.neighbour_prefixes()
    # The deepest prefix interval around a suffix ends beside it: that prefix is the longest text at
    # this place that also stands elsewhere. The spans of all maximal repeats have the same union.
    repeat = np.zeros(n, np.int64)
    repeat[suffixes.order] = np.maximum(prefix, np.append(prefix[1:], 0))[:n]
    covered = []
    for least in (window, passage):
        at = np.flatnonzero(repeat >= least)
        covered.append(np.bincount(words.doc[_covered(at, repeat[at], n)], minlength=docs))
    longest = np.zeros(docs, np.int64)
    np.maximum.at(longest, words.doc, repeat)
    columns = [
        words.counts, per_document(words.doc, (characters[words.end] - characters[words.start]), docs), np.diff(symbols[words.offsets]),
        _duplicate_lines(words), *covered, longest,
    ]
    return [pa.array(x.astype(np.int64)) for x in columns]


def measure_repetition(docs: DataFrame, keep: list[str] | None = None, text: str = "text", window: int = 3, passage: int = 10) -> DataFrame:
    """Size, symbols and repeated parts of every whole text, without moving rows between tasks.

    Words end at ASCII white space. Added to the columns `keep` of `docs` (all by default): `n_words`,
    `word_chars` (characters in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (lines with a word
    that equal an earlier line), `n_repeat_words` and `n_passage_words` (words inside runs of at least
    `window` or `passage` words that occur twice or more in the text, all occurrences counted, which may
    overlap) and `longest_repeat` (words of the longest such run). A null or empty text has zeros. Equal
    rows stay separate rows; a column of `docs` named like a new one gives way to it.
    """
    keep = docs.columns if keep is None else keep
    return map_texts(docs, keep, text, _NEW, lambda texts: _measure(texts, window, passage))


def fails_base_rules() -> Column:
    """Fewer than 50 words, or more than half of the words in three-word windows that repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def passes_rules(passage_share: float = 0.3, longest: int = 100) -> Column:
    """The base rules, and limits on the share of words in repeated passages and on the longest repeat."""
    return ~fails_base_rules() & (F.col("n_passage_words") <= passage_share * F.col("n_words")) & (F.col("longest_repeat") <= longest)


def remove_repetitive(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    return filter_texts(docs, text, lambda rows, column: measure_repetition(rows, text=column).withColumn("passes", passes_rules(**limits)), "passes")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the counts behind the repetition rules and whether the document passes them."""
    measured = measure_repetition(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails_base_rules().alias("base_failed"),
        passes_rules().alias("kept"), "n_passage_words", "longest_repeat",
    )
