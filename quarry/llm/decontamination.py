"""Benchmark decontamination: find the passages that documents share verbatim with benchmark items."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.suffixes import SuffixArray
from quarry.llm.words import ALPHANUMERIC, Words, filter_texts, map_texts

_MATCH = pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()), ("words", pa.int32())])
_MATCHES = "array<struct<item:string,item_word:int,word:int,words:int>>"


class ItemSuffixes:
    """All suffixes of a block of items, each with its first `window` words as search pattern."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        words = Words(texts, ALPHANUMERIC, lower=True)
        self.window = window
        self.ids = np.array(ids, object)
        self.vocabulary, numbers = np.unique(words.key, return_inverse=True)
        numbers = np.append(numbers.astype(np.int64) + 1, np.zeros(window, np.int64))
        place = np.arange(len(words)) - words.first[words.doc]
        size = np.minimum(words.counts, window)[words.doc]
        full = np.flatnonzero(place + size <= words.counts[words.doc])
        patterns = numbers[full[:, None] + np.arange(window)]
        patterns[np.arange(window) >= size[full, None]] = 0
        # Equal windows of several items are searched once; `suffixes` lists who holds each.
        self.patterns, which = np.unique(patterns, axis=0, return_inverse=True) if len(full) else (patterns, np.zeros(0, np.int64))
        self.lengths = (self.patterns > 0).sum(axis=1)
        by = np.argsort(which.ravel())
        self.holders = np.concatenate([[0], np.cumsum(np.bincount(which.ravel(), minlength=len(self.patterns)))])
        self.item, self.item_word = words.doc[full][by], place[full][by]
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0
        self.seen = np.zeros(1 << 16, bool)
        self.seen[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each word's number among the items' words, 0 for a word that no item has."""
        found = np.zeros(len(keys), np.int64)
        maybe = np.flatnonzero(self.seen[(keys >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, keys[maybe]), len(self.vocabulary) - 1)
        found[maybe] = np.where(self.vocabulary[at] == keys[maybe], at + 1, 0)
        return found

    def search(self, words: Words) -> pa.Array:
        """Per document, the longest verbatim matches: item, first word in the item and in the text, words."""
        empty = pa.array([[]] * words.n_docs, pa.list_(_MATCH))
        if not len(self.patterns) or not len(words):
            return empty
        # A match lies in a stretch of one document's words that all occur in items. The suffix
        # array takes the stretches that are long enough, each followed by 0.
        numbers = self.numbers(words.key)
        border = np.ones(len(numbers) + 1, bool)
        border[1:-1] = (words.doc[1:] != words.doc[:-1]) | (numbers[1:] == 0) | (numbers[:-1] == 0)
        begin = np.flatnonzero(border)
        length = np.diff(begin)
        begin, length = begin[:-1], length
        keep = (length >= self.shortest) & (numbers[begin] > 0)
        begin, length = begin[keep], length[keep]
        if not len(begin):
            return empty
        room = np.cumsum(length + 1) - length - 1
        inside = np.arange(int(length.sum()))
        stretch = np.repeat(np.arange(len(begin)), length)
        inside -= np.repeat(np.cumsum(length) - length, length)
        sequence = np.zeros(int(length.sum()) + len(begin), np.int64)
        origin = np.full(len(sequence), -1, np.int64)
        sequence[room[stretch] + inside] = numbers[begin[stretch] + inside]
        origin[room[stretch] + inside] = begin[stretch] + inside

        suffixes = SuffixArray(sequence, depth=self.window)
        after = self.patterns.copy()
        after[np.arange(len(after)), self.lengths - 1] += 1
        low, high = suffixes.lower_bounds(self.patterns), suffixes.lower_bounds(after)
        hits = np.flatnonzero(high > low)
        if not len(hits):
            return empty
        # One row for each place in the texts and each item suffix that begins with the same window.
        places = (high - low)[hits]
        holders = np.diff(self.holders)[hits]
        pairs = places * holders
        hit = np.repeat(np.arange(len(hits)), pairs)
        step = np.arange(int(pairs.sum())) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        word = origin[suffixes.order[low[hits][hit] + step // holders[hit]]]
        suffix = self.holders[hits][hit] + step % holders[hit]
        item, item_word, size = self.item[suffix], self.item_word[suffix], self.lengths[hits][hit]
        # Windows that go on one another in the item and in the text are one longer match.
        by = np.lexsort((word, word - item_word, item))
        item, item_word, word, size = item[by], item_word[by], word[by], size[by]
        new = np.ones(len(word), bool)
        new[1:] = (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1) | (item_word[1:] != item_word[:-1] + 1) | (words.doc[word[1:]] != words.doc[word[:-1]])
        head = np.flatnonzero(new)
        total = np.diff(np.append(head, len(word))) - 1 + size[head]
        item, item_word, word = item[head], item_word[head], word[head]
        doc = words.doc[word]
        by = np.lexsort((item_word, item, word))
        rows = pa.StructArray.from_arrays(
            [pa.array(self.ids[item[by]], pa.string()), *(pa.array(x[by].astype(np.int32)) for x in (item_word, word - words.first[doc], total))],
            fields=list(_MATCH),
        )
        ends = np.cumsum(np.bincount(doc, minlength=words.n_docs))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), rows)


def covered_words(matches: Column) -> Column:
    """Words inside at least one of the matches, which are in order of their first word."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))

    def add(state: Column, match: Column) -> Column:
        end = match["word"] + match["words"]
        fresh = F.greatest(end - F.greatest(match["word"], state["reach"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["reach"], end).alias("reach"))

    return F.aggregate(matches, start, add, lambda state: state["n"])


def match_items(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Every passage of `window` words or more that a document shares verbatim with an item.

    Words are runs of ASCII letters (case ignored), digits and characters beyond ASCII. An item of
    fewer words than `window` matches as a whole. The result has the columns `keep` of `docs` (all by
    default), `n_words`, `n_hit` (words inside any match) and `matches` (item, first word in the item,
    first word in the document, number of words). A null text has no words; an item without words
    matches nothing; an item without an id counts under the empty id. Equal rows stay separate rows,
    and a column of `docs` named like a new one gives way to it.

    Each task builds suffix arrays of its own documents and searches every item suffix in them, so
    documents are not shuffled. Items go to the tasks in blocks of about `block_bytes` of text; each
    further block is one more search over the same rows.
    """
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil(size / block_bytes) or 1
    found = docs
    keep = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in ("n_words", "n_hit", "matches")]
    carried = list(keep)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow()
        index = ItemSuffixes(rows["id"].to_pylist(), rows["text"].combine_chunks(), window)
        column = f"__matches_{block}"

        def annotate(texts: pa.Array, index: ItemSuffixes = index) -> list[pa.Array]:
            words = Words(texts, ALPHANUMERIC, lower=True)
            return [pa.array(words.counts.astype(np.int64)), index.search(words)]

        last = block == n_blocks - 1
        through = carried if last or text in carried else [*carried, text]
        found = map_texts(found, through, text, f"n_words long, {column} {_MATCHES}", annotate)
        carried.append(column)
    columns = [F.col(f"__matches_{b}") for b in range(n_blocks)]
    matches = columns[0] if n_blocks == 1 else F.array_sort(F.concat(*columns), lambda a, b: a["word"] - b["word"])
    return found.withColumn("matches", matches).drop(*(f"__matches_{b}" for b in range(n_blocks))).withColumn("n_hit", covered_words(F.col("matches")))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that share no passage with an item (see `match_items`), with their own columns."""
    return filter_texts(docs, text, lambda rows, column: match_items(rows, items, text=column, **options), "n_hit = 0")


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items those are."""
    docs, items = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return match_items(docs, items, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
    )
