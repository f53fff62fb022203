"""Text columns as flat NumPy arrays of words, and the Spark step that maps texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_folder

#: Text handled at once; arrays take about 30 times as many bytes, so a task's memory is bounded by
#: this or by its longest single text.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n positions."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + (64 << 10))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps, out=steps))
        _powers = (tables[0], tables[1])
    return _powers


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result; one-to-one."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class Words:
    """The words of a slice of texts in order: `doc` (row), `start` and `end` (bytes) and `key`.

    Keys are 64-bit hashes of the words' bytes, equal for equal words in every task. Null texts have
    no words. Words never reach over the end of a text.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray, lower: bool):
        texts = texts.cast(pa.string()).fill_null("")
        _, offsets, data = texts.buffers()
        self.n_docs = len(texts)
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets.astype(np.int64) - int(offsets[0])
        if lower:
            self.data = _LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = is_word[self.data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.doc = np.searchsorted(self.offsets, self.start, side="right") - 1

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def _sums(self) -> np.ndarray:
        power, _ = _power_tables(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], out=sums[1:])
        return sums

    def span_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between given positions."""
        _, inverse = _power_tables(len(self.data))
        return mix((self._sums[end] - self._sums[start]) * inverse[np.minimum(start, max(len(self.data) - 1, 0))])

    @cached_property
    def key(self) -> np.ndarray:
        return self.span_keys(self.start, self.end)

    @cached_property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.bincount(self.doc, minlength=self.n_docs)

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def per_document(documents: np.ndarray, weights: np.ndarray | None, n_docs: int) -> np.ndarray:
    """Sums of whole-number weights (or counts) by document."""
    return np.bincount(documents, weights, minlength=n_docs).astype(np.int64)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take at most `limit` bytes, or are a single text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = int(sizes[begin - 1]) if begin else 0
            end = max(int(np.searchsorted(sizes, before + limit, side="right")), begin + 1)
            yield batch.slice(begin, end - begin)
            begin = end


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_texts(docs: DataFrame, keep: list[str], text: str, added: str, annotate: Callable[[pa.Array], list[pa.Array]], limit: int = SLICE_BYTES) -> DataFrame:
    """The kept columns and new ones that `annotate` makes from each slice of texts.

    No rows move between tasks. A kept column that has the name of a new one gives way to it.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    keep = [c for c in keep if c.lower() not in taken]
    read = docs.select(*(F.col(quoted(c)) for c in dict.fromkeys([*keep, text])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text, limit):
            columns = [piece.column(piece.schema.get_field_index(c)) for c in keep]
            columns += annotate(piece.column(piece.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *new.names])

    return read.mapInArrow(run, T.StructType([read.schema[c] for c in keep] + new.fields))


def filter_texts(docs: DataFrame, text: str, judge: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The rows for which `condition` holds on the columns that `judge` adds; all of their own columns stay.

    Own columns have other names while they are judged, so that none can clash with an added one.
    """
    names = {c: f"__own_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.withColumnsRenamed(names), names[text]).where(condition)
    return judged.select(*(F.col(new).alias(c) for c, new in names.items()))


def sized(rows: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """A narrow table for the small side of a join: sent to every task if it has at most `limit` rows."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared checkpoint folder: later steps never redo this one."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
