"""Removal of long passages that an earlier document has too, by compacted paths of a de Bruijn graph.

The edges of the graph are all runs of `width` words; a text is a walk over them. Nearly all edges lie on
stretches where every text that comes in goes on alike, and such a stretch needs a single look-up:

1. Each edge has an anchor, the run of fewer words in it that has the lowest key. Neighbouring edges mostly
   share theirs, and equal edges have equal anchors wherever they stand. The edges in a row with one anchor
   form a path, the only rows that are shuffled: about one for every 16 words.
2. Paths whose anchor stands in one document only are dropped. Of the others, equal ones are joined into one,
   with the smallest id that has it. All later documents lose the whole path.
3. Where texts part, one anchor has several paths, which may still have edges in common. There, the edges of
   each path's first document are looked up one by one.

The coordinates of what was found lead back to the texts, which are cut last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import NOT_SPACE, Words, mix, quoted, slices, written

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + right)


def _run_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """A key for every `width` words in a row, joined from keys of shorter runs that may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = _joined(keys[:-step], keys[step:])
        span += step
    return keys


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the first lowest among every `width` keys in a row."""
    at, span = np.arange(len(keys)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(keys[right] < keys[left], right, left)
        span += step
    return at


def _edges(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all edges that lie inside one text, and the keys of all runs of `width` words."""
    runs = _run_keys(words.key, width)
    return np.flatnonzero(words.doc[: len(runs)] == words.doc[width - 1 :]), runs


def _paths(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Text, first word in it, number of edges, anchor's key and own key of every path."""
    shorter = max(1, 2 * width // 5)
    begin, runs = _edges(words, width)
    anchors = _run_keys(words.key, shorter)
    at = _lowest(anchors, width - shorter + 1)[begin]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    size = last - first + 1
    # A path is no longer than two edges laid end to end, so its first and last edge hold all of its words.
    key = _joined(_joined(runs[begin[first]], runs[begin[last]]), size.astype(np.uint64))
    doc = words.doc[begin[first]]
    return doc, begin[first] - words.first[doc], size, anchors[at[first]], key


def _map(rows: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], dict[str, np.ndarray]]) -> DataFrame:
    """New rows from slices of rows with a `text`; `doc` gives the row that a new one takes `id` and `version` from."""
    names = T.StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            made = convert(piece)
            doc = pa.array(made.pop("doc"))
            columns = [piece[c].take(doc) for c in names[:2]] + [pa.array(made[c]) for c in names[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Spans (`id`, `version`, `start`, `size` in words) that a row with a smaller id has too; they may overlap.

    `texts` has `id` (long), `version` (long, tells rows with one id apart) and `text`.
    """

    def find_paths(piece: pa.RecordBatch) -> dict[str, np.ndarray]:
        doc, start, size, anchor, key = _paths(Words(piece["text"], NOT_SPACE, lower=False), width)
        return {"doc": doc, "start": start.astype(np.int32), "edges": size.astype(np.int32), "anchor": anchor.view(np.int64), "path": key.view(np.int64)}

    paths = written(_map(texts, "id long, version long, start int, edges int, anchor long, path long", find_paths), "paths")
    # What is grouped is written before it is joined: only then can Spark split an anchor with very many rows.
    spread = written(paths.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor"), "repeated-anchors")
    shared = written(paths.join(spread, "anchor"), "shared-paths")
    owners = written(shared.groupBy("anchor", "path").agg(F.min("id").alias("owner")), "path-owners")
    forks = written(owners.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "forks")
    owned = shared.join(owners, ["anchor", "path"])
    whole = owned.where("id > owner").select("id", "version", "start", (F.col("edges") + width - 1).alias("size"))

    def find_edges(piece: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = Words(piece["text"], NOT_SPACE, lower=False)
        _, runs = _edges(words, width)
        places = piece["places"]
        doc = np.repeat(np.arange(len(places)), np.diff(places.offsets))
        start, edges, anchor = (places.flatten().field(c).to_numpy() for c in ("start", "edges", "anchor"))
        step = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
        doc, start, anchor = (np.repeat(x, edges) for x in (doc, start, anchor))
        start = start + step
        return {"doc": doc, "start": start.astype(np.int32), "anchor": anchor, "edge": runs[words.first[doc] + start].view(np.int64)}

    parting = owned.where("id = owner").join(forks, "anchor")
    places = parting.groupBy("id", "version").agg(F.collect_list(F.struct("start", "edges", "anchor")).alias("places"))
    edges = _map(texts.join(places, ["id", "version"]), "id long, version long, start int, anchor long, edge long", find_edges)
    edges = written(edges, "parting-edges")
    first = edges.groupBy("anchor", "edge").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    first = written(first.drop("last"), "repeated-edges")
    single = edges.join(first, ["anchor", "edge"]).where("id > owner").select("id", "version", "start", F.lit(width).alias("size"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None, width: int = 50) -> DataFrame:
    """Cut every passage of `width` or more words that a document with a smaller id has too.

    Words end at ASCII white space and must be equal in every byte. A passage counts if it is anywhere in the other
    text, whether or not it is cut there. Added to the columns `keep` (all by default): `n_words`, `n_removed` and
    `kept_text`, the other words joined by single spaces.

    Null and empty texts have no words, and texts of fewer than `width` words keep all. Rows with the same id
    take nothing from each other. Ids are whole numbers; a null id counts as the largest. Own columns with the
    names of new ones give way.
    """
    new = ["n_words", "n_removed", "kept_text"]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    own = [f"own_{i}" for i in range(len(keep))]
    number = F.coalesce(F.col(quoted(id)).cast("long"), F.lit((1 << 63) - 1))
    words = F.col(quoted(text)).cast("string")
    rows = docs.select(number.alias("id"), F.xxhash64(words).alias("version"), words.alias("text"), *(F.col(quoted(c)).alias(name) for name, c in zip(own, keep)))
    spans = repeated_spans(rows.select("id", "version", "text"), width)
    spans = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            sizes, removed, texts = [], [], []
            for value, found in zip(piece["text"], piece["spans"]):
                words = (value.as_py() or "").encode().split()
                stays = np.ones(len(words), bool)
                if found.is_valid:
                    start, size = (found.values.field(c).to_numpy() for c in ("start", "size"))
                    change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + size, minlength=len(words) + 1)
                    stays = np.cumsum(change)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                sizes.append(len(stays))
                removed.append(len(stays) - len(words))
                texts.append(b" ".join(words).decode())
            made = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([piece[c] for c in own] + made, names=[*own, *new])

    schema = T.StructType([rows.schema[c] for c in own] + T.StructType.fromDDL("n_words long, n_removed long, kept_text string").fields)
    result = rows.join(spans, ["id", "version"], "left").select(*own, "text", "spans").mapInArrow(cut, schema)
    return result.select(*(F.col(name).alias(c) for name, c in zip(own, keep)), *new)


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has: counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{table_dir}/documents.parquet"), keep=["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
