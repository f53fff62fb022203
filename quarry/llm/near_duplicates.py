"""Near-duplicate documents: MinHash signatures in an inverted index, links confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.words import NOT_SPACE, Words, map_texts, mix, quoted, sized, slices, written

SHINGLE = 5
#: Coordinates of a signature. Sets of similarity 0.75 agree in 48 on average and in fewer than
#: MATCHES with a probability of about 3 in 100,000.
COORDINATES = 64
MATCHES = 34
#: Coordinates are posted two by two. Sets that agree in MATCHES coordinates agree in at least this many twos,
TWOS = MATCHES - COORDINATES // 2
#: and so in at least one of the first PREFIX.
PREFIX = COORDINATES // 2 - TWOS + 1
#: A document this close (in differing coordinates) to a list's head is compared with no later one.
COVER = 8
#: Longest part of a posting list, and most documents of a block whose sets meet in one task.
PART = 4096
BLOCK = 1024

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order of the text: (text number, 64-bit key)."""
    words = Words(texts, NOT_SPACE, lower=True)
    last = words.first[words.doc + 1]
    place = np.arange(len(words))
    begin = place[(place + SHINGLE <= last) | ((place == words.first[words.doc]) & (last - place < SHINGLE))]
    keys = np.zeros(len(begin), np.uint64)
    padded = np.append(words.key, np.zeros(SHINGLE, np.uint64))
    for step in range(SHINGLE):
        keys += np.where(begin + step < last[begin], padded[begin + step] * _PLACES[step], np.uint64(0))
    keys, docs = mix(keys), words.doc[begin]
    by = np.lexsort((keys, docs))
    keys, docs = keys[by], docs[by]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], keys[new]


def _sketch(texts: pa.Array) -> list[pa.Array]:
    """Per text: size of its shingle set, a key of the whole set, posting keys, and one byte per coordinate."""
    docs, keys = shingles(texts)
    sizes = np.bincount(docs, minlength=len(texts))
    full = np.flatnonzero(sizes)
    least = np.zeros((len(texts), COORDINATES), np.uint64)
    whole = np.zeros(len(texts), np.uint64)
    if len(full):
        begin = (np.cumsum(sizes) - sizes)[full]
        whole[full] = np.add.reduceat(mix(keys), begin)
        for c in range(COORDINATES):
            least[full, c] = np.minimum.reduceat((keys * _FACTORS[c]) >> np.uint64(16), begin)
    twos = COORDINATES // 2
    posted = mix(mix(least[:, ::2] + (np.arange(twos, dtype=np.uint64) << np.uint64(48))) + least[:, 1::2])
    bytes_ = (mix(least) & np.uint64(255)).astype(np.uint8)
    offsets = np.arange(len(texts) + 1, dtype=np.int32)
    return [
        pa.array(sizes.astype(np.int64)), pa.array(whole.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(offsets * twos), pa.array(posted.ravel().view(np.int64))),
        pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets * COORDINATES), pa.py_buffer(np.ascontiguousarray(bytes_))]),
    ]


class Forest:
    """Union of numbered things; `root` of each is the least of its group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with equal `key` of a sorted partition, many runs at once, none cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        change = np.flatnonzero(keys != keys[-1])
        old = held[-1].column(batch.schema.get_field_index(key))[-1].as_py() if held else keys[-1]
        cut = int(change[-1]) + 1 if len(change) else 0
        if cut or old != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _link_lists(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connect the documents of each posting list that differ in at most `radius` coordinates.

    The result are links `u`, `v`, fewer than the list has documents, and with `v` null the heads of lists that were split in parts. By the
    triangle inequality, a document covered by a head needs no comparison of its own if all that
    are within `radius` + COVER of the head are linked with the head.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "part"):
            part = table["part"].to_numpy()
            ids, keys, split = table["id"].to_numpy(), table["key"].to_numpy(), table["split"].to_numpy()
            signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            border = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(np.append(border, len(part)))
            u, v, heads = [], [], []
            # Pairs are the usual case: all of them are compared at once.
            two = border[(sizes == 2) & ~split[border]]
            close = two[(signs[two] != signs[two + 1]).sum(axis=1) <= radius]
            u.append(ids[close])
            v.append(ids[close + 1])
            for begin, size in zip(border, sizes, strict=True):
                if size == 2 and not split[begin] or size == 1 and not split[begin]:
                    continue
                own, leaders = signs[begin : begin + size], np.empty((size, COORDINATES), np.uint8)
                lead, tree = np.empty(size, np.int64), np.empty(size, np.int64)
                n = 0
                for row in range(size):
                    apart = (leaders[:n] != own[row]).sum(axis=1)
                    near = np.flatnonzero(apart <= radius + COVER)
                    # One link to each group of heads that are linked already, and they are one group.
                    trees, which = np.unique(tree[near], return_index=True)
                    u.append(np.full(len(trees), ids[begin + row]))
                    v.append(ids[begin + lead[near[which]]])
                    if len(trees) > 1:
                        tree[:n][np.isin(tree[:n], trees)] = trees[0]
                    if not len(near) or apart.min() > COVER:
                        leaders[n], lead[n], tree[n] = own[row], row, trees[0] if len(trees) else row
                        n += 1
                if split[begin]:
                    heads.append(begin + lead[:n])
            head = np.concatenate([np.zeros(0, np.int64), *heads])
            left, right = np.concatenate([*u, ids[head]]), np.concatenate([*v, ids[head]])
            is_head = np.arange(len(left)) >= len(left) - len(head)
            signature = [None] * (len(left) - len(head)) + [signs[i].tobytes() for i in head]
            key = np.where(is_head, np.concatenate([np.zeros(len(left) - len(head), np.int64), keys[head]]), 0)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right, mask=is_head), pa.array(key), pa.array(signature, pa.binary())], names=["u", "v", "key", "signature"])

    return run


def _candidates(sets: DataFrame) -> DataFrame:
    """Links that connect every two sets whose signatures agree in MATCHES coordinates."""

    def lists_of(posted: DataFrame) -> DataFrame:
        return posted.join(posted.groupBy("key").agg(F.count("id").alias("n")).where("n > 1"), "key")

    posted = written(lists_of(sets.select("id", F.explode(F.slice("postings", 1, PREFIX)).alias("key"))), "postings")
    # A long list may only share a common phrase. Sets that are close agree in another two as well, so it is posted by both.
    both = posted.where(F.col("n") > PART).join(sets.select("id", "postings"), "id")
    both = both.select("id", "key", F.explode("postings").alias("other")).where("key <> other")
    posted = posted.where(F.col("n") <= PART).unionByName(lists_of(both.select("id", F.xxhash64("key", "other").alias("key"))))
    # What is long even then is dealt out in parts; the heads of its parts meet again.
    lists = posted.join(sets.select("id", "signature"), "id").withColumn("split", F.col("n") > PART)
    part = F.when(F.col("split"), F.xxhash64("key", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PART)))).otherwise(F.col("key"))
    schema = "u long, v long, key long, signature binary"

    def linked(rows: DataFrame, radius: int) -> DataFrame:
        columns = rows.select("part", "key", "id", "signature", "split")
        return columns.repartition("part").sortWithinPartitions("part", "id").mapInArrow(_link_lists(radius), schema)

    apart = COORDINATES - MATCHES
    first = written(linked(lists.withColumn("part", part), apart), "list-links")
    heads = first.where("v is null").select("key", F.col("u").alias("id"), "signature", F.col("key").alias("part"), F.lit(False).alias("split"))
    again = linked(heads, apart + 2 * COVER)
    return first.where("v is not null").select("u", "v").union(again.select("u", "v"))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each block, a spanning forest of the links with 100 * intersection >= 75 * union."""
    for table in groups(batches, "block"):
        block = table["block"].to_numpy()
        border = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        u, v = [], []
        for begin, end in zip(border[:-1], border[1:], strict=True):
            ids = table["id"][begin:end].to_numpy()
            docs, keys = _block_shingles(table["text"][begin:end])
            sizes = np.bincount(docs, minlength=len(ids))
            _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
            column = np.cumsum(count > 1) - 1
            common = count[which] > 1
            width = int(column[-1]) // 64 + 1 if len(column) else 1
            bits = np.zeros((len(ids), width * 64), np.uint8)
            bits[docs[common], column[which[common]]] = 1
            bits = np.packbits(bits, axis=1).view(np.uint64)
            forest = Forest(len(ids))
            for row in range(len(ids) - 1):
                both = np.bitwise_count(bits[row + 1 :] & bits[row]).sum(axis=1, dtype=np.int64)
                for other in np.flatnonzero(100 * both >= 75 * (sizes[row] + sizes[row + 1 :] - both)) + row + 1:
                    if forest.root(row) != forest.root(int(other)):
                        forest.join(row, int(other))
                        u.append(ids[row])
                        v.append(ids[other])
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])


def _block_shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """`shingles` of many texts, a slice at a time."""
    docs, keys, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for piece in slices(pa.table({"text": texts}).to_batches(), "text"):
        doc, key = shingles(piece.column(0))
        docs.append(doc + before)
        keys.append(key)
        before += piece.num_rows
    return np.concatenate(docs), np.concatenate(keys)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_shingles` and `component_id`.

    Texts are sets of five-word shingles (ASCII case ignored; a shorter text is one shingle). Two
    documents are linked if their sets have a Jaccard similarity of 0.75 or more; the component id is
    the least id that links reach. Null, empty and blank texts have no shingles and no links. Rows
    without an id keep a null component and are linked with nothing. Rows that repeat an id are one
    document. Other columns are not read.

    Equal sets are one from the start. Signatures only find which sets may be linked: all that may
    be are brought together in blocks of bounded size, compared in full there, and leave the links
    that connect them, never all pairs.
    """
    own = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).alias("text"))
    sketches = written(map_texts(own, ["id"], "text", "n_shingles long, whole long, postings array<long>, signature binary", _sketch), "sketches")
    known = sketches.where("n_shingles > 0 and id is not null")
    # One document stands for all with the same set.
    classes = written(known.groupBy("whole", "n_shingles").agg(F.min(F.struct("id", "postings", "signature")).alias("s")).select("whole", "n_shingles", "s.*"), "sets")
    clusters = written(connected(_candidates(classes)), "clusters")
    members = clusters.union(clusters.select("root", "root").distinct())
    sizes = members.groupBy("root").agg(F.count("node").alias("size"))
    members = written(members.join(sizes, "root"), "cluster-members")

    parts = F.ceil(F.col("size") / BLOCK)
    part = F.pmod(F.xxhash64("id"), parts)
    texts = own.join(sized(members.withColumnRenamed("node", "id")), "id").dropDuplicates(["id"])
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.xxhash64("root", F.least(part, other), F.greatest(part, other)))
    blocks = texts.select("id", "text", F.explode(pairs).alias("block")).repartition("block").sortWithinPartitions("block", "id")
    links = connected(blocks.mapInArrow(_confirm, "u long, v long"))

    roots = classes.select("whole", "n_shingles", "id").join(links, F.col("id") == F.col("node"), "left")
    roots = roots.select("whole", "n_shingles", F.coalesce("root", "id").alias("component_id"))
    found = sketches.select("id", "n_shingles", "whole").join(roots, ["whole", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, the one with the least id, with its own columns.

    Rows that repeat an id are reduced to one; rows without an id all stay.
    """
    found = written(near_duplicates(docs, doc_id, text).select(F.col("doc_id").alias("__id"), "component_id"), "components")
    extra = written(found.groupBy("__id").agg(F.min("component_id").alias("c"), F.count("component_id").alias("n")).where("__id <> c or n > 1"), "extra-documents")
    twice = extra.where("__id = c").select("__id")
    own = F.col(quoted(doc_id)).cast("long")
    once = docs.join(sized(extra.select("__id")), own == F.col("__id"), "left_anti")
    repeated = docs.join(sized(twice), own == F.col("__id"), "left_semi").dropDuplicates([doc_id])
    return once.union(repeated)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
