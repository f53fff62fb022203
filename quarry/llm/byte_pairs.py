"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import suppress

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import map_texts

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Steps of one recursive query, and rows that it may hold. A recursive query keeps the rows of all its
#: steps, so words that aren't done by then go on in the next query.
LEG = 48
LEG_ROWS = 10_000_000
#: Bytes of new words that one query contracts, encoded words that a task remembers, and tokens
#: that one query decodes.
QUERY_BYTES = 600_000
MEMORY_WORDS = 250_000
DECODED_TOKENS = 500_000

# Every split of a piece in two other pieces is a merge, ranked by the piece's id.
_MERGES = """
select l.id::bigint * 4294967296 + r.id as pair, p.id as merged
from (select id, piece, unnest(range(1, length(piece))) as cut from pieces) p
join pieces l on l.piece = left(p.piece, p.cut)
join pieces r on r.piece = substr(p.piece, p.cut + 1)
"""

# Rows are the symbols of a word, each with the place and id of the one after it. A step finds each
# word's best pair: the least rank, then the leftmost place. The pair's right row takes the merged id,
# its left row goes, and the row before now leads to the right one. Words without a pair are done.
# A pair is compared as one number: 20 bits of rank, 32 of place, and 11 of how far its right row is,
# which is at most the length of a piece.
_CONTRACT = """
with recursive step(word, place, id, next_place, next_id, leg, done) as (
  select word, place, id, next_place, next_id, 0, false from symbols
  union all
  (with lowest as (
     select word, min((merged::bigint << 43) + (place::bigint << 11) + next_place - place) as p
     from step join merges on pair = id::bigint * 4294967296 + next_id
     where not done and leg < $leg group by word),
   best as (
     select word, struct_pack(rank := (p >> 43)::int, place := ((p >> 11) & 4294967295)::int, next_place := (((p >> 11) & 4294967295) + (p & 2047))::int) as b
     from lowest)
   select s.word, s.place,
     case when s.place = b.next_place then b.rank else s.id end,
     case when s.next_place = b.place then b.next_place else s.next_place end,
     case when s.next_place = b.place then b.rank else s.next_id end,
     leg + 1, b is null
   from step s left join best using (word)
   where not done and leg < $leg and (b is null or s.place <> b.place))
)
select word, place, id, next_place, next_id, done from step where done or leg = $leg order by word, place
"""

# The same for words that need many merges: a step merges all places of a word's least rank from the left;
# where they overlap, as in a run of one character, every other one. That equals merging the leftmost
# place again and again: in a trained vocabulary a merge only makes pairs of higher rank, as pieces grow
# from pieces learned earlier. For short words the query above is faster.
_CONTRACT_LONG = """
with recursive step(word, place, id, next_place, next_id, leg, done) as (
  select word, place, id, next_place, next_id, 0, false from symbols
  union all
  (with pairs as (
     select word, place, next_place, merged
     from step join merges on pair = id::bigint * 4294967296 + next_id where not done and leg < $leg),
   lowest as (select word, min(merged) as merged from pairs group by word),
   places as (
     select word, place, next_place, merged, row_number() over by_place as n,
       lag(next_place) over by_place is distinct from place as apart
     from pairs join lowest using (word, merged) window by_place as (partition by word order by place)),
   turns as (select *, n - max(case when apart then n end) over (partition by word order by place) as turn from places),
   best as (select word, place, next_place, merged from turns where turn % 2 = 0)
   select s.word, s.place, coalesce(here.merged, s.id), coalesce(after.next_place, s.next_place),
     coalesce(after.merged, s.next_id), leg + 1, lowest.merged is null
   from step s left join lowest on lowest.word = s.word
   left join best here on here.word = s.word and here.next_place = s.place
   left join best after on after.word = s.word and after.place = s.next_place
   anti join best gone on gone.word = s.word and gone.place = s.place
   where not done and leg < $leg)
)
select word, place, id, next_place, next_id, done from step where done or leg = $leg order by word, place
"""

# One sort serves all documents: the connection has a single thread, which adds up rows as they come.
_DECODE = """
select doc, string_agg(piece, '') as text
from (select doc, piece from symbols join pieces using (id) order by place) group by doc
"""


class BytePairs:
    """A vocabulary, and one in-process DuckDB connection per task that applies it."""

    def __init__(self, ranks: dict[bytes, int]):
        # Each byte becomes the character of the same number, so that pieces are text for SQL.
        self.pieces = pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [piece.decode("latin-1") for piece in ranks]})
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Whether a byte can follow another inside a piece. Where it can't, a word falls in two.
        self.adjacent = np.zeros((256, 256), bool)
        for piece in ranks:
            self.adjacent[list(piece[:-1]), list(piece[1:])] = True
        with duckdb.connect(config={"threads": 1}) as connection:
            connection.register("pieces", self.pieces)
            self.merges = connection.sql(_MERGES).to_arrow_table()
        self._connection, self._known, self._whole = None, {}, {}

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """From a rank file: lines of a Base64 piece and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_connection": None, "_known": {}, "_whole": {}}

    @property
    def connection(self) -> duckdb.DuckDBPyConnection:
        if self._connection is None:
            self._connection = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "preserve_insertion_order": False})
            for name in ("pieces", "merges"):
                self._connection.register("given", getattr(self, name))
                self._connection.execute(f"create table {name} as from given")
                self._connection.unregister("given")
            # Pieces that are whole characters need no query.
            for number, piece in zip(self.pieces["id"].to_pylist(), self.pieces["piece"].to_pylist(), strict=True):
                with suppress(UnicodeDecodeError):
                    self._whole[piece.encode("latin-1").decode()] = np.int32(number).tobytes()
            self._known = dict(self._whole)
        return self._connection

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers."""
        ends = np.cumsum([len(word) for word in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.single[data]
        last = np.append(~self.adjacent[data[:-1], data[1:]], True)
        last[ends - 1] = True
        # What lies between two such ends is contracted for itself.
        part = np.cumsum(last) - last
        place = np.arange(len(data), dtype=np.int32)
        rows = pa.table({"word": part.astype(np.int32), "place": place, "id": ids, "next_place": place + 1, "next_id": pa.array(np.append(ids[1:], 0).astype(np.int32), mask=last)})
        done = []
        while rows.num_rows:
            self.connection.register("symbols", rows)
            leg = min(LEG, max(LEG_ROWS // rows.num_rows, 1))
            rows = self.connection.sql(_CONTRACT_LONG if done else _CONTRACT, params={"leg": leg}).to_arrow_table()
            done.append(rows.filter(rows["done"]).select(["place", "id"]))
            rows = rows.filter(pc.invert(rows["done"]))
        found = pa.concat_tables(done)
        place, ids = found["place"].to_numpy(), found["id"].to_numpy()
        if len(done) > 1:
            by = np.argsort(place, kind="stable")
            place, ids = place[by], ids[by]
        # A token lies at the place of its last byte.
        cuts = np.searchsorted(place, ends) * 4
        flat = ids.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each whole text; null counts as empty."""
        pattern, _ = regex.compile(PATTERN), self.connection
        texts = [text or "" for text in texts.to_pylist()]
        # A single space always begins a new match, so a text can be cut there, and every distinct part
        # needs the pattern only once. Texts with wider gaps are matched as a whole.
        split = [[first, *[" " + part for part in rest]] for first, *rest in (text.split(" ") for text in texts)]
        wide = {part for part in set().union(*split) if part[-1:].isspace()}
        if wide:
            split = [parts if wide.isdisjoint(parts) else pattern.findall(text) for parts, text in zip(split, texts, strict=True)]
        self._learn(set().union(*split), pattern)
        joined = [b"".join(map(self._known.__getitem__, parts)) for parts in split]
        offsets = np.cumsum([0, *map(len, joined)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(joined), np.int32)))

    def _learn(self, parts: set[str], pattern: regex.Pattern) -> None:
        """Make sure that the ids of all these parts of texts are known."""
        if len(self._known) > MEMORY_WORDS:
            self._known = {part: ids for part, ids in self._known.items() if part in parts or part in self._whole}
        known = self._known
        unknown = parts.difference(known)
        matches = {part: [part] if part.isalpha() or part[:1] == " " and part[1:].isalpha() else pattern.findall(part) for part in unknown}
        new = list({match for found in matches.values() for match in found if match not in known})
        encoded = [match.encode() for match in new]
        begin = size = 0
        for end, word in enumerate(encoded, 1):
            size += len(word)
            if size >= QUERY_BYTES or end == len(new):
                known.update(zip(new[begin:end], self._contract(encoded[begin:end]), strict=True))
                begin, size = end, 0
        for part, found in matches.items():
            if part not in known:
                known[part] = b"".join([known[match] for match in found])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        flat = ids.flatten()
        rows = pa.table({"doc": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "place": np.arange(len(flat)), "id": flat})
        decoded: list[list[bytes]] = [[] for _ in range(len(ids))]
        for begin in range(0, len(flat), DECODED_TOKENS):
            self.connection.register("symbols", rows.slice(begin, DECODED_TOKENS))
            for doc, text in self.connection.execute(_DECODE).fetchall():
                decoded[doc].append(text.encode("latin-1"))
        return pa.array([b"".join(parts) for parts in decoded], pa.binary())


def encode(docs: DataFrame, vocabulary: BytePairs, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """`docs` with `ids`, the byte-level BPE tokens of each whole text, without special tokens.

    Every match of the split pattern is encoded for itself: a match that is a piece is one token, any
    other starts as bytes and is contracted pair by pair. Null and empty texts have no tokens. Keeps
    the columns `keep` (all by default); one named `ids` gives way. Rows stay where they are.
    """
    keep = docs.columns if keep is None else keep
    return map_texts(docs, keep, text, "ids array<int>", lambda texts: [vocabulary.encode(texts)])


def decode(rows: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """`rows` with `decoded`, the bytes that their `ids` stand for; null ids decode to no bytes."""
    columns = [c for c in rows.columns if c.lower() != "decoded"]
    own = rows.select(*(F.col(f"`{c}`") for c in columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = vocabulary.decode(batch.column(columns.index("ids")))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*columns, "decoded"])

    return own.mapInArrow(run, T.StructType([*own.schema, T.StructField("decoded", T.BinaryType())]))


def digests(docs: DataFrame, vocabulary: BytePairs, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep`, the number and digest of each text's tokens, and the digest of what they decode to.

    One pass encodes and decodes each text, so that only digests leave the tasks.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        listed = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
        hashed = [pa.array([hashlib.sha256(value.as_buffer() or b"").hexdigest() for value in values]) for values in (listed, vocabulary.decode(ids))]
        return [pc.list_value_length(ids).cast(pa.int64()), *hashed]

    return map_texts(docs, keep, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", run)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    vocabulary = BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, keep=["doc_id"])
