"""Scores of a backoff n-gram model, walked as an automaton over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import NOT_SPACE, Words, mix, quoted, slices, written

#: Key of the token that ends every text.
END = np.uint64(1)
#: Added to each token's count, unseen tokens included.
SMOOTHING = 0.1
#: Pairs and triples of words are learned if they occur so often, whatever the size of the input.
LEAST = 2
#: Occurrences added to each context, for words that were never seen after it.
UNSEEN = 1.0
#: Bytes of text whose n-grams are looked up together. Each distinct one moves once for each slice.
SLICE_BYTES = 8 << 20
#: N-grams of one length that one task adds up, about.
PART_GRAMS = 1_000_000
#: Keys of pairs and triples are as short as keeps the chance that one is taken for another at 1 in 2 ** CERTAIN_BITS,
#: whatever the size of the input. Keys of words have all 64 bits.
CERTAIN_BITS = 20
#: A text is walked in stretches of so many tokens, many at a time.
STRETCH = 256


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed after their first bytes, second bytes and so on are put together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class Grams:
    """The distinct words, pairs or triples of a slice, ordered by key.

    `at` has the first token of every occurrence, `own` its n-gram, and `first` one occurrence of each.
    """

    def __init__(self, keys: np.ndarray, at: np.ndarray):
        self.at = at
        order = np.argsort(keys[at])
        ordered = keys[at[order]]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(at)]
        self.keys, self.first = ordered[new], at[order[new]]
        self.own = np.empty(len(at), np.int64)
        self.own[order] = np.cumsum(new) - 1


def _grams(words: np.ndarray, docs: np.ndarray, spare: int) -> Iterator[Grams]:
    """Words, pairs and triples of tokens; none reaches over the end of a text. Keys of the longer ones lack `spare` bits."""
    keys = words
    for length in (1, 2, 3):
        if length > 1:
            keys = mix(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:])
        yield Grams(keys >> np.uint64(spare if length > 1 else 0), np.flatnonzero(docs[length - 1 :] == docs[: len(keys)]))


class Slice:
    """The tokens of some texts: `words` (their keys), `tokens` (numbers of words), `docs` (numbers of texts)
    and `learned` (whether they are for training)."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        row = rows.select(["slice", "learned", "sizes", "words", "tokens"]).to_pylist()[0]
        self.number = row["slice"]
        self.words, self.tokens = _unpacked(row["words"]), _unpacked(row["tokens"]).astype(np.int64)
        self.sizes = np.array(row["sizes"], np.int64)
        self.docs = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.learned = np.array(row["learned"], bool)[self.docs]

    def grams(self, spare: int) -> Iterator[Grams]:
        return _grams(self.words[self.tokens], self.docs, spare)


def _pack_slices(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each slice of texts, with the kept columns of its documents and its tokens as numbers."""
    kept = T.StructType([rows.schema[c] for c in keep])
    flags = T.ArrayType(T.BooleanType())
    schema = T.StructType().add("slice", "long").add("own", T.ArrayType(kept)).add("learned", flags).add("scored", flags)
    schema = schema.add("sizes", T.ArrayType(T.IntegerType())).add("words", "binary").add("tokens", "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng()
        for piece in slices(batches, "__text", SLICE_BYTES):
            sizes, keys = [], []
            for part in slices([piece], "__text"):
                words = Words(part["__text"], NOT_SPACE, lower=True)
                sizes.append(words.counts + 1)
                keys.append(np.insert(words.key, words.first[1:], END))
            distinct, tokens, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            often = np.argsort(-counts)  # small numbers for frequent words pack well
            number = np.empty(len(often), np.int64)
            number[often] = np.arange(len(often))
            own = pa.StructArray.from_arrays([piece[c] for c in keep], names=keep)
            lists = [own, piece["__learned"], piece["__scored"], pa.array(np.concatenate(sizes).astype(np.int32))]
            columns = [pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), values) for values in lists]
            packed = [pa.array([_packed(x)], pa.binary()) for x in (distinct[often], number[tokens])]
            yield pa.RecordBatch.from_arrays([pa.array([random.integers(1 << 62)]), *columns, *packed], names=schema.names)

    return rows.mapInArrow(pack, schema)


#: Counts that slices give for ranges of n-grams. Lengths -1 and -2 are for what follows one word or two.
_COUNTS = "slice long, length int, part int, steps binary, counts binary"


def _ranges(number: int, length: int, keys: np.ndarray, counts: np.ndarray, parts: int, spare: int) -> Iterator[dict]:
    """Rows of `_COUNTS`: ordered keys of one slice and their counts, in up to `parts` ranges of keys."""
    spare = 0 if abs(length) == 1 else spare
    part = ((keys >> np.uint64(32 - spare)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(part))[: len(starts)], strict=True):
        steps = np.diff(keys[a:b], prepend=np.uint64(0))
        yield {"slice": number, "length": length, "part": int(part[a]), "steps": _packed(steps), "counts": _packed(counts[a:b])}


def _rows(found: list[dict]) -> pa.Table:
    types = {"slice": pa.int64(), "length": pa.int32(), "part": pa.int32(), "steps": pa.binary(), "counts": pa.binary()}
    return pa.Table.from_pylist(found, pa.schema(types))


def _slice_counts(packed: DataFrame, parts: int, spare: int) -> DataFrame:
    """How often each n-gram of a slice occurs in the slice's training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                piece, found = Slice(batch.slice(number, 1)), []
                for length, grams in enumerate(piece.grams(spare), 1):
                    counts = np.bincount(grams.own, piece.learned[grams.at], minlength=len(grams.keys))
                    found += _ranges(piece.number, length, grams.keys, counts, parts, spare)
                yield from _rows(found).to_batches()

    return packed.mapInArrow(count, _COUNTS)


def _slice_rest(packed: DataFrame, counts: DataFrame, parts: int, spare: int) -> DataFrame:
    """How often each context of a slice is followed by something too rare to be learned.

    An n-gram below LEAST is left to the shorter context. Contexts that are as rare themselves need no entry.
    """

    def rest(texts: pa.Table, answers: pa.Table) -> pa.Table:
        piece, found = Slice(texts), []
        shorter, counted = None, _by_length(answers)
        for length, grams in enumerate(piece.grams(spare), 1):
            if shorter is not None:
                context = np.zeros(len(piece.tokens), np.int64)
                context[shorter.at] = shorter.own
                rare = grams.at[(counted[length][grams.own] < LEAST) & piece.learned[grams.at]]
                left = np.bincount(context[rare], minlength=len(shorter.keys))
                often = counted[length - 1] >= LEAST
                found += _ranges(piece.number, 1 - length, shorter.keys[often], left[often], parts, spare)
            shorter = grams
        return _rows(found)

    return packed.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(rest, _COUNTS)


def _by_length(answers: pa.Table) -> dict[int, np.ndarray]:
    """The counts that a slice got for its n-grams, for each length, in the order of their keys."""
    ordered = answers.select(["length", "part", "counts"]).sort_by([("length", "ascending"), ("part", "ascending")]).to_pylist()
    found = {length: [np.zeros(0, np.uint64)] for length in (-2, -1, 1, 2, 3)}
    for row in ordered:
        found[row["length"]].append(_unpacked(row["counts"]))
    return {length: np.concatenate(parts).astype(np.int64) for length, parts in found.items()}


def _add_up(table: pa.Table) -> pa.Table:
    """For each slice the counts that its n-grams have in all slices, in the same order.

    The first row also has the number of different n-grams that were seen, and of their occurrences.
    """
    keys = [np.cumsum(_unpacked(steps), dtype=np.uint64) for steps in table["steps"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()])
    total = np.bincount(own, counts, minlength=len(distinct))
    rest = np.zeros(table.num_rows - 1, np.int64)
    return pa.table({
        "slice": table["slice"], "length": table["length"], "part": table["part"],
        "counts": pa.array([_packed(c) for c in np.split(total[own], ends[:-1])], pa.binary()),
        "seen": np.append(np.count_nonzero(total), rest), "occurrences": np.append(int(total.sum()), rest),
    })


class Automaton:
    """The part of the model that a slice of texts can reach.

    States are the contexts that were seen in training: none (0), one word, or two. An arc reads a word
    and leads to the longest context that ends with it. Where a state has no arc for a word, its failure
    arc leads to the context without its first word, at a cost. The first state reads every word.
    """

    def __init__(self, piece: Slice, counts: dict[int, np.ndarray], total: float, spare: int):
        words, pairs, triples = piece.grams(spare)
        n1, n2, n3 = (counts[length] for length in (1, 2, 3))
        # What each context leaves to the shorter one: all, if it is rare itself.
        left1, left2 = n1 + UNSEEN, n2 + UNSEEN
        left1[n1 >= LEAST], left2[n2 >= LEAST] = counts[-1] + UNSEEN, counts[-2] + UNSEEN
        share1, share2 = left1 / (n1 + UNSEEN), left2 / (n2 + UNSEEN)
        tokens = self.tokens = words.own  # words are numbered by key from here on
        n_words, n_pairs = len(words.keys), len(pairs.keys)
        self.known = n1 > 0
        chance = (n1 + SMOOTHING) / total
        self.single = np.log10(chance)
        self.n_words = n_words
        # Word w is state w + 1, and pair p is state p + 1 + n_words.
        before, after = tokens[pairs.first], tokens[pairs.first + 1]
        chance = np.where(n2 >= LEAST, n2, 0) / (n1[before] + UNSEEN) + share1[before] * chance[after]
        pair_at = np.zeros(len(tokens), np.int64)
        pair_at[pairs.at] = pairs.own
        left, right = pair_at[triples.first], pair_at[triples.first + 1]
        longest = n3 / (n2[left] + UNSEEN) + share2[left] * chance[right]
        arcs = np.concatenate([(before + 1) * n_words + after, (left + 1 + n_words) * n_words + tokens[triples.first + 2]])
        leads = np.concatenate([np.arange(n_pairs), right]) + 1 + n_words
        gains = np.log10(np.concatenate([chance, longest]))
        seen = np.flatnonzero(np.concatenate([n2, n3]) >= LEAST)
        seen = seen[np.argsort(arcs[seen])]
        self.arcs, self.leads, self.gains = np.append(arcs[seen], np.iinfo(np.int64).max), leads[seen], gains[seen]
        self.failure = np.concatenate([np.zeros(n_words + 1, np.int64), after + 1])
        self.cost = np.log10(np.concatenate([[1], share1, share2]))

    def read(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the log-probabilities of reading one word in each state."""
        states, gains = states.copy(), np.zeros(len(states))
        waiting = np.arange(len(states))
        while len(waiting):
            first = states[waiting] == 0
            done, waiting = waiting[first], waiting[~first]
            gains[done] += self.single[words[done]]
            states[done] = np.where(self.known[words[done]], words[done] + 1, 0)
            wanted = states[waiting] * self.n_words + words[waiting]
            arc = np.searchsorted(self.arcs, wanted)
            found = self.arcs[arc] == wanted
            done, arc, waiting = waiting[found], arc[found], waiting[~found]
            gains[done] += self.gains[arc]
            states[done] = self.leads[arc]
            gains[waiting] += self.cost[states[waiting]]
            states[waiting] = self.failure[states[waiting]]
        return states, gains

    def walk(self, sizes: np.ndarray) -> np.ndarray:
        """The log-probability of each text, read from left to right.

        All stretches of STRETCH tokens advance together. A state depends on the last two words alone, so a
        stretch that isn't a text's first reads the two words before it to get into its state.
        """
        stretches = -(-sizes // STRETCH)
        doc = np.repeat(np.arange(len(sizes)), stretches)
        inside = (np.arange(len(doc)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
        begin = (np.cumsum(sizes) - sizes)[doc] + inside
        end = begin + np.minimum(sizes[doc] - inside, STRETCH)
        states, scores = np.zeros(len(doc), np.int64), np.zeros(len(doc))
        for step in range(-2, STRETCH):
            active = np.flatnonzero((begin + step < end) & (inside + step >= 0))
            states[active], gains = self.read(states[active], self.tokens[begin[active] + step])
            if step >= 0:
                scores[active] += gains
        return np.bincount(doc, scores, minlength=len(sizes))


def _score(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Scores of the rows marked `__scored`, by a model of those marked `__learned`; both have `__text`."""
    packed = written(_pack_slices(rows, keep), "token-slices")
    tokens = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, n: s + n))).first()[0] or 0
    parts = -(-tokens // PART_GRAMS) or 1
    spare = min(max(64 - CERTAIN_BITS - int(tokens).bit_length(), 0), 32)
    answer = "slice long, length int, part int, counts binary, seen long, occurrences long"
    counts = written(_slice_counts(packed, parts, spare).groupBy("length", "part").applyInArrow(_add_up, answer), "ngram-counts")
    rest = _slice_rest(packed, counts, parts, spare).groupBy("length", "part").applyInArrow(_add_up, answer)
    distinct, size = counts.where("length = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("seen", "occurrences"))).first()
    total = size + SMOOTHING * (distinct + 1)

    schema = T.StructType([rows.schema[c] for c in keep])
    for column in ("n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double"):
        schema = schema.add(*column.split())

    def walk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        piece, scored = Slice(texts), texts["scored"].combine_chunks().flatten()
        n = len(piece.sizes)
        known, base, score = np.zeros(n), np.zeros(n), np.zeros(n)
        if scored.true_count:
            model = Automaton(piece, _by_length(answers), total, spare)
            known, base = (np.bincount(piece.docs, x[model.tokens], minlength=n) for x in (model.known, model.single))
            score = model.walk(piece.sizes)
        own = texts["own"].combine_chunks().flatten().flatten()
        added = [pa.array(x) for x in (piece.sizes, known.astype(np.int64), np.full(n, size), base, score)]
        return pa.table([*own, *added], names=schema.names).filter(scored)

    answers = counts.union(rest).select("slice", "length", "part", "counts").groupBy("slice")
    return packed.groupBy("slice").cogroup(answers).applyInArrow(walk, schema)


def _marked(docs: DataFrame, keep: list[str], text: str, learned: Column, scored: Column) -> DataFrame:
    return docs.select(*(F.col(quoted(c)) for c in keep), F.col(quoted(text)).alias("__text"), learned.alias("__learned"), scored.alias("__scored"))


def score_texts(docs: DataFrame, train: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under models of the `text` column of `train`.

    Tokens are words up to ASCII white space (ASCII case ignored), then one end. Added to the columns
    `keep` of `docs` (all by default): `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (each token for itself, smoothed by 0.1) and `score` (contexts of up to two words,
    backing off to the same single tokens). Null and empty texts are a single end. Repeated rows are
    scored each; own columns with the names of new ones give way. Without training texts all tokens are unknown.

    The model has every word, and every pair and triple that occurs twice, so it grows with `train`. It is never in
    one place: each slice of texts gets the counts of its own n-grams, and its task makes them an automaton.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    yes, no = F.lit(True), F.lit(False)
    both = _marked(docs, keep, text, no, yes).unionByName(_marked(train, [], "text", yes, no), allowMissingColumns=True)
    return _score(both, keep)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is; documents whose id hashes to 0 modulo 10 are held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out)
    return _score(_marked(docs, ["doc_id", "held_out"], "text", ~F.col("held_out"), F.lit(True)), ["doc_id", "held_out"])
