"""Toxic passages: maximum-scoring segments over word log-odds, judged by extreme-value statistics."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, Words, filter_texts, map_texts, slices, written

#: Scripts written without spaces: first and last code point, and how many characters in a row count as a word.
UNSPACED = [
    (0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4),  # Thai and Lao, Burmese, Khmer
    (0x3040, 0x30FF, 2), (0x3400, 0x4DBF, 2), (0x4E00, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0x20000, 0x3FFFF, 2),  # kana, Han
]
#: Score of a word that says nothing; two toxic words join in one passage if few of these lie between.
GAP = 0.05
_PASSAGE = pa.struct([("word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())])


#: The same by a character's first two bytes in UTF-8; 0 for scripts with spaces.
_CHARACTERS = np.zeros(1 << 16, np.int64)
for _first, _last, _length in UNSPACED:
    for _point in range(_first, _last, 64):
        _CHARACTERS[int.from_bytes(chr(_point).encode()[:2])] = _length


def _cut_unspaced(words: Words) -> None:
    """Replace each run of a script without spaces by its overlapping character n-grams, or itself if it is shorter."""
    start = np.flatnonzero((words.data & 0xC0) != 0x80)
    end = np.append(start[1:], len(words.data))
    length = _CHARACTERS[words.data[start].astype(np.int64) << 8 | words.data[np.minimum(start + 1, len(words.data) - 1)]]
    if not length.any():
        return
    word = np.searchsorted(words.start, start, side="right") - 1
    inside = (word >= 0) & (start < words.end[word])
    start, end, length, word = start[inside], end[inside], length[inside], word[inside]
    begins = np.append(True, (np.diff(length) != 0) | (np.diff(word) != 0))
    last = np.append(np.flatnonzero(begins)[1:], len(start))[np.cumsum(begins) - 1] - 1
    to = np.where(length > 0, np.arange(len(start)) + length - 1, last)
    chosen = np.flatnonzero(begins | (length > 0) & (to <= last))
    words.start, words.end, words.doc = start[chosen], end[np.minimum(to, last)[chosen]], words.doc[word[chosen]]


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The lower-cased texts' words and a signed 64-bit key of each; see UNSPACED for what counts as a word."""
    words = Words(pc.utf8_lower(texts.cast(pa.string())), ALPHANUMERIC, lower=False)
    if len(words):
        _cut_unspaced(words)
    return words, words.key.view(np.int64)


class ToxicityModel:
    """Scores of toxic words, with the labelled sample they were learned from."""

    def __init__(self, terms: np.ndarray, scores: np.ndarray):
        by = np.argsort(terms)
        self.terms, self.scores = terms[by], scores[by]

    def passages(self, texts: pa.Array) -> list[pa.Array]:
        """Words of each text, and its maximal segments of positive total score, in text order."""
        words, keys = _terms(texts)
        found = np.zeros(0, np.int64)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
            found = np.flatnonzero(self.terms[at] == keys)
        rows, sizes = [], np.zeros(words.n_docs, np.int64)
        if len(found):
            docs = words.doc[found]
            borders = np.flatnonzero(np.diff(docs, prepend=-1))
            for begin, end in zip(borders, np.append(borders[1:], len(found)), strict=True):
                doc = docs[begin]
                places = found[begin:end] - words.first[doc]
                segments = maximal_segments(places.tolist(), self.scores[at[found[begin:end]]].tolist())
                sizes[doc] = len(segments)
                rows += segments
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        flat = pa.array([{"word": a, "words": b - a + 1, "score": s} for a, b, s in rows], _PASSAGE)
        return [pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, flat)]


def maximal_segments(places: list[int], scores: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal segments of positive score: (first word, last word, score).

    `places` are the words with a positive score in text order; every other word scores `-gap`. One
    pass keeps the running totals left and right of each candidate. A new candidate takes in earlier
    ones back to the last with a lower left total, if that makes a higher segment; linear in time.
    """
    open_: list[tuple[float, float, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        left = total - gap * (place - last - 1)
        total, last = left + score, place
        first, right = place, total
        lower = len(open_) - 1
        while True:
            while lower >= 0 and open_[lower][0] >= left:
                lower -= 1
            if lower < 0 or open_[lower][1] >= right:
                break
            left, first = open_[lower][0], open_[lower][2]
            del open_[lower:]
            lower = len(open_) - 1
        open_.append((left, right, first, place))
    return [(first, end, right - left) for left, right, first, end in open_]


def _labelled(labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """At most `sample` labelled documents, chosen by the hash of their id: ids in order, and labels."""
    rows = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toArrow()
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    by = np.argsort(ids)
    return ids[by], toxic[by]


def _term_counts(docs: DataFrame, ids: np.ndarray, toxic: np.ndarray) -> DataFrame:
    """How many documents have each word: of all, of the clean and of the toxic labelled ones."""
    schema = "term long, n long, clean long, toxic long"

    def count(batches):
        for piece in slices(batches, "text"):
            words, keys = _terms(piece.column(1))
            own = piece.column(0).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
            label = np.full(len(own), -1)
            if len(ids):
                at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                label = np.where(ids[at] == own, toxic[at], -1)
            # A document counts once for each of its words, however often it repeats them.
            by = np.lexsort((keys, words.doc))
            once = by[np.append(True, (np.diff(keys[by]) != 0) | (np.diff(words.doc[by]) != 0))[: len(by)]]
            terms, which = np.unique(keys[once], return_inverse=True)
            kinds = label[words.doc[once]]
            counts = [np.bincount(which[chosen], minlength=len(terms)).astype(np.int64) for chosen in (slice(None), kinds == 0, kinds == 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (terms, *counts)], names=["term", "n", "clean", "toxic"])

    rows = docs.select("doc_id", "text").mapInArrow(count, schema)
    return rows.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", "clean", "toxic")))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 50_000, prior_words: float = 5_000.0, certainty: float = 1.64, margin: float = 2.0, max_terms: int = 200_000) -> ToxicityModel:
    """Learn which words mark toxic documents.

    A word's log-odds compare its rate in toxic and in clean labelled documents, both with a Dirichlet
    prior of `prior_words` words spread as in all documents. What counts is the lower bound: log-odds
    minus `certainty` standard deviations, and minus `margin`, so that words which toxic documents
    merely use a little more often don't add up. Words above 0 make up the model, the `max_terms`
    highest at most. Labels come from at most `sample` documents; the prior counts every document.
    """
    counts = written(_term_counts(docs, *_labelled(labels, sample)), "term-counts")
    n, clean, toxic = (x or 0 for x in counts.agg(F.sum("n"), F.sum("clean"), F.sum("toxic")).first())
    if not (clean and toxic):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    prior = F.col("n") * (prior_words / n)

    def odds(column: str, total: int) -> Column:
        return F.log((F.col(column) + prior) / (total + prior_words - F.col(column) - prior))

    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = counts.select("term", (odds("toxic", toxic) - odds("clean", clean) - certainty * spread - margin).alias("score"))
    best = scored.where("score > 0").orderBy(F.desc("score"), "term").limit(max_terms).toArrow()
    return ToxicityModel(best["term"].to_numpy(), best["score"].to_numpy())


def find_passages(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Each whole text's number of words and candidate passages (first word, words, score).

    Keeps the columns `keep` of `docs` (all by default). Null, empty and harmless texts have none.
    """
    keep = docs.columns if keep is None else keep
    return map_texts(docs, keep, text, "n_words long, passages array<struct<word:int,words:int,score:double>>", model.passages)


def calibrate(docs: DataFrame, labels: DataFrame, model: ToxicityModel, sample: int = 50_000) -> dict[str, float]:
    """How often and how high passages score by chance, from the clean documents of the labelled sample.

    Chance passages are taken to come at a constant rate per word, with exponential scores. The
    estimates start from one passage of score 1 in all clean words, so they exist without any.
    """
    ids, toxic = _labelled(labels, sample)
    known = docs.sparkSession.createDataFrame(pa.table({"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(toxic, pa.int32())}))
    clean = find_passages(docs.select("doc_id", "text").join(F.broadcast(known.where("toxic = 0")), "doc_id"), model, keep=["doc_id"])
    total = F.aggregate("passages", F.lit(0.0), lambda s, p: s + p["score"])
    words, found, score = (float(x or 0) for x in clean.agg(F.sum("n_words"), F.sum(F.size("passages")), F.sum(total)).first())
    return {"rate": (found + 1) / (words + 1), "decay": (found + 1) / (score + 1), "share": float((toxic.sum() + 1) / (len(toxic) + 2))}


def toxicity_score(chance: dict[str, float]) -> Column:
    """Probability that a document with these `n_words` and `passages` is toxic.

    The best passage's chance value p is the probability that as many harmless words hold one that
    scores as high. The least Bayes factor that p allows, `-e p ln p`, turns the share of toxic
    documents into the result. A text without a passage has p = 1 and keeps that share.
    """
    best = F.array_max(F.transform("passages", lambda p: p["score"]))
    p = F.when(F.size("passages") == 0, 1.0).otherwise(-F.expm1(-F.col("n_words") * chance["rate"] * F.exp(-chance["decay"] * best)))
    p = F.greatest(p, F.lit(1e-300))
    factor = F.when(p < 1 / math.e, -math.e * p * F.log(p)).otherwise(1.0)
    share = min(chance["share"], 0.29)
    return share / (share + (1 - share) * factor)


def score_toxicity(docs: DataFrame, train_docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `passages` and `score`, by a model learned from labelled documents.

    `train_docs` (doc_id, text) and `labels` (doc_id, toxic) give the model. Without labels of both
    kinds no passage is found, and every document scores the same low value.
    """
    model = learn_toxicity(train_docs, labels)
    return find_passages(docs, model, keep, text).withColumn("score", toxicity_score(calibrate(train_docs, labels, model)))


def remove_toxic(docs: DataFrame, train_docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents that score below `threshold`, with their own columns."""
    return filter_texts(docs, text, lambda rows, column: score_toxicity(rows, train_docs, labels, text=column), f"score < {threshold}")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of documents whose id hashes to 2 modulo 4 are held out."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, docs, labels.where(~held_out), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
