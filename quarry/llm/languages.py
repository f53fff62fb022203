"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import map_texts, slices

#: N-grams of one to three letters are hashed to so many features.
FEATURES = 1 << 15
UNKNOWN = "und"
_SPACE = 0x20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a whole text and how often each occurs. All that isn't a letter is one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.where(letter, points, _SPACE)
    blank = points == _SPACE
    points = np.concatenate([[_SPACE], points[~(blank & np.append(True, blank[:-1]))], [_SPACE]]).astype(np.uint32)
    one = points * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + one[2:]
    places = np.concatenate([one, two, three]) >> np.uint32(32 - 15)
    counts = np.bincount(places, minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _texts_with(docs: DataFrame, idf: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and TF-IDF weights of each document of a bounded sample."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows = [_weights(text, idf) for text in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([f.astype(np.int32) for f, _ in rows], pa.list_(pa.int32())), pa.array([w.astype(np.float32) for _, w in rows], pa.list_(pa.float32()))], names=["lang", "features", "weights"])

    rows = docs.select("lang", "text").mapInArrow(weigh, "lang string, features array<int>, weights array<float>").toArrow()
    for lang, features, weights in zip(*(rows[c] for c in rows.column_names), strict=True):
        yield lang.as_py(), features.values.to_numpy(), weights.values.to_numpy(zero_copy_only=False).astype(float)


def _weights(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = _counts(text)
    weights = (1 + np.log(np.maximum(counts, 1))) * idf[found]
    return found, weights / max(float(np.sqrt((weights**2).sum())), 1e-12)


class LanguageModel:
    """Weights for each feature and language, learned by follow-the-regularised-leader."""

    def __init__(self, languages: list[str], idf: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.languages, self.idf = languages, idf
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.temperature = 1.0
        self.z, self.n = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))
        self.weights = self.z

    def _lead(self, features: np.ndarray) -> np.ndarray:
        """The leader's weights: 0 where the summed gradients stay within the L1 penalty."""
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, language: str, features: np.ndarray, values: np.ndarray) -> None:
        weights = self._lead(features)
        error = _softmax(values @ weights)
        error[self.languages.index(language)] -= 1
        gradient = values[:, None] * error
        grown = self.n[features] + gradient**2
        self.z[features] += gradient - (np.sqrt(grown) - np.sqrt(self.n[features])) / self.alpha * weights
        self.n[features] = grown

    def fit(self, rows: list[tuple[str, np.ndarray, np.ndarray]], passes: int = 3) -> LanguageModel:
        """Learn from four fifths of the rows; the rest sets the temperature of the probabilities."""
        order = np.random.default_rng(0).permutation(len(rows))
        apart = order[: len(rows) // 5]
        for _ in range(passes):
            for row in order[len(apart) :]:
                self.learn(*rows[row])
        self.weights = self._lead(np.arange(FEATURES))
        self.z = self.n = np.zeros((0, 0))
        if len(apart):
            logits = np.array([rows[row][2] @ self.weights[rows[row][1]] for row in apart])
            right = np.array([self.languages.index(rows[row][0]) for row in apart])
            steps = np.geomspace(0.05, 5, 60)
            losses = [-np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean() for t in steps]
            self.temperature = float(steps[int(np.argmin(losses))])
        return self

    def annotate(self, texts: pa.Array) -> list[pa.Array]:
        names, scores = [], []
        for text in texts.to_pylist():
            features, values = _weights(text, self.idf)
            if not len(features) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = _softmax(values @ self.weights[features] / self.temperature)
            best = int(chances.argmax())
            names.append(self.languages[best])
            scores.append(float(chances[best]))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn_languages(docs: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn from `text` and non-null `lang`.

    Document frequencies of the features cover all rows. The weights come from about `sample` rows,
    chosen at random, with an equal share for each language or all it has.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for piece in slices(batches, "text"):
            for text in piece.column(0).to_pylist():
                seen[_counts(text)[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["feature", "n"])

    seen = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    frequency = np.zeros(FEATURES)
    frequency[seen["feature"].to_numpy()] = seen["n"].to_numpy()
    model = LanguageModel(sorted(sizes), np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1)
    if not sizes:
        return model
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, sample / len(sizes) / size).otherwise(share)
    return model.fit(sorted(_texts_with(docs.where(F.rand(0) < share), model.idf), key=lambda row: (row[0], len(row[1]), row[2].sum())))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the model's probability of that language, for each whole text.

    A text that is null or has no letter is `und` with a score of 0; so is every text if the model knows no
    language. Keeps the columns `keep` (all by default); those named like new ones give way.
    """
    keep = docs.columns if keep is None else keep
    return map_texts(docs, keep, text, "lang_pred string, score double", model.annotate)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; documents whose id hashes to 2 modulo 4 are held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out)
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])
