"""Importance resampling: draws the documents whose words are most like those of a target collection."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import map_texts, per_document, quoted, slices, written

#: Words in text whose ASCII capitals are lowered: ASCII letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands between the texts of a batch; no word holds it.
SEPARATOR = b"\n"


def _features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and CRC-32 of every run of 1 to `longest` words, and the number of words of each document.

    The texts are joined, so that one pass of the pattern finds the words of all. The offsets of the texts
    tell whose they are; runs that begin in one text and end in another are left out.
    """
    parts = [b"" if text is None else text.encode() for text in texts.to_pylist()]
    offsets = np.cumsum([0, *(len(part) + len(SEPARATOR) for part in parts)])
    found = list(WORD.finditer(SEPARATOR.join(parts).lower()))
    words = [match[0] for match in found]
    docs = np.searchsorted(offsets, np.fromiter(map(re.Match.start, found), np.int64, len(found)), side="right") - 1
    sums = list(map(crc32, words))
    owners, keys = [docs], [np.array(sums, np.int64)]
    for length in range(2, longest + 1):
        # A run's checksum goes on from that of the run without its last word.
        sums = [crc32(b" " + word, before) for word, before in zip(words[length - 1 :], sums)]
        inside = docs[length - 1 :] == docs[: len(sums)]
        owners.append(docs[: len(sums)][inside])
        keys.append(np.array(sums, np.int64)[inside])
    return np.concatenate(owners), np.concatenate(keys), per_document(docs, None, len(parts))


def count_features(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of 1 to `longest` words fall in each bucket, over the whole texts of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in slices(batches, text):
            total += np.bincount(_features(piece.column(0), longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(quoted(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target than in the source.

    Each bucket counts once more than it was seen.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((target + 1.0) * all_source) / ((source + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
    longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: str = "2024",
) -> DataFrame:
    """Draw `percent` of the documents of `least_words` or more, the likelier the more they resemble `target`.

    A document's `weight` is the mean gain of its features (runs of 1 to `longest` words, ASCII case ignored,
    repeats counted). Gumbel noise from a hash of seed and id is added to give `score`, so the highest scores
    are a sample without replacement by weight, the same in every run. Added to the columns `keep` (all by
    default): `n_features`, `weight`, `score` and `rank` (1 for the highest score, null if not drawn).

    Null and empty texts have no features and weight 0, as all documents have if both tables are empty. Ties
    go to smaller ids; rows that repeat an id get the same noise and a rank each, in any order. A null id
    counts as an empty one. Own columns with the names of new ones give way.
    """
    gains = bucket_gains(count_features(docs, text, longest, buckets), count_features(target, text, longest, buckets))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        owners, keys, words = _features(texts, longest)
        sizes = per_document(owners, None, len(texts))
        sums = per_document(owners, gains[keys % buckets], len(texts))
        return [pa.array(words), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))]

    new = ["n_features", "weight", "score", "rank"]
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id)).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))
    rows = docs.withColumns({"__noise": noise, "__id": F.col(quoted(id))})
    weighed = map_texts(rows, [*keep, "__id", "__noise"], text, "__words long, n_features long, weight long", weigh)
    scored = written(weighed.withColumn("score", F.col("weight") + F.col("__noise")), "scored-documents")

    # Scores are whole numbers within some 100,000 of zero at any size of the input, so their counts fit on the
    # driver. Noise spreads equal weights over thousands of scores, so no score holds more than a small share of rows.
    long_enough = F.col("__words") >= least_words
    counts = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n")).toArrow().sort_by([("score", "descending")])
    n = counts["n"].to_numpy()
    before = np.cumsum(n) - n
    limit = percent * int(n.sum()) // 100
    starts = pa.table({"score": counts["score"], "__before": pa.array(before)}).slice(0, int(np.sum(before < limit)))
    columns = [F.col(quoted(c)) for c in keep] + [F.col(c) for c in new[:3]]
    if not len(starts):
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = long_enough & (F.col("score") >= starts["score"][-1].as_py())
    place = F.col("__before") + F.row_number().over(Window.partitionBy("score").orderBy("__id"))
    top = scored.where(high).join(F.broadcast(docs.sparkSession.createDataFrame(starts)), "score").withColumn("__place", place)
    ranked = top.select(*columns, F.when(F.col("__place") <= limit, F.col("__place")).cast("long").alias("rank"))
    return ranked.union(scored.where(~high).select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for texts like those of the benchmark."""
    docs, target = (spark.read.parquet(f"{table_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, keep=["doc_id"])
