"""Summaries of texts by their own sentences: those nearest to the text's word vector say most of what sets it apart.

Texts are dealt out into parts, and all that is counted, joined and grouped by text stays within its part. Only the
different words of each part are sent on, to learn from the other parts how many texts have them.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import let
from quarry.sources.sinks import written

# Scores less than this apart are equal.
TIE = 1e-9
_LETTERS = r"\p{L}+"


def sentences(text: Column) -> Column:
    """A text's different sentences in order, white space made single blanks; those without letters are left out.

    Sentences end at line breaks, and after a full stop, exclamation or question mark before white space.
    """
    parts = F.split(text, r"(?U)[\r\n]+|(?<=[.!?])(?=\s)")
    parts = F.transform(parts, lambda part: F.trim(F.regexp_replace(part, r"(?U)\s+", " ")))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(_LETTERS)))


def _best(scored: Column, n: int) -> Column:
    """The ``n`` greatest of an array of (score, pos), one after the other; the least pos wins a tie."""

    def take(state: Column, _: Column) -> Column:
        def least(top: Column) -> Column:
            ties = F.filter(state["left"], lambda s: s["score"] > top - TIE)
            return F.array_min(F.transform(ties, lambda s: F.struct(s["pos"], s["score"])))

        def moved(first: Column) -> Column:
            left = F.filter(state["left"], lambda s: s["pos"] != first["pos"])
            return F.struct(left.alias("left"), F.concat(state["taken"], F.array(first)).alias("taken"))

        return let(let(F.array_max(state["left"])["score"], least), moved)

    start = F.struct(scored.alias("left"), F.filter(F.transform(scored, lambda s: F.struct(s["pos"], s["score"])), lambda s: F.lit(False)).alias("taken"))
    steps = F.sequence(F.lit(1), F.least(F.lit(n), F.size(scored)))
    return F.aggregate(steps, start, take, lambda state: state["taken"])


def summaries(texts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sentences of each text (url, text) that are nearest to the whole: url, pos, sentence, score.

    A word weighs the log of the inverse share of texts that have it. ``score`` is the cosine between the
    weighted word counts of the sentence and of the text, 0 if either has only words that all texts have.
    ``url`` has to be unique. Texts without words have no summary, but count as texts.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.hash("url"), F.lit(parts)).alias("part")
    split = written(texts.select(part, "url", sentences(F.col("text")).alias("sentences")), "text_sentences")
    total = split.count()
    dealt = split.filter("sentences is not null and size(sentences) > 0").repartitionById(parts, "part")
    found = dealt.select("part", "url", F.posexplode("sentences").alias("pos", "sentence"))
    words = found.select("part", "url", "pos", F.explode(F.transform(F.regexp_extract_all("sentence", F.lit(_LETTERS), F.lit(0)), F.lower)).alias("word"))
    # However many texts have a word, it has no more rows here than there are parts.
    having = words.select("part", "word", "url").distinct().groupBy("part", "word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.ln(F.lit(float(total)) / F.sum("n").over(Window.partitionBy("word")))
    weights = having.select("part", "word", weight.alias("weight")).repartitionById(parts, "part")
    # Each time that a word occurs adds its count in the sentence, and in the text, to the sums.
    same = Window.partitionBy("part", "word", "url").orderBy("pos")
    words = words.select("*", F.count(F.lit(1)).over(same.rangeBetween(Window.currentRow, Window.currentRow)).alias("in_sentence"),
                         F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("in_text"))
    square = F.col("weight") * F.col("weight")
    products = (words.join(weights, ["part", "word"]).groupBy("part", "url", "pos")
                .agg(F.sum(F.col("in_text") * square).alias("with_text"), F.sum(F.col("in_sentence") * square).alias("own")))
    found = products.groupBy("part", "url").agg(F.collect_list(F.struct("pos", "with_text", "own")).alias("found"), F.sum("with_text").alias("whole"))

    def scored(sentence: Column) -> Column:
        # A text's vector is the sum of its sentences', so its squared length is the sum of their products with it.
        length = F.sqrt(sentence["own"] * F.col("whole"))
        return F.struct(F.when(length > 0, sentence["with_text"] / length).otherwise(0.0).alias("score"), sentence["pos"].alias("pos"))

    best = found.select("part", "url", _best(F.transform("found", scored), n).alias("best"))
    chosen = dealt.join(best, ["part", "url"]).select("url", "sentences", F.inline("best"))
    return chosen.select("url", (F.col("pos") + 1).alias("pos"), F.get("sentences", F.col("pos")).alias("sentence"), "score")
