"""Themes of texts: k-means over sparse word vectors, with vectors and centres kept as tables.

A vector has one row for each word, and so have the centres, with one weight for each of the k topics. Both steps
of a round are a join on the word or the text and a grouped sum, so neither the vocabulary nor a topic's texts
have to fit anywhere. Only k sizes and lengths reach the driver.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import written

# Rounds end when the centres would move at most this share of all texts to another topic.
SETTLED = 0.01
MAX_ROUNDS = 100
N_TERMS = 5
# Tables with a row for each text are joined by sorting: a broadcast in every round would pass them through the driver.
PER_TEXT = "merge"


def word_vectors(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts (url, text) by their bag of words, and each bag's vector: bag, n_texts, word, weight.

    A word weighs its count times the log of the inverse share of texts that have it; vectors have length 1.
    Texts with equal counts are one bag, so that they can't end in different topics.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    bags = texts.select("url", F.array_sort(words).alias("words"))
    bags = written(bags.select("url", "words", F.sha2(F.concat_ws(" ", "words"), 256).alias("bag")), "text_bags")
    n = bags.count()
    counts = (bags.groupBy("bag").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n_texts"))
              .select("bag", "n_texts", F.explode("words").alias("word"))
              .groupBy("bag", "n_texts", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.sum("n_texts").alias("having"))
    raw = counts.join(spread, "word").withColumn("raw", F.col("n") * F.ln(F.lit(float(n)) / F.col("having"))).filter("raw > 0")
    raw = written(raw.select("bag", "n_texts", "word", "raw"), "word_weights")
    lengths = raw.groupBy("bag").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    vectors = raw.join(lengths.hint(PER_TEXT), "bag").select("bag", "n_texts", "word", (F.col("raw") / F.col("length")).alias("weight"))
    return bags.select("url", "bag"), written(vectors, "word_vectors")


def _centres(vectors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Mean vectors of the topics: word and ``centre``, an array of k weights. ``members``: bag, n_texts, topic."""
    sizes = {r["topic"]: r["n"] for r in members.groupBy("topic").agg(F.sum("n_texts").alias("n")).collect()}
    part = F.col("n_texts") * F.col("weight")
    sums = [F.sum(F.when(F.col("topic") == j, part).otherwise(0.0)) / sizes.get(j, 1) for j in range(1, k + 1)]
    return written(vectors.join(members.select("bag", "topic").hint(PER_TEXT), "bag").groupBy("word").agg(F.array(*sums).alias("centre")), "topic_centres")


def _nearest(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Each bag with its nearest centre: bag, n_texts, topic and distance (squared)."""
    c = [F.col("centre")[j] for j in range(k)]
    lengths = centres.agg(*[F.sum(x * x) for x in c]).first()
    products = vectors.join(centres, "word").groupBy("bag", "n_texts").agg(F.array(*[F.sum(F.col("weight") * x) for x in c]).alias("_p"))
    # A bag that shares no word with any centre is missing there; all its products are 0.
    all_bags = vectors.select("bag", "n_texts").distinct()
    products = all_bags.join(products.drop("n_texts").hint(PER_TEXT), "bag", "left")
    # A topic without members has a centre of length 0, to which nothing may go.
    far = [F.lit(1.0 + n) - 2 * F.coalesce(F.col("_p")[j], F.lit(0.0)) if n else F.lit(9.0) for j, n in enumerate(lengths)]
    found = products.withColumn("_d", F.array(*far)).withColumn("distance", F.array_min("_d"))
    found = found.select("bag", "n_texts", F.array_position("_d", F.col("distance")).cast("int").alias("topic"), "distance")
    found = written(found, "topic_members")
    empty = sorted(set(range(1, k + 1)) - {r[0] for r in found.select("topic").distinct().collect()})
    if not empty:
        return found
    # Each empty topic begins anew with a text that lies far from its centre (at most k of them).
    furthest = found.filter("distance > 1e-9").orderBy(F.desc("distance"), "bag").limit(len(empty)).collect()
    moved = F.lit(None).cast("int")
    for topic, row in zip(empty, furthest):
        moved = F.when(F.col("bag") == row["bag"], F.lit(topic)).otherwise(moved)
    return found.withColumn("topic", F.coalesce(moved, "topic"))


def topics(texts: DataFrame, k: int) -> DataFrame:
    """Topic (1 to k) of each text (url, text), with the words that weigh most in the topic's mean.

    Texts without a word that others lack are left out. At least 99% of the others are nearest to the mean of
    their own topic, unless ``MAX_ROUNDS`` end first. No topic is empty if there are k different vectors.
    """
    bags, vectors = word_vectors(texts)
    seeds = vectors.select("bag", "n_texts").distinct().orderBy("bag").limit(k)
    seeds = written(seeds.withColumn("topic", F.row_number().over(Window.orderBy("bag"))), "topic_seeds")
    members = _nearest(vectors, _centres(vectors, seeds, k), k)
    for _ in range(MAX_ROUNDS):
        centres = _centres(vectors, members, k)
        after = _nearest(vectors, centres, k)
        moved = F.sum(F.when(F.col("a.topic") != F.col("b.topic"), F.col("a.n_texts")).otherwise(0))
        share = members.alias("a").join(after.alias("b").hint(PER_TEXT), "bag").agg(moved / F.sum("a.n_texts")).first()[0]
        if not share or share <= SETTLED:
            break
        members = after
    weights = centres.select("word", F.posexplode("centre").alias("_j", "weight")).filter("weight > 0")
    weights = weights.withColumn("topic", F.col("_j") + 1).withColumn("_part", F.pmod(F.xxhash64("word"), F.lit(64)))
    order = [F.desc("weight"), F.col("word")]
    for keys in (["topic", "_part"], ["topic"]):  # in parts first, so that no task sorts a whole vocabulary
        weights = weights.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("_rank") <= N_TERMS)
    terms = weights.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "word"))), lambda t: t["word"]).alias("terms"))
    return bags.join(members.hint(PER_TEXT), "bag").join(terms, "topic").select("url", "topic", "terms")
