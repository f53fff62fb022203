"""Connected components of links between ids, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import written


def _nearest_root(edges: DataFrame) -> DataFrame:
    """Each `u` with the least id among its neighbours `v` and itself, beside every edge."""
    least = edges.groupBy("u").agg(F.min("v").alias("root")).withColumn("root", F.least("u", "root"))
    return edges.join(least, "u")


def connected(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least id that it is linked with over any number of links.

    `links` has the columns `u` and `v`. Ids without a link, or the roots themselves, have no row. Large
    and small stars take turns: each node hands its neighbours to the least of them, which at least
    halves the length of chains. Counts per node are minima, combined before the shuffle, so a node
    with many links does not burden one task.
    """
    pairs = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = written(pairs, "links"), None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        large = _nearest_root(both).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        small = _nearest_root(large)
        small = small.select("u", F.col("root").alias("v")).union(small.select("v", "root").toDF("u", "v"))
        edges = written(small.where("u <> v").distinct(), "links")
