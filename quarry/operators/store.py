"""Page-store operators: latest version per key, keyed upserts, change counts, heavy hitters.

Hot keys are expected (one URL can hold a large share of all fetches), so:
  * "latest per key" is a grouped max of a struct, combined map-side;
  * ordered per-key work (changes between consecutive fetches) is split by a range exchange
    into bounded slices and stitched at the slice borders, never run as one window per key;
  * upserts rewrite only the hash buckets a batch touches, as a new version of the store.
"""
from __future__ import annotations

import json
import re

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.sinks import written

# Buckets of a new keyed store whose first merge names no number.
STORE_BUCKETS = 64
_VERSION = re.compile(r"(merge|state)-(\d+)")


def latest_by_key(df: DataFrame, key: list[str], order: list[str], payload: list[str],
                  count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns break ties)."""
    aggs = [F.max(F.struct(*order, *payload)).alias("_l")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col("_l")[c].alias(c) for c in order + payload]
    return out.select(*key, *cols, *([count_as] if count_as else []))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a file (not a folder), asked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path)]


def _store_state(spark: SparkSession, store: str) -> tuple[int, dict | None]:
    """The last version number in use, and the state that the newest completed merge left."""
    found = [m.groups() for m in map(_VERSION.fullmatch, _names_in(spark, store)) if m]
    last = max((int(n) for _, n in found), default=0)
    for n in sorted((int(n) for kind, n in found if kind == "state"), reverse=True):
        if path_exists(spark, f"{store}/state-{n}/_SUCCESS"):
            return last, json.loads(spark.read.text(f"{store}/state-{n}", wholetext=True).first()[0])
    return last, None


def _read_buckets(spark: SparkSession, store: str, state: dict, buckets: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(state["schema"])
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{store}/merge-{state['merges'][b]}/bucket={b}" for b in buckets))


def merge_into_store(spark: SparkSession, batch: DataFrame, store: str, key: str,
                     order: list[str], payload: list[str], buckets: int | None = None) -> None:
    """Upsert ``batch`` into the keyed store at ``store``: per key the row with the greatest
    ``order`` tuple wins, so merging is order-independent and replaying a batch is a no-op.

    Only the buckets the batch touches are read and merged. They are written to a new folder
    ``merge-N``; a small ``state-N`` written after it names the folder that holds each bucket now. A
    merge that is cut short at any point therefore leaves the store as it was, and readers never see
    half of one. Superseded folders stay, for readers that still use them. One writer at a time.

    The store remembers its number of buckets. Naming another one moves all rows to the new buckets,
    for a store that has outgrown them.
    """
    last, state = _store_state(spark, store)
    rows = batch.select(key, *order, *payload)
    current = state or {"buckets": buckets or STORE_BUCKETS, "schema": rows.schema.jsonValue(), "merges": {}}
    buckets = buckets or current["buckets"]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias("bucket")
    moved = buckets != current["buckets"]
    merges = dict(current["merges"])
    touched = []
    if state and not moved:
        # Written first: the batch may be costly to compute, and is needed for its buckets and then for its rows.
        rows = written(rows, "merge_batch")
        touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
        if not touched:
            return
    old = list(merges) if moved else [b for b in touched if b in merges]
    if old:
        rows = rows.unionByName(_read_buckets(spark, store, current, old))
    merged = latest_by_key(rows.select("*", bucket), [key, "bucket"], order, payload)
    folder = f"{store}/merge-{last + 1}"
    merged.repartition(buckets, "bucket").write.partitionBy("bucket").parquet(folder)
    if moved:
        merges = {}
    found = [name.removeprefix("bucket=") for name in _names_in(spark, folder) if name.startswith("bucket=")]
    merges |= dict.fromkeys(found, last + 1)
    after = json.dumps(current | {"buckets": buckets, "merges": merges})
    spark.range(1, numPartitions=1).select(F.lit(after).alias("value")).write.text(f"{store}/state-{last + 1}")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of a keyed store after its newest completed merge."""
    _, state = _store_state(spark, store)
    if state is None:
        raise FileNotFoundError(f"no completed merge in {store}")
    return _read_buckets(spark, store, state, list(state["merges"]))


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Put ``rows`` in the place of all that the table holds, in one step, and return them as written.

    They go to a new folder, which counts from the moment it is complete. Until then, and if the write is cut
    short, readers get the version before; so ``rows`` may come from the table itself. One writer at a time.
    """
    spark = rows.sparkSession
    versions = [int(n.removeprefix("version-")) for n in _names_in(spark, table) if n.startswith("version-")]
    rows.write.parquet(f"{table}/version-{max(versions, default=0) + 1}")
    return current_table(spark, table)


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table, None if there is none yet."""
    versions = [int(n.removeprefix("version-")) for n in _names_in(spark, table) if n.startswith("version-")]
    for n in sorted(versions, reverse=True):
        if path_exists(spark, f"{table}/version-{n}/_SUCCESS"):
            return spark.read.parquet(f"{table}/version-{n}")
    return None


def with_previous(df: DataFrame, key: str, order: list[str], value: list[str], slices: int | None = None) -> DataFrame:
    """Every row with ``previous``: a struct of the ``order`` and ``value`` columns of the row before it under
    the same key, null for the first.

    As in ``count_changes``, the rows of each key, however many, are cut into ordered slices of bounded size. They are
    written once with their slice, so that both uses see the same cuts. The first row of a slice takes the last
    one of the slice before.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(key, *order, *value).repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id())
    rows = written(ranged, "ordered_slices")
    row = F.struct(*order, *value)
    inner = rows.withColumn("_inner", F.lag(row).over(Window.partitionBy(key, "_slice").orderBy(*order)))
    ends = rows.groupBy(key, "_slice").agg(F.max(row).alias("_last"))
    before = ends.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice"))).drop("_last")
    return (inner.join(before, [key, "_slice"]).withColumn("previous", F.coalesce("_inner", "_before"))
            .drop("_slice", "_inner", "_before"))


def numbered(rows: DataFrame, order: str, number: str, start: int = 0) -> DataFrame:
    """``rows`` with consecutive numbers after ``start`` in the order of a column that has no value twice.

    Rows are cut into ordered slices, numbered within each, and shifted by the sizes of the slices before, the only
    figures that are gathered. No task holds all rows."""
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = written(rows.repartitionByRange(n, order).withColumn("_slice", F.spark_partition_id()), "numbered_slices")
    shifts, total = [], start
    for s in sorted(cut.groupBy("_slice").count().collect()):
        shifts.append((s["_slice"], total))
        total += s["count"]
    shifts = F.broadcast(spark.createDataFrame(shifts, "_slice int, _shift long"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(order))
    return cut.join(shifts, "_slice").withColumn(number, F.col("_shift") + place).drop("_slice", "_shift")


def count_changes(df: DataFrame, key: str, order: list[str], value: str, slices: int | None = None) -> DataFrame:
    """Per key: how many times ``value`` differs from the previous row's in ``order``.

    A range exchange on (key, order) cuts the sequence of every key, however large, into
    ordered slices of bounded size; changes inside a slice come from ``lag`` within the slice,
    and the border between consecutive slices of a key is compared once, from each slice's
    first and last value. Result: key, n_changes (keys with one row or none get 0).
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(key, *order, value).repartitionByRange(n, key, *order)
              .withColumn("_slice", F.spark_partition_id()))
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    inner = (ranged.withColumn("_prev", F.lag(value).over(w))
             .groupBy(key, "_slice")
             .agg(F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value)), 1)).alias("_inner"),
                  F.min(F.struct(*order, value)).alias("_first"),
                  F.max(F.struct(*order, value)).alias("_last")))
    ws = Window.partitionBy(key).orderBy("_slice")
    border = (F.lag(F.col("_last")[value]).over(ws) != F.col("_first")[value]).cast("long")
    return (inner.withColumn("_border", F.coalesce(border, F.lit(0)))
            .groupBy(key).agg((F.sum("_inner") + F.sum("_border")).cast("long").alias("n_changes")))


def _misra_gries(k: int):
    def run(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for item, c in pdf.iloc[:, 0].value_counts().items():
                counters[item] = counters.get(item, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        out = pd.DataFrame({"item": list(counters), "est": list(counters.values()), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "rows": [rows]})], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """Items above ``share`` of all rows, in one pass with at most ~1/error counters per task.

    Each task keeps a Misra-Gries summary (undercount at most error * its rows); summaries are
    added per item in one grouped pass, so the total undercount stays within error * n and no
    count is ever too high. Items with estimate above (share - error) * n are returned: every
    item above share * n is among them, none at or below (share - error) * n.
    """
    k = int(1 / error)
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("est", T.LongType()),
                           T.StructField("rows", T.LongType())])
    summaries = df.select(F.col(col).cast("string")).mapInPandas(_misra_gries(k), schema)
    # At most k + 1 rows per input task: kept for the row total and the threshold filter.
    merged = (summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    total = merged.filter(F.col("item").isNull()).select("rows").first()
    n = total[0] if total else 0
    return (merged.filter(F.col("item").isNotNull() & (F.col("est") > F.lit((share - error) * n)))
            .select(F.col("item").alias(col), F.col("est").alias("est_fetches")))
