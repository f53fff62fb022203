"""Content dedupe over a stream with bounded memory: a content passes again once it was quiet for long enough.

A page passes if no copy of its html was fetched before it within the quiet period. As pages may arrive up to ``late``
after pages fetched later, one is judged only when nothing earlier can come any more. Between batches the stream
remembers, in a table of its own: the pages not yet judged, and for each content the last judged one, until it is older
than quiet period and lateness together. So what is remembered stops growing, whatever has gone by.

Each batch reads what the batch before it left and writes its own folders, so a batch that is run again after a
failure repeats the same result.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import content_hash
from quarry.operators import store as S
from quarry.streaming.streams import run_stream, source

QUIET = dt.timedelta(days=90)
LATE = dt.timedelta(days=2)
ORDER = ["fetched_at", "page_id"]


def _judged(rows: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """Rows with ``passes``: whether the copy before them, if any, is more than the quiet period older."""
    r = S.with_previous(rows, "content_hash", ORDER, ["url", "open"])
    gap = F.unix_micros("fetched_at") - F.unix_micros(F.col("previous.fetched_at"))
    return r.withColumn("passes", F.col("previous").isNull() | (gap > int(quiet.total_seconds() * 1e6)))


def _take_in(batch: DataFrame, batch_id: int, out: str, quiet: dt.timedelta, late: dt.timedelta) -> None:
    spark = batch.sparkSession
    new = (batch.filter(F.col("html").isNotNull() & (F.col("html") != ""))
           .select(content_hash("html").alias("content_hash"), *ORDER, "url", F.lit(True).alias("open")))
    before = f"{out}/memory/version-{batch_id}"
    known = spark.read.parquet(before) if S.path_exists(spark, before) else new.limit(0)
    limit = known.agg(F.max("fetched_at") - F.lit(late)).first()[0]
    in_time = F.lit(True) if limit is None else F.col("fetched_at") >= F.lit(limit)
    new.filter(~in_time).drop("open").write.mode("overwrite").parquet(f"{out}/too_late/batch={batch_id}")
    # A copy of a row that was judged before must not be taken for a new one: the judged one is kept.
    rows = (known.unionByName(new.filter(in_time)).groupBy("page_id", "fetched_at", "url", "content_hash")
            .agg(F.min("open").alias("open")))
    last = rows.agg(F.max("fetched_at")).first()[0]
    if last is None:
        return
    settled = F.col("fetched_at") < F.lit(last - late)
    judged = _judged(rows, quiet)
    (judged.filter(settled & F.col("open") & F.col("passes")).select("page_id", "url", "fetched_at", "content_hash")
     .write.mode("overwrite").parquet(f"{out}/passed/batch={batch_id}"))
    newest = (rows.filter(settled & (F.col("fetched_at") >= F.lit(last - late - quiet)))
              .groupBy("content_hash").agg(F.max(F.struct(*ORDER, "url")).alias("_r"))
              .select("content_hash", "_r.*", F.lit(False).alias("open")))
    newest.unionByName(rows.filter(~settled)).write.mode("overwrite").parquet(f"{out}/memory/version-{batch_id + 1}")


def recent_dedupe_stream(spark: SparkSession, pages_path: str, out: str, checkpoint: str, quiet: dt.timedelta = QUIET,
                         late: dt.timedelta = LATE, files_per_batch: int | None = None):
    """Read all pages that have come since the last run. Pages that come more than ``late`` after later ones are set
    aside in ``too_late``."""
    pages = source(spark, pages_path, "advisory_html", files_per_batch)
    return run_stream(pages.writeStream.foreachBatch(lambda batch, i: _take_in(batch, i, out, quiet, late))
                      .option("checkpointLocation", checkpoint))


def read_passed(spark: SparkSession, out: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Pages passed on, as if the stream ended here: those not yet judged are judged by what has come so far."""
    memory = S.current_table(spark, f"{out}/memory")
    columns = ["page_id", "url", "fetched_at", "content_hash"]
    if memory is None:
        return spark.createDataFrame([], "page_id long, url string, fetched_at timestamp, content_hash string")
    waiting = _judged(memory, quiet).filter(F.col("open") & F.col("passes")).select(*columns)
    return spark.read.schema(waiting.schema).parquet(f"{out}/passed").select(*columns).union(waiting)
