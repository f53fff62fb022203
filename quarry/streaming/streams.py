"""Structured Streaming forms of the incremental jobs.

Every stream reads a folder of page-store files with the declared schema (new files are new
batches), keeps its progress in a checkpoint, and can be stopped and restarted at any point:

* content dedupe: ``dropDuplicates`` on the content hash, state kept in the checkpoint, file sink
  (exactly-once through the sink's commit log);
* latest page per URL, CVE lookup: ``foreachBatch`` upserts into a keyed store; a greater
  (fetched_at, tie-break) tuple wins, so late older rows never replace newer ones and a replayed
  batch changes nothing, also after a merge that was cut short;
* fetch-day counts: ``foreachBatch`` appends the batch's rows to a log under its batch id
  (a replay overwrites the same folder) and recounts only the days the batch touched;
* ingest: ``foreachBatch`` runs the batch extraction on each batch of new pages, skips exported
  URLs and contents already written, and writes the records under the batch id.

The dedupe state of the content stream grows with the number of distinct contents; the RocksDB
state store keeps it off the heap. ``dropDuplicatesWithinWatermark`` on ``fetched_at`` bounds it
when only near-in-time copies matter.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import content_hash
from quarry.operators import cve as C
from quarry.operators import store as S
from quarry.operators.advisory import dealt
from quarry.operators.html import caches_released
from quarry.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def source(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path`` with the table's schema. ``path`` is a folder of Parquet files
    (each new file is new input) or one file, which is then read from its folder by name."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if S.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(writer, available_now: bool = True) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


def content_dedupe_stream(spark: SparkSession, pages_path: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Pass each distinct page content once (content_hash, page_id, url) into a Parquet sink."""
    _use_rocksdb(spark)
    pages = source(spark, pages_path, "advisory_html", files_per_batch)
    hashed = (pages.filter(F.col("html").isNotNull() & (F.col("html") != ""))
              .select(content_hash("html").alias("content_hash"), "page_id", "url"))
    deduped = hashed.dropDuplicates(["content_hash"])
    return run_stream(deduped.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint).outputMode("append"))


LATEST_ORDER = ["fetched_at", "page_id"]
LATEST_PAYLOAD = ["content_hash"]


def latest_page_stream(spark: SparkSession, pages_path: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Keep a table with the current version of every URL (greatest fetched_at, then page_id)."""
    pages = source(spark, pages_path, "advisory_html", files_per_batch)
    rows = (pages.filter(F.col("html").isNotNull() & (F.col("html") != ""))
            .select("url", "page_id", "fetched_at", content_hash("html").alias("content_hash")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        S.merge_into_store(batch.sparkSession, batch, table, "url", LATEST_ORDER, LATEST_PAYLOAD)

    return run_stream(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def cve_lookup_stream(spark: SparkSession, records_path: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the CVE description lookup current as record fetches arrive."""
    fetches = source(spark, records_path, "cve_json", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        usable = (C.parse_records(batch).filter(F.col("reason").isNull())
                  .select("cve_id", "fetched_at", "body", "description"))
        S.merge_into_store(batch.sparkSession, usable, table, "cve_id", ["fetched_at", "body"], ["description"])

    return run_stream(fetches.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def fetch_daily_stream(spark: SparkSession, pages_path: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per fetch day: distinct pages, distinct URLs and pages without html."""
    pages = source(spark, pages_path, "advisory_html", files_per_batch)
    rows = pages.select(F.to_date("fetched_at").alias("day"), "page_id", "url",
                        (F.col("html").isNull() | (F.col("html") == "")).alias("bad"))
    log, table = f"{out}/log", f"{out}/daily"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        days = [r[0] for r in batch.select("day").distinct().collect()]
        if not days:
            return
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{log}/batch_id={batch_id}")
        seen = spark_.read.parquet(log).filter(F.col("day").isin(days))
        counts = seen.groupBy("day").agg(
            F.countDistinct("page_id").alias("n_pages"), F.countDistinct("url").alias("n_urls"),
            F.countDistinct(F.when(F.col("bad"), F.col("page_id"))).alias("n_bad"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(table))

    return run_stream(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/daily").select("day", "n_pages", "n_urls", "n_bad")


def ingest_stream(spark: SparkSession, pages_path: str, table_dir: str, out: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Extract each batch of newly stored pages into flat records, skipping exported URLs and
    contents already written, and append them under the batch id."""
    from quarry.functions.text import strip_ws
    from quarry.plans.runs import flat_columns, records
    from quarry.sources.tables import read_table

    pages = source(spark, pages_path, "advisory_html", files_per_batch)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = batch.filter(F.col("html").isNotNull() & (F.col("html") != "")).dropDuplicates(["page_id"])
        done = (read_table(spark_, table_dir, "export_rows").filter(F.col("url").isNotNull())
                .select(strip_ws("url").alias("url")).distinct())
        fresh = fresh.join(done, "url", "left_anti")
        fresh = fresh.withColumn("content_hash", content_hash("html"))
        first = fresh.groupBy("content_hash").agg(F.min("page_id").alias("page_id"))
        fresh = fresh.join(first, ["content_hash", "page_id"], "left_semi")
        if S.path_exists(spark_, out):
            written = (spark_.read.schema("content_hash string, batch_id int").parquet(out)
                       .filter(F.col("batch_id") < batch_id).select("content_hash"))
            fresh = fresh.join(written, "content_hash", "left_anti")
        lookup = C.latest_records(read_table(spark_, table_dir, "cve_json"))
        with caches_released():
            recs = records(dealt(fresh.select("page_id", "url", "html", "fetched_at")), lookup)
            flat = recs.select("page_id", "content_hash", *flat_columns())
            flat.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run_stream(pages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint))
