"""Sinks: CSV exports that round-trip exactly, JSON lines, and guarded writes.

CSV defaults trim cells and split multi-line cells into rows, so every CSV write and read here
sets the quote, escape and white-space options explicitly, and reads use ``multiLine``.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_folder
from quarry.sources.tables import EXPORT_COLUMNS, FLAT_ADVISORY

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "lineSep": "\n",
}
CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": "", "mode": "FAILFAST",
}
# Records per ordered CSV file of an export; bounds each file and each position window.
CHUNK_RECORDS = 100_000


class EmptyOutputError(RuntimeError):
    """Raised instead of writing an export that would have no rows."""


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table in the shared folder, so that later steps never redo this one."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) == 0


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite").options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_csv_nonempty(df: DataFrame, path: str) -> None:
    """Write a CSV folder with header and unchanged cells; fail when there are no rows."""
    if is_empty(df):
        raise EmptyOutputError(f"no rows to write to {path}")
    write_csv(df, path)


def csv_roundtrip(spark: SparkSession, export: DataFrame, path: str) -> DataFrame:
    """Write the flat export (ten columns, fixed header order) and read it back.

    The record number is not a CSV column; it is the record's position in the file. Records are
    written in record_no order into one file per ``chunk`` folder, and read back with their
    position in their file, which maps them to the chunk's record numbers again. Null strings
    come back as ''. Nothing is written for an empty input.
    """
    strings = [f.name for f in FLAT_ADVISORY.fields if isinstance(f.dataType, T.StringType)]
    out_schema = T.StructType([T.StructField("record_no", T.LongType())] + list(FLAT_ADVISORY.fields))
    if is_empty(export):
        return spark.createDataFrame([], out_schema)
    chunked = export.withColumn("chunk", F.floor(F.col("record_no") / CHUNK_RECORDS).cast("long"))
    (chunked.repartition("chunk").sortWithinPartitions("chunk", "record_no")
     .select(*EXPORT_COLUMNS, "chunk")
     .write.mode("overwrite").options(**CSV_WRITE).partitionBy("chunk").csv(path))
    back = (read_csv(spark, path, FLAT_ADVISORY)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_seq", F.monotonically_increasing_id()))
    back = (back.withColumn("chunk", F.regexp_extract("_file", r"chunk=(-?[0-9]+)", 1).cast("long"))
            .withColumn("_rank", F.row_number().over(Window.partitionBy("_file").orderBy("_seq"))))
    ranks = chunked.select("record_no", "chunk",
                           F.row_number().over(Window.partitionBy("chunk").orderBy("record_no")).alias("_rank"))
    joined = back.join(ranks, ["chunk", "_rank"])
    return joined.select("record_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c)
                                        for c in EXPORT_COLUMNS])
