"""Page stores kept as one gzip file for each page, named by the page's hashed URL."""
from __future__ import annotations

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUFFIX = ".html.gz"
FILES_AT_ONCE = 32
UNPACKED = pa.struct([("html", pa.string()), ("problem", pa.string())])


def unpacked(content: bytes) -> tuple[str | None, str | None]:
    """The page in a file, or the reason why there is none."""
    try:
        return gzip.decompress(content).decode("utf-8"), None
    except (OSError, EOFError, zlib.error):
        return None, "not_gzip"
    except UnicodeDecodeError:
        return None, "not_utf8"


def _unpacked_batch(files: pa.Array) -> pa.Array:
    """``unpacked`` for each file of an Arrow batch, a few at a time as Python objects."""
    done = [pa.array([], UNPACKED)]
    for begin in range(0, len(files), FILES_AT_ONCE):
        found = [dict(zip(UNPACKED.names, unpacked(f.as_py()))) for f in files.slice(begin, FILES_AT_ONCE)]
        done.append(pa.array(found, UNPACKED))
    return pa.concat_arrays(done)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page file: url_key (its name without the ending), html, and problem (null if it could be read).

    Spark's own text reader would stop at the first broken file and change line ends, so the bytes are unpacked here.
    """
    unpack = F.arrow_udf(_unpacked_batch, "html string, problem string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(folder)
    name = F.regexp_extract("path", r"([^/]*)\.html\.gz$", 1)
    # Spark reckons 4 MB for opening a file, which would make a task of every 32 small pages.
    files = files.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.select(name.alias("url_key"), unpack("content").alias("f")).select("url_key", "f.*")
