"""Session helpers: a configured local session for tests and benchmarks, and run folders.

Jobs that must leave tables behind (exports, quarantines, lookup tables, stream sinks) write them
under the folder the cluster names in ``spark.checkpoint.dir``. On a local master without that
setting a fresh temporary folder is taken instead; on a cluster the setting is required, because a
machine-local folder would not be visible to the executors.
"""
from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, ANSI, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context). Only a local
    master may fall back to a new temporary folder, which is then also set as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="quarry-run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_base(spark).rstrip("/")
    return f"{base}/quarry/{name}-{uuid.uuid4().hex[:12]}"
