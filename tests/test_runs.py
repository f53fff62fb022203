"""Whole runs: the flat export of the page store and the batch run's bookkeeping, checked against
recomputation from the nested records and from the input tables."""
import pyarrow.parquet as pq
import pytest

from quarry.functions.text import strip_ws


def test_strip_ws_matches_python(spark):
    # made-up strings for the test: edge white space of several kinds
    values = [" a ", "\tb\n", " c ", "", "d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_ws("v")).collect()]
    assert got == [v.strip() for v in values]
