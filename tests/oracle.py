"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""
import datetime as dt
import os

import duckdb

TABLES = ["advisory_html", "listing_html", "quote_html", "cve_json", "cache_manifest", "export_rows",
          "golden_records"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck_rows(table_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


def spark_rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
