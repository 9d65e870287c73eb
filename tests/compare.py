"""Compare a Spark result with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return round(v, 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, normalize(cur.fetchall())


def differences(spark_result, sql_result, limit: int = 5) -> str | None:
    """A short description of how two results differ, or None if they agree."""
    (sc, sr), (dc, dr) = spark_result, sql_result
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: spark {sc} vs sql {dc}"
    if sr == dr:
        return None
    from collections import Counter

    a, b = Counter(sr), Counter(dr)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"rows differ: spark {len(sr)} vs sql {len(dr)}; only spark {only_spark}; only sql {only_sql}"
