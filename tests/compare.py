"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("facility_weeks", "feed_pages", "county_codes", "county_population", "zip_overlap",
          "zip_population", "group_population")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_results(spark_df, sql: str, data_dir: str, max_report: int = 5) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets (floats to 1e-6)."""
    spark_cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cols, duck = duck_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return f"columns differ: spark={spark_cols} sql={cols}"
    a, b = normalized(spark_rows), normalized(duck)
    if len(a) != len(b):
        return f"row count differs: spark={len(a)} sql={len(b)}"
    bad = []
    for x, y in zip(a, b):
        if not _close(x, y):
            bad.append((x, y))
            if len(bad) >= max_report:
                break
    if bad:
        return "rows differ:\n" + "\n".join(f"  spark={x}\n  sql  ={y}" for x, y in bad)
    return None


def _close(x, y) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
