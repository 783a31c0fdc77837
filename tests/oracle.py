"""Run a DuckDB statement over the Parquet tables of a folder and compare it
with a Spark DataFrame as a bag of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("posts", "post_lines", "emoji_names", "topic_posts")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck: list[tuple]) -> str:
    a, b = bag(tuple(r) for r in spark_rows), bag(duck)
    if a == b:
        return ""
    only_spark = list((a - b).items())[:5]
    only_duck = list((b - a).items())[:5]
    return f"spark-only {only_spark}\nduckdb-only {only_duck}\n(sizes {sum(a.values())} vs {sum(b.values())})"
