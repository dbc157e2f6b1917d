"""Comparing a Spark DataFrame with a DuckDB statement as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from attribly.sources.schemas import TABLES


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(source_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def bag(rows, places: int = 4) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_bag(spark_df, source_dir: str, sql: str, places: int = 4):
    cols, drows = duck_rows(source_dir, sql)
    srows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = bag(srows, places), bag(drows, places)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(srows)} Spark rows vs {len(drows)} SQL rows; only in Spark: {only_spark}; only in SQL: {only_duck}"
        )
