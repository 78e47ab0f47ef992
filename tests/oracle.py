"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter
import os

import duckdb
import pandas as pd

TABLES = ["messages", "doc_lines", "dataset_lines", "models", "feature_specs",
          "documents", "embeddings", "events", "review_texts", "finding_reviews"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list:
    return rows_of(tuple(r) for r in df.collect())


def assert_same(df, sql: str, data_dir: str):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if Counter(got) != Counter(exp):
        missing = list((Counter(exp) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(exp)).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
