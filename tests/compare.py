"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "registry_users", "registry_modules", "registry_releases", "validation_scores",
    "depfile_paths", "depfile_texts", "repo_stars", "repo_metadata", "release_archives",
]


def plans_kept_by(checkpoint):
    """``checkpoint``, and a list that gets the plan by which each table given to it was computed."""
    plans = []

    def run(df):
        kept = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    return run, plans


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None, microsecond=0).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, bytes):
        return v.hex()
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, source_dir: str, sql: str):
    cols, expected = duckdb_rows(source_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalise(spark_df.collect())
    exp = normalise(expected)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\nmissing: {missing}\nextra: {extra}"
        )
