"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["tracking", "plays", "player_play", "charting", "pbp", "games", "players", "season_plays", "season_snaps"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    return v


def as_bag(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6):
    cols = spark_df.columns
    got = as_bag([tuple(r[c] for c in cols) for r in spark_df.collect()], digits)
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, (names, cols)
    want = as_bag(res.fetchall(), digits)
    assert got == want, {"only_spark": list((got - want).items())[:5], "only_duckdb": list((want - got).items())[:5]}
    return sum(got.values())
