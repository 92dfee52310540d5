"""Comparison of a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from localmatch.sources.schemas import TABLES


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6):
    """Same rows (matched on ``key``) and values within ``tol``."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols), (sorted(got.columns), sorted(cols))
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    assert len(g) == len(got), "repeated keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (
        f"{len(missing)} missing e.g. {list(missing)[:3]}; {len(extra)} extra e.g. {list(extra)[:3]}"
    )
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in cols:
            if not _same(_norm(gr[c]), _norm(er[c]), tol):
                bad.append((k, c, gr[c], er[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
