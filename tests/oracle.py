"""Compare a job's DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    return v


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_matches(df, sql: str, data_dir: str) -> int:
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cols, rows = run_sql(sql, data_dir)
    exp = Counter(rows)
    assert df.columns == cols, (df.columns, cols)
    extra, missing = got - exp, exp - got
    assert not extra and not missing, f"extra={list(extra.items())[:3]} missing={list(missing.items())[:3]}"
    return sum(got.values())
