"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["service_requests", "game_log", "person_codes", "soccer_matches", "soccer_teams",
          "ab_exposures", "ab_countries", "survey_responses", "appointments", "messages",
          "liked_videos", "track_catalog"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import numpy as np
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB's frames hold dates as timestamps
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        v = v.item()
    if v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    frame = frame[list(columns)]
    out = [tuple(_norm(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, sql: str, data_dir: str):
    expected = duck(sql, data_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, got.columns), rows_of(expected, expected.columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def assert_within_rank_error(sorted_values, q, p, tolerance=0.01):
    """q is an actual value lying between the values at the ranks
    (n - 1) p -/+ tolerance * n, rounded outwards."""
    import numpy as np
    n = len(sorted_values)
    target = (n - 1) * p
    lo = max(0, int(np.floor(target - tolerance * n)))
    hi = min(n - 1, int(np.ceil(target + tolerance * n)))
    assert q in set(sorted_values.tolist()), q
    assert sorted_values[lo] <= q <= sorted_values[hi], (q, sorted_values[lo], sorted_values[hi])
