"""Comparison helpers: run a SQL statement in DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "user_events", "event_messages", "feature_log", "online_entries", "lookup_requests", "feature_definitions",
    "registration_calls", "snapshot_features", "drift_reports", "model_runs", "model_promotions", "retraining_logs",
)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return _naive(con.sql(sql).df())


def _naive(df: pd.DataFrame) -> pd.DataFrame:
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def assert_same(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9):
    """Compare a Spark result with an expected frame on ``key`` columns, floats within ``tol``."""
    got = _naive(spark_df.toPandas())
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    key = list(key)
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    problems = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), expected[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
            else:
                ok = a == b
            if not ok:
                problems.append((c, i, a, b))
                break
    assert not problems, problems[:10]
