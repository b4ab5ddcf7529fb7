"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "snapshot_messages", "video_payloads", "channel_payloads", "search_phrases", "tracked_videos",
    "video_stats", "channel_stats", "sync_documents", "index_documents",
]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 6), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def same_multiset(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)):
                if not math.isclose(va, float(vb), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {rb}"
            elif isinstance(vb, float) and isinstance(va, int):
                if not math.isclose(float(va), vb, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""


def assert_matches(spark_df, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(duckdb_frame(data_dir, sql), cols)
    ok, why = same_multiset(got, want)
    assert ok, why
