"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "delivery_orders model_orders store_orders films race_events race_laps "
    "car_samples car_positions catalog_responses race_results "
    "race_weather race_track_status race_control_messages events"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None or v is pd.NaT:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "null"
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    try:
        if pd.isna(v):
            return "null"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _canon(v.item())
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_canon(x) for x in rec))
    return sorted(out)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([list(r) for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf)


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    cols, got = spark_rows(df)
    ref = duck(root).execute(sql).df()
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    want = rows_of(ref)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {bad}")
