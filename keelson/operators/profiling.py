"""Profiling: null counts, per-row nulls, repeated rows and column profiles.

Every statistic over many columns is computed in one aggregate, so the table
is scanned once however many columns it has; the wide single row is then
unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (NaN counts as null)."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(
        *[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)")


def row_null_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Number of null (or NaN) values among ``columns`` of each row, as int."""
    cols = list(columns) if columns is not None else df.columns
    return sum(
        (_is_missing(df, c).cast("int") for c in cols), F.lit(0)
    ).cast("int")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows`` = rows minus distinct rows (nulls equal nulls)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type, rows, nulls and unrounded percent null."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    entries = ", ".join(
        f"{i + 1}, '{c}', '{df.schema[c].dataType.simpleString()}', n{i}"
        for i, c in enumerate(cols)
    )
    long = wide.selectExpr(
        "rows", f"stack({len(cols)}, {entries}) as (position, column_name, data_type, nulls)"
    )
    return long.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        (F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")) * 100.0).alias(
            "percent_null"
        ),
    )
