"""Set operations and column-list checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame], branch_col: str | None = None) -> DataFrame:
    """Rows of every frame, matched by column name; repeats kept.

    With ``branch_col`` each row carries the 0-based position of its frame in
    ``frames``, so the argument order can be restored by sorting on it.
    Prefer one ``isin`` filter to a union of filters over the same table: a
    union scans the table once per branch.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    tagged = [f.withColumn(branch_col, F.lit(i)) if branch_col else f for i, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f)
    return out


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``, failing on a name the frame does not have (Spark ignores those)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the frame: {missing}")
    return df.drop(*columns)
