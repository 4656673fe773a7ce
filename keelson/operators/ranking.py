"""Sorting, top-k and ranking.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by one small merge (``TakeOrderedAndProject``); nothing is fully
sorted. A per-group top-k is ``row_number() <= k`` over the group, which Spark
limits before the shuffle. Callers pass a total order so ties are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows by ``order`` (all rows when ``k`` is None)."""
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)


def top_k_ranked(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``top_k`` plus a 1-based ``rank_col`` in that order.

    The rank is numbered over the k surviving rows only, so the single-partition
    window touches k rows, not the table; an unbounded k would put every row in
    one task, so k is required.
    """
    if k is None or k < 0:
        raise ValueError("top_k_ranked needs a non-negative k")
    head = top_k(df, k, order)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    k: int | None,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order``, with the rank in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def first_appearance_number(
    df: DataFrame, groups: Sequence[str], item: str, first_seen: Column, col: str = "number"
) -> DataFrame:
    """Each distinct ``item`` of a group numbered from 1 by when it first appears."""
    firsts = df.groupBy(*groups, item).agg(first_seen.alias("_first"))
    w = Window.partitionBy(*groups).orderBy(F.col("_first").asc_nulls_last(), F.col(item))
    return firsts.withColumn(col, F.row_number().over(w)).drop("_first")


def sort_spec(keys: Sequence[tuple[str, bool]], reverse: bool = False) -> list[Column]:
    """Sort columns from (name, ascending) pairs, nulls last; ``reverse`` flips all of it."""
    out = []
    for name, ascending in keys:
        c = F.col(name)
        if ascending != reverse:
            out.append(c.asc_nulls_first() if reverse else c.asc_nulls_last())
        else:
            out.append(c.desc_nulls_first() if reverse else c.desc_nulls_last())
    return out


def last_k(df: DataFrame, k: int, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """The last ``k`` rows in the order given by (name, ascending) pairs, in that order.

    Sorting in reverse and taking the first k keeps the work a per-partition
    top-k; ``DataFrame.tail`` would bring rows to the driver instead.
    """
    return df.orderBy(*sort_spec(keys, reverse=True)).limit(k).orderBy(*sort_spec(keys))
