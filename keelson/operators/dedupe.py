"""Keep-one-row-per-key and exact-repeat operators.

``keep_first`` ranks rows inside each key with ``row_number``; Spark plans it
with a group limit on both sides of the shuffle, so each key ships at most
one candidate row per input partition. Row order is always explicit: Spark
tables have no file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give a total order for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_keep_rank", F.row_number().over(w))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], newest: str, tiebreak: Sequence[Column] = ()
) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``newest`` value."""
    return keep_first(df, keys, [F.col(newest).desc_nulls_last(), *tiebreak])


def distinct_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row once, with how many times it occurs (nulls equal nulls)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def recode(df: DataFrame, columns: Sequence[str], mapping: dict[str, str]) -> DataFrame:
    """Replace whole values of ``columns`` by ``mapping``; other values and nulls pass."""
    def one(c: str) -> Column:
        expr = None
        for old, new in mapping.items():
            cond = F.col(c) == F.lit(old)
            expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
        return expr.otherwise(F.col(c)) if expr is not None else F.col(c)

    return df.withColumns({c: one(c) for c in columns})
