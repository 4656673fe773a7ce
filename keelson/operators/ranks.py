"""Exact ranks and quantiles of any number of distinct values, without gathering a group in one task.

Values are first counted, then cut into slices at approximate quantiles. The rows
of each slice are counted, which tells every slice how many rows lie below it, and
inside a slice a running count gives each value its exact place. The approximate
cuts decide only how even the slices are; the ranks are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 100


def with_rows_below(hist: DataFrame, groups: Sequence[str], value: str, slices: int = SLICES) -> DataFrame:
    """A histogram (groups, value, ``_n`` rows) with ``_below``, the group's rows of lower value, and ``_total``.

    Null groups are equal to each other. Values must not be null.
    """
    cuts = hist.groupBy(*groups).agg(
        F.struct(
            F.percentile_approx(value, [i / slices for i in range(1, slices)], 100 * slices).alias("cuts"),
            F.sum("_n").alias("total"),
        ).alias("_group")
    )
    grouped = _join_groups(hist, cuts, groups) if groups else hist.withColumn("_group", cuts.scalar())
    in_slice = F.size(F.filter("_group.cuts", lambda cut: cut < F.col(value)))
    sliced = grouped.withColumns({"_slice": in_slice, "_total": F.col("_group.total")}).drop("_group")
    by_slice = Window.partitionBy(*groups).orderBy("_slice")
    sizes = (
        sliced.groupBy(*groups, "_slice")
        .agg(F.sum("_n").alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(by_slice) - F.col("_rows"))
        .drop("_rows")
    )
    in_order = Window.partitionBy(*groups, "_slice").orderBy(value)
    placed = sliced.withColumn("_inside", F.sum("_n").over(in_order) - F.col("_n"))
    return (
        _join_groups(placed, sizes, [*groups, "_slice"])
        .withColumn("_below", F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside", "_slice")
    )


def quantile(value: str, p: float) -> Column:
    """Aggregate over ``with_rows_below``: the exact quantile, linear between the two nearest rows."""
    at = (F.col("_total") - 1) * F.lit(float(p))

    def row(number: Column) -> Column:
        here = (F.col("_below") <= number) & (number < F.col("_below") + F.col("_n"))
        return F.max(F.when(here, F.col(value))).cast("double")

    low, high = row(F.floor(at)), row(F.ceil(at))
    return low + (high - low) * F.max(at - F.floor(at))


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` with nulls equal, keeping the left side's key columns."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same).drop(*[f"_right_{k}" for k in keys])
