"""Distribution and regression statistics.

Exact quantiles are computed from a value histogram: rows are first counted per
(group, value) with a map-side combine, so the shuffle carries one row per
distinct value rather than one per input row, and ``ranks`` then gives each value
its place without gathering a group in one task. Box statistics are for measures
with few distinct values, such as minutes: a task holds those of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ranks import quantile, with_rows_below

BOX_PROBS = (0.25, 0.5, 0.75)


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows per (group, non-null value), in column ``_n``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _weighted_percentiles(value: str, probs: Sequence[float]) -> Column:
    return F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), F.col("_n"))


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: ``values`` (non-null count) and exact, linearly interpolated quantiles."""
    return quantiles_from_histogram(value_histogram(df, groups, value), groups, value, probs, names)


def quantiles_from_histogram(
    hist: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """``exact_quantiles`` from the rows ``_n`` of each (group, non-null value)."""
    placed = with_rows_below(hist, groups, value)
    return placed.groupBy(*groups).agg(
        F.sum("_n").cast("bigint").alias("values"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        *[quantile(value, p).alias(n) for n, p in zip(names, probs, strict=True)],
    )


def box_stats(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: values, q1, median, q3, whiskers and outlier count.

    Whiskers are the furthest values within 1.5 IQR of the box; outliers are
    values outside the whiskers. Groups with no value are left out.
    """
    return box_stats_from_histogram(value_histogram(df, groups, value), groups, value)


def box_stats_from_histogram(hist: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``box_stats`` over a histogram of (groups, value, ``_n`` = rows).

    The quartile window spans one group's histogram, so a task holds that
    group's distinct values, however many rows the group has.
    """
    by_group = Window.partitionBy(*groups)
    with_q = hist.withColumn("_q", _weighted_percentiles(value, BOX_PROBS).over(by_group))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo = q1 - (q3 - q1) * 1.5
    hi = q3 + (q3 - q1) * 1.5
    v = F.col(value)
    return with_q.groupBy(*groups).agg(
        F.sum("_n").cast("bigint").alias("values"),
        F.first(q1).alias("q1"),
        F.first(med).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("outliers"),
    )


def approx_quantiles_long(
    df: DataFrame,
    groups: Sequence[str],
    measures: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per (group, measure, p) with an approximate quantile ``value``.

    ``percentile_approx`` keeps a fixed-size sketch per group and returns values
    present in the data; its rank error is at most n / ``accuracy``.
    """
    sketches = df.groupBy(*groups).agg(*[F.percentile_approx(m, [float(p) for p in probs], accuracy).alias(m) for m in measures])
    listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("found")) for m in measures])
    asked = F.array(*[F.lit(float(p)) for p in probs])
    return (
        sketches.select(*groups, F.inline(listed))
        .where(F.col("found").isNotNull())
        .select(*groups, "measure", F.inline(F.arrays_zip(asked.alias("p"), F.col("found").alias("value"))).alias("p", "value"))
    )


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of y on x: n, slope, intercept, r2 and standard errors.

    r2 is null when x or y is constant; standard errors use n - 2 degrees of
    freedom and are null when n < 3.
    """
    s = df.agg(
        F.regr_count(y, x).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("xbar"),
    )
    n = F.col("n").cast("double")
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    sse = F.greatest(syy - F.try_divide(sxy * sxy, sxx), F.lit(0.0))
    s2 = F.when(F.col("n") >= 3, sse / (n - 2.0))
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(sxx > 0, F.col("slope")).alias("slope"),
        F.when(sxx > 0, F.col("intercept")).alias("intercept"),
        F.when((sxx > 0) & (syy > 0), (sxy * sxy) / (sxx * syy)).alias("r2"),
        F.when(sxx > 0, F.sqrt(s2 / sxx)).alias("slope_se"),
        F.when(sxx > 0, F.sqrt(s2 * (F.lit(1.0) / n + F.col("xbar") * F.col("xbar") / sxx))).alias(
            "intercept_se"
        ),
    )
