"""Numeric expressions: half-even rounding and order-independent sums.

Floating sums depend on the order rows are added in, which changes with
partitioning. ``exact_sum`` and ``exact_mean`` add the values as decimals, so
the result is the same however the data is split, and cast to double last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when floating values are summed as decimals.
SUM_SCALE = 6
_DECIMAL = f"decimal(38,{SUM_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even on the scaled value.

    ``rint(c * 10^p) / 10^p``: 0.125 gives 0.12 and 1.015 gives 1.01 (its
    scaled value is just below the half), as a half-even rounding of the
    scaled double does. Spark's ``round`` rounds halves up, and ``bround``
    rounds the decimal expansion, giving 1.02.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Sum of a floating column, added as decimals; null when no value."""
    return F.sum(_col(c).cast(_DECIMAL)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a floating column from its exact sum; null when no value."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """num / den * 100, unrounded; null when den is 0."""
    return ratio(num, den) * F.lit(100.0)


def percent_label(pct: Column) -> Column:
    """One-decimal percent text, halves to even: 6.25 gives '6.2%'."""
    return F.format_string("%.1f%%", F.rint(pct * F.lit(10.0)) / F.lit(10.0))
