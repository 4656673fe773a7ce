"""Column expressions used across the analyses."""

from keelson.functions.dates import (
    days_between,
    elapsed_days,
    elapsed_seconds,
    micros_to_seconds,
    month_name,
    parse_date,
    parse_timestamp,
    parse_timestamp_strict,
    whole_hour,
    whole_minute,
)
from keelson.functions.numeric import (
    exact_mean,
    exact_sum,
    percent,
    percent_label,
    ratio,
    round_half_even,
)
from keelson.functions.text import (
    clean_label,
    fold_text,
    split_literal,
    strip_space,
    title_runs,
    yes_no_flag,
)

__all__ = [
    "clean_label",
    "days_between",
    "elapsed_days",
    "elapsed_seconds",
    "exact_mean",
    "exact_sum",
    "fold_text",
    "micros_to_seconds",
    "month_name",
    "parse_date",
    "parse_timestamp",
    "parse_timestamp_strict",
    "percent",
    "percent_label",
    "ratio",
    "round_half_even",
    "split_literal",
    "strip_space",
    "title_runs",
    "yes_no_flag",
    "whole_hour",
    "whole_minute",
]
