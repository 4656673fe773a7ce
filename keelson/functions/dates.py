"""Date and duration expressions with explicit formats.

Parsing always takes a pattern: guessing formats gives different answers by
library version. ``parse_date`` yields null on text that does not match;
``parse_timestamp_strict`` fails the job, as the order-date stage requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "d/M/yyyy"
MONTH_FIRST_CLOCK = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = DAY_FIRST) -> Column:
    """Date parsed with ``fmt``; null when the text does not match."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def parse_timestamp(c: Column | str, fmt: str = MONTH_FIRST_CLOCK) -> Column:
    """Zone-less timestamp parsed with ``fmt``; null when the text does not match."""
    text = _col(c)
    # The zone-less parse takes the clock time as written, also in an hour that the session's zone skips.
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_timestamp_strict(c: Column | str, fmt: str = MONTH_FIRST_CLOCK) -> Column:
    """Zone-less timestamp parsed with ``fmt``; text that does not match fails the query."""
    text, parsed = _col(c), parse_timestamp(c, fmt)
    message = F.concat(F.lit(f"not a time of format {fmt}: "), text)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def month_name(c: Column | str) -> Column:
    """Full English month name, such as 'February'."""
    return F.date_format(_col(c), "MMMM")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates); null if either is null."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed between two timestamps, floored (23 hours gives 0, -1 hour gives -1).

    ``datediff`` counts midnights crossed and ``timestampdiff`` rounds toward
    zero; this floors the exact difference.
    """
    return F.floor(elapsed_seconds(start, end) / 86_400).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds between two zone-less timestamps, by the clock and not by the session's time zone."""
    span = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    return span.cast("interval second").cast("decimal(18,6)")


def whole_minute(c: Column | str) -> Column:
    """A zone-less timestamp truncated to the minute."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.minute(t), F.lit(0))


def whole_hour(c: Column | str) -> Column:
    """A zone-less timestamp truncated to the hour."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def micros_to_seconds(c: Column | str) -> Column:
    """Microsecond counts as fractional seconds."""
    return _col(c) / F.lit(1_000_000.0)
