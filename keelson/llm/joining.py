"""Join long rows to short lists of keys without moving the long rows, and name columns for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few dozen bytes; with their hash table at most some 100 MB in an executor.
BROADCAST_ROWS = 1_000_000


def key_list(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``keys`` computed once; sent to every executor if it has at most ``limit`` rows, else joined by a shuffle."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= limit else keys


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
