"""All pairs of texts within a few edits of each other, without comparing every pair.

A text cut into one segment more than edits are allowed keeps at least one
segment whole after those edits, moved by no more places than there are edits.
Each text is therefore listed under its own segments and looked up under the
pieces of itself where a similar text of nearly its length would have a segment;
only texts that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, number: Column, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a text of ``length``; the last ones take what does not divide."""
    base, longer = F.floor(length / segments).cast("int"), (length % segments).cast("int")
    extra = F.greatest(number - (segments - longer), F.lit(0))
    return number * base + extra, base + F.when(number >= segments - longer, 1).otherwise(0)


def similar_pairs(texts: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Rows (a, b, edits) for all pairs a < b of different texts within ``max_edits`` inserted, deleted or replaced characters."""
    known = texts.select(F.col(text).alias("t")).where("t is not null").distinct()
    numbers = F.sequence(F.lit(0), F.lit(max_edits))

    def own(i: Column) -> Column:
        start, size = _segment(F.length("t"), i, max_edits + 1)
        return F.struct(F.length("t").alias("length"), i.alias("i"), F.substring(F.col("t"), start + 1, size).alias("piece"))

    def looked_up(shorter: Column) -> Column:
        length = F.length("t") - shorter

        def of_segment(i: Column) -> Column:
            start, size = _segment(length, i, max_edits + 1)
            places = F.sequence(F.greatest(start - max_edits, F.lit(0)), start + max_edits)
            return F.transform(places, lambda at: F.struct(length.alias("length"), i.alias("i"), F.substring(F.col("t"), at + 1, size).alias("piece")))

        return F.flatten(F.transform(numbers, of_segment))

    listed = known.select(F.col("t").alias("short"), F.explode(F.transform(numbers, own)).alias("key"))
    asked = known.select(F.col("t").alias("long"), F.explode(F.array_distinct(F.flatten(F.transform(numbers, looked_up)))).alias("key"))
    return (
        asked.join(listed, "key")
        .where("short <> long")
        .select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"))
        .distinct()
        .withColumn("edits", F.levenshtein("a", "b", max_edits))
        .where("edits >= 0")
    )
