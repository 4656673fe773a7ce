"""Per-group ordered lists and pair support (market baskets).

``ordered_list`` collects (order key, value) structs and sorts them by key, so
the list follows an explicit row order and keeps repeats and null values;
``collect_list`` alone has no defined order and drops nulls. One group's list
lands in one row, so it suits groups of bounded size such as order lines.

``pair_support`` counts, for each unordered pair of different items, the
baskets holding both. Baskets are first reduced to their distinct items, and
items seen in fewer than ``min_count`` baskets are dropped before pairing
(no pair can be more frequent than either of its items), so the pairing join
only sees items that can reach the threshold. Pairs are then counted with a
map-side combine. A basket with n distinct items yields n(n-1)/2 pairs; one of
more than ``CHUNK_ITEMS`` is cut into chunks, and each pair of chunks is joined
under a key of its own, so its pairs are made by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CHUNK_ITEMS = 2000


def ordered_list(
    df: DataFrame, groups: Sequence[str], order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """One row per group with ``out_col`` = values sorted by ``order_col``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"), F.col(value_col).alias("v"))))
    return df.groupBy(*groups).agg(F.transform(pairs, lambda s: s["v"]).alias(out_col))


def pair_support(df: DataFrame, basket: str, item: str, min_count: int = 2) -> DataFrame:
    """Rows (item_a < item_b, orders, support) for pairs in at least ``min_count`` baskets.

    support = orders / distinct non-null baskets of ``df``.
    """
    members = df.where(F.col(item).isNotNull()).select(basket, item).distinct()
    frequent = (
        members.groupBy(item).agg(F.count(F.lit(1)).alias("_baskets")).where(F.col("_baskets") >= min_count)
    )
    kept = members.join(frequent.select(item), item, "left_semi")
    chunks = F.ceil(F.count(F.lit(1)) / CHUNK_ITEMS)
    large = kept.groupBy(basket).agg(chunks.alias("_chunks")).where(F.col("_chunks") > 1)
    parts = F.coalesce(F.col("_chunks"), F.lit(1))
    cut = kept.join(large, basket, "left").select(
        F.col(basket).alias("_b"),
        F.col(item).alias("_item"),
        F.pmod(F.xxhash64(item), parts).alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("_other"),
    )
    a, b = cut.toDF("_b", "item_a", "_i", "_j"), cut.toDF("_b", "item_b", "_j", "_i")
    pairs = (
        a.join(b, ["_b", "_i", "_j"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_count)
    )
    # The number of baskets is a scalar subquery: computed once, no join.
    total = df.agg(F.count_distinct(basket)).scalar()
    return pairs.select(
        "item_a",
        "item_b",
        F.col("orders").cast("bigint").alias("orders"),
        F.try_divide(F.col("orders").cast("double"), total.cast("double")).alias("support"),
    )


def pair_lift(df: DataFrame, basket: str, item: str, min_count: int = 2) -> DataFrame:
    """``pair_support`` plus each item's basket count, both confidences and the lift.

    confidence_ab = baskets with both / baskets with item_a; lift = support of
    the pair / (support of item_a x support of item_b).
    """
    pairs = pair_support(df, basket, item, min_count)
    counts = df.where(F.col(item).isNotNull()).select(basket, item).distinct().groupBy(item).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = df.agg(F.count_distinct(basket)).scalar().cast("double")
    a = counts.select(F.col(item).alias("item_a"), F.col("_n").alias("orders_a"))
    b = counts.select(F.col(item).alias("item_b"), F.col("_n").alias("orders_b"))
    both = pairs.join(a, "item_a").join(b, "item_b")
    sa = F.col("orders_a").cast("double") / total
    sb = F.col("orders_b").cast("double") / total
    return both.select(
        "item_a", "item_b", "orders",
        F.col("orders_a").cast("bigint").alias("orders_a"),
        F.col("orders_b").cast("bigint").alias("orders_b"),
        "support",
        (F.col("orders").cast("double") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("orders").cast("double") / F.col("orders_b")).alias("confidence_ba"),
        F.try_divide(F.col("support"), sa * sb).alias("lift"),
    )
