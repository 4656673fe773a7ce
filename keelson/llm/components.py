"""Connected components of a large undirected graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node it touches."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    low = edges.union(back).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return back.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    rest = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has a link to another node.

    ``links`` holds columns a and b; repeats, either order and self-links are
    allowed, and links with a null end are ignored. component is the smallest
    node reachable; it has a row of its own only as a component, not as a node.
    Minima are combined before each shuffle, so a node with very many links
    costs no task more than a join partition, which adaptive execution splits.
    Every round is checkpointed to the shared folder, so a lost executor
    repeats one round at most.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
