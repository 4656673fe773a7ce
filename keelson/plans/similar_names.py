"""Customer and product names so alike that one may be a misspelling of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import strip_space
from keelson.operators.similar_text import similar_pairs
from keelson.sources import read_table

KINDS = {"customer": "customer_name", "product": "product_name"}


def similar_names(lines: DataFrame, column: str, max_edits: int = 2) -> DataFrame:
    """Pairs of different stored names within ``max_edits`` edits, case and extra white space aside.

    Each pair comes with the number of lines that hold either name. Names that
    differ in case or white space alone have 0 edits.
    """
    names = lines.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("lines"))
    plain = F.lower(F.regexp_replace(strip_space(F.col("name")), r"(?U)\s+", " "))
    names = names.withColumn("plain", plain)
    same = names.select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("edits")).distinct()
    pairs = similar_pairs(names, "plain", max_edits).union(same)
    sides = [names.select(F.col("plain").alias(p), F.col("name").alias(f"name_{p}"), F.col("lines").alias(f"lines_{p}")) for p in "ab"]
    found = pairs.join(sides[0], "a").join(sides[1], "b").where("a <> b or name_a < name_b")
    first, second = (F.struct(F.col(f"name_{p}").alias("name"), F.col(f"lines_{p}").alias("lines")) for p in "ab")
    in_order = F.col("name_a") < F.col("name_b")
    low, high = F.when(in_order, first).otherwise(second), F.when(in_order, second).otherwise(first)
    return found.select(
        low["name"].alias("name_a"), high["name"].alias("name_b"), "edits",
        low["lines"].alias("lines_a"), high["lines"].alias("lines_b"),
    )


def run_similar_names(spark: SparkSession, root: str) -> DataFrame:
    """Similar names of each kind of the store's order lines."""
    lines = read_table(spark, root, "store_orders")
    parts = [similar_names(lines, column).select(F.lit(kind).alias("kind"), "*") for kind, column in KINDS.items()]
    return parts[0].union(parts[1])

