"""Sets of three or more products that customers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources import read_table

RESULT = "products array<string>, size int, orders bigint, support double, lift double"


def product_sets(lines: DataFrame, min_orders: int = 2, smallest: int = 3) -> DataFrame:
    """Every set of at least ``smallest`` product names found together in at least ``min_orders`` orders.

    Rows hold the names in order, the orders that contain them all, their share
    of all orders, and the lift: that share over what independent purchases
    would give. Frequent-pattern trees are grown per group of products, so no
    task sees all orders. An order's sets grow as two to the power of the
    products it shares with others, and all of them are returned.
    """
    spark = lines.sparkSession
    orders = lines.agg(F.count_distinct("order_id")).first()[0]
    if not orders:
        return spark.createDataFrame([], RESULT)
    baskets = lines.where("order_id is not null").groupBy("order_id").agg(F.collect_set("product_name").alias("items"))
    # Half an order below the threshold, so that rounding of the share cannot raise it.
    frequent = FPGrowth(minSupport=max(min_orders - 0.5, 0) / orders).fit(baskets).freqItemsets
    own = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / orders).alias("own"))
    sets = frequent.where(F.size("items") >= smallest).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    by_name = F.array_sort(F.collect_list(F.struct("item", "own")))
    expected = F.aggregate(by_name, F.lit(1.0), lambda product, x: product * x["own"])
    support = F.col("orders") / F.lit(orders)
    return (
        sets.withColumn("item", F.explode("products"))
        .join(own, "item")
        .groupBy("products", "orders")
        .agg(expected.alias("expected"))
        .select("products", F.size("products").alias("size"), "orders", support.alias("support"), (support / F.col("expected")).alias("lift"))
    )


def run_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return product_sets(read_table(spark, root, "store_orders"))


# Reference SQL (DuckDB) for the sets of exactly three products
TRIPLES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_name AS p FROM store_orders),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM store_orders),
s AS (SELECT p, count(*) / any_value(n.n) AS own FROM b, n GROUP BY p),
t AS (SELECT x.p AS p, y.p AS q, z.p AS r, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p JOIN b z ON y.order_id = z.order_id AND y.p < z.p
      GROUP BY ALL HAVING count(*) >= 2)
SELECT [t.p, t.q, t.r] AS products, 3::INTEGER AS size, orders, orders / n.n AS support,
  orders / n.n / (u.own * v.own * w.own) AS lift
FROM t, n JOIN s u ON u.p = t.p JOIN s v ON v.p = t.q JOIN s w ON w.p = t.r
"""
