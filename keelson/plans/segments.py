"""Store customers scored by how recently, how often and for how much they order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import exact_sum, parse_date
from keelson.operators.ranks import with_rows_below
from keelson.plans.store import DAY_FIRST
from keelson.sources import read_table

MEASURES = {"recency_score": "last_order", "frequency_score": "orders", "value_score": "sales"}


def customer_segments(orders: DataFrame, levels: int = 5) -> DataFrame:
    """One row per customer with a readable order date: measures, their scores from 1 to ``levels`` and all scores as text."""
    customers = (
        orders.withColumn("order_day", parse_date("order_date", DAY_FIRST))
        .where("order_day is not null and customer_id is not null")
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_day").alias("last_order"), exact_sum("sales").alias("sales"))
        .groupBy("customer_id")
        .agg(
            F.max("last_order").alias("last_order"),
            F.count("order_id").alias("orders"),
            F.round(F.coalesce(exact_sum("sales"), F.lit(0.0)), 4).alias("sales"),
        )
    )
    # All measures are ranked in one pass, as numbers: dates by their day.
    numbers = {score: F.unix_date(c) if c == "last_order" else F.col(c) for score, c in MEASURES.items()}
    listed = F.array(*[F.struct(F.lit(score).alias("score"), n.cast("double").alias("number")) for score, n in numbers.items()])
    measured = customers.select("*", F.inline(listed))
    counts = measured.groupBy("score", "number").agg(F.count(F.lit(1)).alias("_n"))
    level = (F.lit(1) + F.floor(F.col("_below") * levels / F.col("_total"))).cast("int")
    places = with_rows_below(counts, ["score"], "number").select("score", "number", level.alias("level"))
    return (
        measured.join(places, ["score", "number"])
        .groupBy(*customers.columns)
        .agg(*[F.max(F.when(F.col("score") == score, F.col("level"))).alias(score) for score in MEASURES])
        .select("*", F.concat(*MEASURES).alias("segment"))
    )


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(read_table(spark, root, "store_orders"))


# Reference SQL (DuckDB)
CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT customer_id, max(d) AS last_order, count(DISTINCT order_id) AS orders,
             round(CAST(sum(CAST(sales AS DECIMAL(38,6))) AS DOUBLE), 4) AS sales
           FROM (SELECT *, try_strptime(order_date, '%d/%m/%Y')::DATE AS d FROM store_orders)
           WHERE d IS NOT NULL GROUP BY customer_id),
r AS (SELECT *, (SELECT count(*) FROM c) AS n, rank() OVER (ORDER BY last_order) - 1 AS a,
        rank() OVER (ORDER BY orders) - 1 AS b, rank() OVER (ORDER BY sales) - 1 AS v FROM c)
SELECT customer_id, last_order, orders, sales, (1 + 5 * a // n)::INT AS recency_score, (1 + 5 * b // n)::INT AS frequency_score,
  (1 + 5 * v // n)::INT AS value_score, concat(1 + 5 * a // n, 1 + 5 * b // n, 1 + 5 * v // n) AS segment
FROM r
"""
