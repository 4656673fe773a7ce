"""Retention of delivery customers by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.sources import read_table


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, their share, orders and value.

    Each order counts once, by its newest record. All steps combine rows before
    they are shuffled, so a customer with very many orders is no burden.
    """
    newest = F.max_by(F.struct("customer_id", "ordered_at", "order_value"), "ingested_at")
    month = F.trunc(F.col("o.ordered_at").cast("date"), "month")
    monthly = (
        orders.groupBy("order_id")
        .agg(newest.alias("o"))
        .groupBy("o.customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("o.order_value").alias("order_value"))
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (
        monthly.join(first, "customer_id")
        .groupBy("cohort", since.cast("int").alias("month_number"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("order_value"), F.lit(0)).cast("bigint").alias("order_value"),
        )
        .withColumn("cohort_size", size)
        .select(
            "cohort", "month_number", "cohort_size", "customers",
            (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "order_value",
        )
    )


def run_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(read_table(spark, root, "delivery_orders"))


# Reference SQL (DuckDB)
CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT *, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_id))::DATE AS cohort FROM o),
s AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, ordered_at)::INTEGER AS month_number, any_value(n)::BIGINT AS cohort_size,
  count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT customer_id) / any_value(n) AS retention,
  count(*)::BIGINT AS orders, coalesce(sum(order_value), 0)::BIGINT AS order_value
FROM c JOIN s USING (cohort) GROUP BY cohort, date_diff('month', cohort, ordered_at)
"""
