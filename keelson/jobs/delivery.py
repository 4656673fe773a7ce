"""Delivery load job: validate, quarantine, standardise and keep each order's newest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import clean_label, yes_no_flag
from keelson.jobs.common import LoadReport, count_rows, first_failure, quarantine, write_table
from keelson.operators.dedupe import keep_latest
from keelson.plans.sqltext import clean_sql, strip_sql
from keelson.session import run_dir
from keelson.sources import read_table

OUTPUT_COLUMNS = [
    "order_id", "customer_id", "platform", "product_category", "ordered_at", "delivery_minutes",
    "order_value", "customer_feedback", "service_rating", "is_delayed", "refund_requested", "ingested_at",
]


def validate(orders: DataFrame) -> DataFrame:
    """Rows tagged with the first broken rule in ``reason``."""
    rating = F.col("service_rating")
    return orders.withColumn(
        "reason",
        first_failure(
            [
                (F.col("order_id").isNull(), "order_id is null"),
                (F.col("ingested_at").isNull(), "ingested_at is null"),
                (F.col("delivery_minutes") < 0, "delivery_minutes is negative"),
                (F.col("order_value") < 0, "order_value is negative"),
                (rating.isNotNull() & ~rating.between(1, 5), "service_rating outside 1..5"),
            ]
        ),
    )


def clean_orders(valid: DataFrame) -> DataFrame:
    """Newest record per order with labels cleaned and Yes/No flags as booleans."""
    newest = keep_latest(valid, ["order_id"], "ingested_at")
    return newest.select(
        "order_id", "customer_id",
        clean_label("platform").alias("platform"),
        clean_label("product_category").alias("product_category"),
        "ordered_at", "delivery_minutes", "order_value", "customer_feedback", "service_rating",
        yes_no_flag("delivery_delay").alias("is_delayed"),
        yes_no_flag("refund_requested").alias("refund_requested"),
        "ingested_at",
    )


def load(spark: SparkSession, root: str, out: str) -> LoadReport:
    tagged = validate(read_table(spark, root, "delivery_orders"))
    table, bad = f"{out}/orders", f"{out}/quarantine"
    quarantine(tagged, bad)
    good = clean_orders(tagged.where(F.col("reason").isNull()).drop("reason"))
    write_table(good, table)
    read = count_rows(spark, f"{root.rstrip('/')}/delivery_orders.parquet")
    return LoadReport(read, count_rows(spark, bad), count_rows(spark, table), table, bad, good.schema)


def run_clean_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = load(spark, root, out or run_dir(spark, "delivery_clean_orders"))
    return spark.read.parquet(report.output).select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB)
CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, {clean_sql('platform')} AS platform, {clean_sql('product_category')} AS product_category,
  ordered_at, delivery_minutes, order_value, customer_feedback, service_rating,
  CASE lower({strip_sql('delivery_delay')}) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_delayed,
  CASE lower({strip_sql('refund_requested')}) WHEN 'yes' THEN true WHEN 'no' THEN false END AS refund_requested,
  ingested_at
FROM delivery_orders
WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL AND coalesce(delivery_minutes >= 0, true)
  AND coalesce(order_value >= 0, true) AND coalesce(service_rating BETWEEN 1 AND 5, true)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""
