"""Sales load job: validate order lines, quarantine bad ones, enrich and write by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import month_name, parse_timestamp
from keelson.jobs.common import LoadReport, count_rows, first_failure, quarantine, read_output, write_table
from keelson.session import run_dir
from keelson.sources import read_table

ORDER_FORMAT = "M/d/yyyy H:mm"
OUTPUT_COLUMNS = [
    "order_number", "order_line_number", "quantity_ordered", "price_each", "sales", "order_date",
    "status", "qtr_id", "month_id", "year_id", "product_line", "msrp", "product_code",
    "customer_name", "city", "state", "country", "territory", "deal_size", "total_price",
    "order_ts", "month_name",
]


def validate(lines: DataFrame, fmt: str = ORDER_FORMAT) -> DataFrame:
    ts = parse_timestamp("order_date", fmt)
    return lines.withColumn("order_ts", ts).withColumn(
        "reason",
        first_failure(
            [
                (F.col("order_number").isNull(), "order_number is null"),
                (F.col("order_line_number").isNull(), "order_line_number is null"),
                (~F.coalesce(F.col("quantity_ordered") > 0, F.lit(False)), "quantity_ordered is not positive"),
                (F.col("order_ts").isNull(), "order_date does not parse"),
            ]
        ),
    )


def enrich(valid: DataFrame) -> DataFrame:
    return valid.withColumns(
        {"total_price": F.col("quantity_ordered") * F.col("price_each"), "month_name": month_name("order_ts")}
    ).select(*OUTPUT_COLUMNS)


def load(spark: SparkSession, root: str, out: str) -> LoadReport:
    tagged = validate(read_table(spark, root, "model_orders"))
    table, bad = f"{out}/orders", f"{out}/quarantine"
    quarantine(tagged.drop("order_ts"), bad)
    good = enrich(tagged.where(F.col("reason").isNull()))
    write_table(good, table, ["year_id"])
    read = count_rows(spark, f"{root.rstrip('/')}/model_orders.parquet")
    return LoadReport(read, count_rows(spark, bad), count_rows(spark, table, good.schema), table, bad, good.schema)


def run_load_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = load(spark, root, out or run_dir(spark, "sales_load_orders"))
    return read_output(spark, report)


# Reference SQL (DuckDB)
LOAD_ORDERS_SQL = """
SELECT order_number, order_line_number, quantity_ordered, price_each, sales, order_date, status, qtr_id,
  month_id, year_id, product_line, msrp, product_code, customer_name, city, state, country, territory,
  deal_size, quantity_ordered * price_each AS total_price, ts AS order_ts, strftime(ts, '%B') AS month_name
FROM (SELECT *, try_strptime(order_date, '%m/%d/%Y %H:%M') AS ts FROM model_orders)
WHERE order_number IS NOT NULL AND order_line_number IS NOT NULL AND quantity_ordered > 0 AND ts IS NOT NULL
"""
