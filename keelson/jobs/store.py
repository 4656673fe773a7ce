"""Store load job: parse day-first dates, quarantine bad lines, write the dated table by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import LoadReport, count_rows, first_failure, quarantine, read_output, write_table
from keelson.plans.store import DAY_FIRST, date_features
from keelson.session import run_dir
from keelson.sources import read_table
from keelson.sources.schemas import STORE_ORDERS

OUTPUT_COLUMNS = [f.name for f in STORE_ORDERS.fields] + [
    "order_day", "ship_day", "delivery_days", "order_year", "order_month",
]


def validate(lines: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    dated = date_features(lines, fmt)
    return dated.withColumn(
        "reason",
        first_failure(
            [
                (F.col("order_day").isNull(), "order_date does not parse day-first"),
                (F.col("ship_day").isNull(), "ship_date does not parse day-first"),
                (~F.coalesce(F.col("quantity") > 0, F.lit(False)), "quantity is not positive"),
            ]
        ),
    )


def load(spark: SparkSession, root: str, out: str) -> LoadReport:
    tagged = validate(read_table(spark, root, "store_orders"))
    table, bad = f"{out}/orders", f"{out}/quarantine"
    quarantine(tagged.select(*[f.name for f in STORE_ORDERS.fields], "reason"), bad)
    good = tagged.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)
    write_table(good, table, ["order_year"])
    read = count_rows(spark, f"{root.rstrip('/')}/store_orders.parquet")
    return LoadReport(read, count_rows(spark, bad), count_rows(spark, table, good.schema), table, bad, good.schema)


def run_load_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = load(spark, root, out or run_dir(spark, "store_load_orders"))
    return read_output(spark, report)


# Reference SQL (DuckDB)
LOAD_ORDERS_SQL = """
SELECT * EXCLUDE (od, sd), od AS order_day, sd AS ship_day, (sd - od)::BIGINT AS delivery_days,
  year(od)::INTEGER AS order_year, month(od)::INTEGER AS order_month
FROM (SELECT *, try_strptime(order_date, '%d/%m/%Y')::DATE AS od, try_strptime(ship_date, '%d/%m/%Y')::DATE AS sd
      FROM store_orders)
WHERE od IS NOT NULL AND sd IS NOT NULL AND quantity > 0
"""
