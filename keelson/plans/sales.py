"""Scale-model order analyses over ``model_orders``.

Stages, each a function of the previous one:

* ``first_lines``: per order number only the line with the smallest line
  number; every later total therefore omits the other lines of an order.
* ``enriched``: plus ``total_price``, the parsed ``order_ts`` and ``month_name``.
* ``merged``: enriched, with one product line renamed into another.

Sales amounts are summed as decimals (``exact_sum``), so totals do not depend
on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import exact_mean, exact_sum, month_name, parse_timestamp_strict
from keelson.operators.dedupe import keep_first
from keelson.operators.ranking import top_k
from keelson.plans.sqltext import exact_mean_sql, exact_sum_sql
from keelson.session import run_dir
from keelson.sources import read_table
from keelson.sources.csv import read_csv, write_csv
from keelson.sources.schemas import MODEL_ORDERS

TABLE = "model_orders"
SOURCE_COLUMNS = [f.name for f in MODEL_ORDERS.fields]
ORDER_FORMAT = "M/d/yyyy H:mm"


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# --------------------------------------------------------------------------
# Stages


def first_lines(orders: DataFrame) -> DataFrame:
    """One row per order number: its line with the smallest line number."""
    return keep_first(orders, ["order_number"], [F.col("order_line_number").asc_nulls_last()])


def enrich(lines: DataFrame, fmt: str = ORDER_FORMAT) -> DataFrame:
    """Add total price, the parsed order timestamp and its full month name.

    A date text that does not match ``fmt`` fails the query.
    """
    ts = parse_timestamp_strict("order_date", fmt)
    return lines.withColumns(
        {"total_price": F.col("quantity_ordered") * F.col("price_each"), "order_ts": ts}
    ).withColumn("month_name", month_name("order_ts"))


def merge_lines(enriched: DataFrame, old: str = "Classic Cars", new: str = "Vintage Cars") -> DataFrame:
    """Rename product line ``old`` (exact text) to ``new``."""
    pl = F.col("product_line")
    return enriched.withColumn("product_line", F.when(pl == F.lit(old), F.lit(new)).otherwise(pl))


def merged_stage(orders: DataFrame) -> DataFrame:
    return merge_lines(enrich(first_lines(orders)))


# --------------------------------------------------------------------------
# Reports


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("order_number").alias("orders"))


def by_status_and_line(first: DataFrame, status: str = "Shipped", line: str = "Motorcycles") -> DataFrame:
    return first.where((F.col("status") == status) & (F.col("product_line") == line)).select(
        "order_number", "status", "product_line"
    )


def large_orders(first: DataFrame, above: float = 4000) -> DataFrame:
    return first.where(F.col("sales") > F.lit(above)).select(
        "order_number", "sales", "order_date", "product_line"
    )


def bulk_orders(first: DataFrame, year: int = 2004, above: int = 30) -> DataFrame:
    return (
        first.where((F.col("year_id") == year) & (F.col("quantity_ordered") > above))
        .select("order_number", "quantity_ordered", "year_id", "product_line")
        .orderBy("quantity_ordered", "order_number")
    )


def by_line_and_year(first: DataFrame) -> DataFrame:
    return (
        first.groupBy("product_line", "year_id")
        .agg(exact_sum("sales").alias("total_sales"))
        .orderBy("product_line", "year_id")
    )


def avg_price_by_line(first: DataFrame) -> DataFrame:
    return (
        first.groupBy("product_line")
        .agg(exact_mean("price_each").alias("avg_price"))
        .orderBy("product_line")
    )


def best_month(first: DataFrame, year: int = 2003) -> DataFrame:
    monthly = (
        first.where(F.col("year_id") == year)
        .groupBy("year_id", "month_id")
        .agg(exact_sum("sales").alias("sales"))
    )
    return top_k(monthly, 1, [F.col("sales").desc_nulls_last(), F.col("month_id")])


def earliest_orders(first: DataFrame, k: int = 5) -> DataFrame:
    """First k lines by order date *text* (alphabetical), ties by order number."""
    return top_k(first, k, [F.col("order_date").asc_nulls_last(), F.col("order_number")]).select(
        *SOURCE_COLUMNS
    )


def top_orders(first: DataFrame, k: int = 3) -> DataFrame:
    sums = first.groupBy("product_line", "order_number").agg(exact_sum("sales").alias("sales"))
    return top_k(sums, k, [F.col("sales").desc_nulls_last(), F.col("order_number"), F.col("product_line")])


def total_price(first: DataFrame) -> DataFrame:
    return first.select(
        "order_number",
        "quantity_ordered",
        "price_each",
        (F.col("quantity_ordered") * F.col("price_each")).alias("total_price"),
    )


def month_names(first: DataFrame) -> DataFrame:
    return enrich(first).select("order_number", "order_ts", "month_name")


def by_year(merged: DataFrame) -> DataFrame:
    return merged.groupBy("year_id").agg(exact_sum("sales").alias("total_sales")).orderBy("year_id")


def quarter_pivot(merged: DataFrame) -> DataFrame:
    """Product line x quarter matrix of summed sales; a quarter with no lines is null.

    Written as conditional sums over a fixed set of quarters: one aggregate,
    no pivot-value discovery job.
    """
    return merged.groupBy("product_line").agg(
        *[exact_sum(F.when(F.col("qtr_id") == q, F.col("sales"))).alias(f"q{q}") for q in (1, 2, 3, 4)]
    )


def avg_msrp_by_line(merged: DataFrame) -> DataFrame:
    return merged.groupBy("product_line").agg(F.avg("msrp").alias("avg_msrp"))


def quantity_by_line(merged: DataFrame) -> DataFrame:
    return merged.groupBy("product_line").agg(
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity")
    )


def by_quarter(merged: DataFrame, year: int = 2003) -> DataFrame:
    return (
        merged.where(F.col("year_id") == year)
        .groupBy("year_id", "qtr_id")
        .agg(exact_sum("sales").alias("sales"))
        .orderBy("qtr_id")
    )


def top_order_in_year(merged: DataFrame, year: int = 2005) -> DataFrame:
    rows = merged.where(F.col("year_id") == year).select("order_number", "sales", "year_id")
    return top_k(rows, 1, [F.col("sales").desc_nulls_last(), F.col("order_number")])


def export(merged: DataFrame, path: str) -> DataFrame:
    """Write the merged stage as headed CSV to ``path`` and read the folder back."""
    write_csv(merged, path)
    return read_csv(merged.sparkSession, path, merged.schema)


# --------------------------------------------------------------------------
# Entry points


def _first(spark: SparkSession, root: str) -> DataFrame:
    return first_lines(read_orders(spark, root))


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return merged_stage(read_orders(spark, root))


def run_first_line_per_order(spark: SparkSession, root: str) -> DataFrame:
    return _first(spark, root)


def run_order_count(spark: SparkSession, root: str) -> DataFrame:
    return order_count(read_orders(spark, root))


def run_by_status_and_line(spark: SparkSession, root: str) -> DataFrame:
    return by_status_and_line(_first(spark, root))


def run_large_orders(spark: SparkSession, root: str) -> DataFrame:
    return large_orders(_first(spark, root))


def run_bulk_orders(spark: SparkSession, root: str) -> DataFrame:
    return bulk_orders(_first(spark, root))


def run_by_line_and_year(spark: SparkSession, root: str) -> DataFrame:
    return by_line_and_year(_first(spark, root))


def run_avg_price_by_line(spark: SparkSession, root: str) -> DataFrame:
    return avg_price_by_line(_first(spark, root))


def run_best_month(spark: SparkSession, root: str) -> DataFrame:
    return best_month(_first(spark, root))


def run_earliest_orders(spark: SparkSession, root: str) -> DataFrame:
    return earliest_orders(_first(spark, root))


def run_top_orders(spark: SparkSession, root: str) -> DataFrame:
    return top_orders(_first(spark, root))


def run_total_price(spark: SparkSession, root: str) -> DataFrame:
    return total_price(_first(spark, root))


def run_month_name(spark: SparkSession, root: str) -> DataFrame:
    return month_names(_first(spark, root))


def run_merge_lines(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root)


def run_by_year(spark: SparkSession, root: str) -> DataFrame:
    return by_year(_merged(spark, root))


def run_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    return quarter_pivot(_merged(spark, root))


def run_avg_msrp_by_line(spark: SparkSession, root: str) -> DataFrame:
    return avg_msrp_by_line(_merged(spark, root))


def run_quantity_by_line(spark: SparkSession, root: str) -> DataFrame:
    return quantity_by_line(_merged(spark, root))


def run_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return by_quarter(_merged(spark, root))


def run_top_order_in_year(spark: SparkSession, root: str) -> DataFrame:
    return top_order_in_year(_merged(spark, root))


def run_export(spark: SparkSession, root: str) -> DataFrame:
    return export(_merged(spark, root), run_dir(spark, "sales_export") + "/merged_csv")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_FIRST = """(SELECT * FROM model_orders
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY order_line_number) = 1)"""

_ENRICHED = f"""(SELECT *, quantity_ordered * price_each AS total_price,
    strptime(order_date, '%m/%d/%Y %H:%M') AS order_ts,
    strftime(strptime(order_date, '%m/%d/%Y %H:%M'), '%B') AS month_name
  FROM {_FIRST})"""

_MERGED = f"""(SELECT * REPLACE (CASE WHEN product_line = 'Classic Cars' THEN 'Vintage Cars'
    ELSE product_line END AS product_line) FROM {_ENRICHED})"""

FIRST_LINE_PER_ORDER_SQL = f"SELECT * FROM {_FIRST}"

ORDER_COUNT_SQL = "SELECT count(DISTINCT order_number)::BIGINT AS orders FROM model_orders"

BY_STATUS_AND_LINE_SQL = f"""
SELECT order_number, status, product_line FROM {_FIRST}
WHERE status = 'Shipped' AND product_line = 'Motorcycles'
"""

LARGE_ORDERS_SQL = f"SELECT order_number, sales, order_date, product_line FROM {_FIRST} WHERE sales > 4000"

BULK_ORDERS_SQL = f"""
SELECT order_number, quantity_ordered, year_id, product_line FROM {_FIRST}
WHERE year_id = 2004 AND quantity_ordered > 30
"""

BY_LINE_AND_YEAR_SQL = f"""
SELECT product_line, year_id, {exact_sum_sql('sales')} AS total_sales FROM {_FIRST}
GROUP BY product_line, year_id
"""

AVG_PRICE_BY_LINE_SQL = f"""
SELECT product_line, {exact_mean_sql('price_each')} AS avg_price FROM {_FIRST} GROUP BY product_line
"""

BEST_MONTH_SQL = f"""
SELECT year_id, month_id, {exact_sum_sql('sales')} AS sales FROM {_FIRST} WHERE year_id = 2003
GROUP BY year_id, month_id ORDER BY sales DESC, month_id LIMIT 1
"""

EARLIEST_ORDERS_SQL = f"SELECT * FROM {_FIRST} ORDER BY order_date, order_number LIMIT 5"

TOP_ORDERS_SQL = f"""
SELECT product_line, order_number, {exact_sum_sql('sales')} AS sales FROM {_FIRST}
GROUP BY product_line, order_number ORDER BY sales DESC, order_number, product_line LIMIT 3
"""

TOTAL_PRICE_SQL = f"""
SELECT order_number, quantity_ordered, price_each, quantity_ordered * price_each AS total_price
FROM {_FIRST}
"""

MONTH_NAME_SQL = f"SELECT order_number, order_ts, month_name FROM {_ENRICHED}"

MERGE_LINES_SQL = f"SELECT * FROM {_MERGED}"

BY_YEAR_SQL = f"SELECT year_id, {exact_sum_sql('sales')} AS total_sales FROM {_MERGED} GROUP BY year_id"

QUARTER_PIVOT_SQL = f"""
SELECT product_line,
  {exact_sum_sql('CASE WHEN qtr_id = 1 THEN sales END')} AS q1,
  {exact_sum_sql('CASE WHEN qtr_id = 2 THEN sales END')} AS q2,
  {exact_sum_sql('CASE WHEN qtr_id = 3 THEN sales END')} AS q3,
  {exact_sum_sql('CASE WHEN qtr_id = 4 THEN sales END')} AS q4
FROM {_MERGED} GROUP BY product_line
"""

AVG_MSRP_BY_LINE_SQL = f"SELECT product_line, avg(msrp)::DOUBLE AS avg_msrp FROM {_MERGED} GROUP BY product_line"

QUANTITY_BY_LINE_SQL = f"""
SELECT product_line, sum(quantity_ordered)::BIGINT AS total_quantity FROM {_MERGED} GROUP BY product_line
"""

BY_QUARTER_SQL = f"""
SELECT year_id, qtr_id, {exact_sum_sql('sales')} AS sales FROM {_MERGED} WHERE year_id = 2003
GROUP BY year_id, qtr_id
"""

TOP_ORDER_IN_YEAR_SQL = f"""
SELECT order_number, sales, year_id FROM {_MERGED} WHERE year_id = 2005
ORDER BY sales DESC, order_number LIMIT 1
"""

EXPORT_SQL = MERGE_LINES_SQL
