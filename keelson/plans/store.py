"""Office-store order-line analyses over ``store_orders``.

The ``dated`` stage parses the day-first order and ship dates (text that does
not match becomes null, silently), and adds delivery days, year and month.
Money columns are summed as decimals, so totals and means do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import days_between, exact_mean, exact_sum, parse_date, percent, ratio
from keelson.operators.baskets import ordered_list, pair_lift, pair_support
from keelson.operators.ranking import top_k
from keelson.plans.sqltext import exact_mean_sql, exact_sum_sql
from keelson.sources import read_table

TABLE = "store_orders"
DAY_FIRST = "d/M/yyyy"


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# --------------------------------------------------------------------------
# Stage


def date_features(orders: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    """Every line plus order_day, ship_day, delivery_days, order_year and order_month."""
    return orders.withColumns(
        {"order_day": parse_date("order_date", fmt), "ship_day": parse_date("ship_date", fmt)}
    ).withColumns(
        {
            "delivery_days": days_between("order_day", "ship_day"),
            "order_year": F.year("order_day"),
            "order_month": F.month("order_day"),
        }
    )


def date_features_report(orders: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    return date_features(orders, fmt).select(
        "row_id", "order_id", "order_day", "ship_day", "delivery_days", "order_year", "order_month"
    )


# --------------------------------------------------------------------------
# Reports


def _sales_profit() -> list[Column]:
    return [exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit")]


def profit_by_subcategory(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("category", "sub_category")
        .agg(*_sales_profit())
        .orderBy("category", "sub_category")
    )


def top_states(orders: DataFrame, k: int = 10) -> DataFrame:
    sums = orders.groupBy("state").agg(*_sales_profit())
    return top_k(sums, k, [F.col("sales").desc_nulls_last(), F.col("state").asc_nulls_last()])


def discount_impact(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("discount")
        .agg(exact_mean("sales").alias("avg_sales"), exact_mean("profit").alias("avg_profit"))
        .orderBy("discount")
    )


def loss_products(orders: DataFrame, k: int = 10) -> DataFrame:
    sums = orders.groupBy("product_name").agg(*_sales_profit())
    return top_k(sums, k, [F.col("profit").asc_nulls_last(), F.col("product_name").asc_nulls_last()])


def delivery_by_ship_mode(orders: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    return (
        date_features(orders, fmt)
        .groupBy("ship_mode")
        .agg(F.avg("delivery_days").alias("avg_delivery_days"))
    )


def profit_by_ship_mode(orders: DataFrame) -> DataFrame:
    return orders.groupBy("ship_mode").agg(*_sales_profit()).orderBy("ship_mode")


def region_ship_mode(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("region", "ship_mode").agg(*_sales_profit()).orderBy("region", "ship_mode")
    )


def segment_value(orders: DataFrame) -> DataFrame:
    """Mean sales per *line* (not per order) and lines with an order id, per segment."""
    return orders.groupBy("segment").agg(
        exact_mean("sales").alias("avg_line_sales"), F.count("order_id").alias("order_lines")
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    sums = orders.groupBy("customer_id", "customer_name").agg(exact_sum("profit").alias("profit"))
    return top_k(
        sums,
        k,
        [F.col("profit").desc_nulls_last(), F.col("customer_id").asc_nulls_last(), F.col("customer_name").asc_nulls_last()],
    )


def customer_behaviour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        exact_mean("discount").alias("mean_discount"),
        exact_sum("profit").alias("profit"),
    )


def monthly_trend(orders: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    """Sums of sales, profit and discount per year and month of the parsed order date."""
    dated = orders.withColumn("_day", parse_date("order_date", fmt)).where(F.col("_day").isNotNull())
    return (
        dated.groupBy(F.year("_day").alias("order_year"), F.month("_day").alias("order_month"))
        .agg(*_sales_profit(), exact_sum("discount").alias("discount"))
        .orderBy("order_year", "order_month")
    )


def peak_months(orders: DataFrame, k: int = 10, fmt: str = DAY_FIRST) -> DataFrame:
    return top_k(
        monthly_trend(orders, fmt),
        k,
        [F.col("sales").desc_nulls_last(), F.col("order_year"), F.col("order_month")],
    )


def sales_per_unit(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("sub_category")
        .agg(exact_sum("sales").alias("sales"), F.sum("quantity").cast("bigint").alias("quantity"))
        .withColumn("sales_per_unit", ratio(F.col("sales"), F.col("quantity")))
        .orderBy("sub_category")
    )


def baskets(orders: DataFrame) -> DataFrame:
    """Product names of each order in row-id order, repeats and nulls kept."""
    lists = ordered_list(orders, ["order_id"], "row_id", "product_name", "products")
    return lists.withColumn("n_lines", F.size("products").cast("bigint"))


def product_pairs(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Orders holding each pair of different product names, for pairs in >= min_orders orders."""
    pairs = pair_support(orders, "order_id", "product_name", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "orders", "support"
    ).orderBy(F.col("orders").desc(), "product_a", "product_b")


def product_pairs_lift(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs seen in >= min_orders orders with item counts, confidences and lift."""
    out = pair_lift(orders, "order_id", "product_name", min_orders)
    return out.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "orders",
        "orders_a", "orders_b", "support", "confidence_ab", "confidence_ba", "lift",
    ).orderBy(F.col("lift").desc(), "product_a", "product_b")


def postal_code_check(orders: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    """One row per data-quality check with bad rows, all rows and unrounded percent."""
    od, sd = parse_date("order_date", fmt), parse_date("ship_date", fmt)
    pc = F.col("postal_code")
    checks = {
        "postal_code_null": pc.isNull(),
        "postal_code_not_5_digits": pc.isNotNull() & ~pc.rlike(r"^[0-9]{5}\z"),
        "order_date_unparsed": od.isNull(),
        "ship_date_unparsed": sd.isNull(),
        "ship_before_order": od.isNotNull() & sd.isNotNull() & (sd < od),
    }
    wide = orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    pairs = ", ".join(f"'{name}', {name}" for name in checks)
    long = wide.selectExpr("total_rows", f"stack({len(checks)}, {pairs}) as (check, bad_rows)")
    return long.select(
        "check",
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        percent(F.col("bad_rows"), F.col("total_rows")).alias("percent"),
    )


# --------------------------------------------------------------------------
# Entry points


def run_date_features(spark: SparkSession, root: str) -> DataFrame:
    return date_features_report(read_orders(spark, root))


def run_profit_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    return profit_by_subcategory(read_orders(spark, root))


def run_top_states(spark: SparkSession, root: str) -> DataFrame:
    return top_states(read_orders(spark, root))


def run_discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return discount_impact(read_orders(spark, root))


def run_loss_products(spark: SparkSession, root: str) -> DataFrame:
    return loss_products(read_orders(spark, root))


def run_delivery_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    return delivery_by_ship_mode(read_orders(spark, root))


def run_profit_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    return profit_by_ship_mode(read_orders(spark, root))


def run_region_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    return region_ship_mode(read_orders(spark, root))


def run_segment_value(spark: SparkSession, root: str) -> DataFrame:
    return segment_value(read_orders(spark, root))


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(read_orders(spark, root))


def run_customer_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return customer_behaviour(read_orders(spark, root))


def run_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(read_orders(spark, root))


def run_peak_months(spark: SparkSession, root: str) -> DataFrame:
    return peak_months(read_orders(spark, root))


def run_sales_per_unit(spark: SparkSession, root: str) -> DataFrame:
    return sales_per_unit(read_orders(spark, root))


def run_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets(read_orders(spark, root))


def run_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs(read_orders(spark, root))


def run_product_pairs_lift(spark: SparkSession, root: str) -> DataFrame:
    return product_pairs_lift(read_orders(spark, root))


def run_postal_code_check(spark: SparkSession, root: str) -> DataFrame:
    return postal_code_check(read_orders(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_OD = "try_strptime(order_date, '%d/%m/%Y')::DATE"
_SD = "try_strptime(ship_date, '%d/%m/%Y')::DATE"
_SP = f"{exact_sum_sql('sales')} AS sales, {exact_sum_sql('profit')} AS profit"

DATE_FEATURES_SQL = f"""
SELECT row_id, order_id, od AS order_day, sd AS ship_day, (sd - od)::BIGINT AS delivery_days,
  year(od)::INTEGER AS order_year, month(od)::INTEGER AS order_month
FROM (SELECT *, {_OD} AS od, {_SD} AS sd FROM store_orders)
"""

PROFIT_BY_SUBCATEGORY_SQL = f"SELECT category, sub_category, {_SP} FROM store_orders GROUP BY ALL"

TOP_STATES_SQL = f"""
SELECT state, {_SP} FROM store_orders GROUP BY state ORDER BY sales DESC, state LIMIT 10
"""

DISCOUNT_IMPACT_SQL = f"""
SELECT discount, {exact_mean_sql('sales')} AS avg_sales, {exact_mean_sql('profit')} AS avg_profit
FROM store_orders GROUP BY discount
"""

LOSS_PRODUCTS_SQL = f"""
SELECT product_name, {_SP} FROM store_orders GROUP BY product_name
ORDER BY profit, product_name LIMIT 10
"""

DELIVERY_BY_SHIP_MODE_SQL = f"""
SELECT ship_mode, avg(({_SD} - {_OD})::BIGINT)::DOUBLE AS avg_delivery_days
FROM store_orders GROUP BY ship_mode
"""

PROFIT_BY_SHIP_MODE_SQL = f"SELECT ship_mode, {_SP} FROM store_orders GROUP BY ship_mode"

REGION_SHIP_MODE_SQL = f"SELECT region, ship_mode, {_SP} FROM store_orders GROUP BY ALL"

SEGMENT_VALUE_SQL = f"""
SELECT segment, {exact_mean_sql('sales')} AS avg_line_sales, count(order_id)::BIGINT AS order_lines
FROM store_orders GROUP BY segment
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, {exact_sum_sql('profit')} AS profit FROM store_orders
GROUP BY ALL ORDER BY profit DESC, customer_id, customer_name LIMIT 10
"""

CUSTOMER_BEHAVIOUR_SQL = f"""
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders,
  {exact_mean_sql('discount')} AS mean_discount, {exact_sum_sql('profit')} AS profit
FROM store_orders GROUP BY customer_id
"""

MONTHLY_TREND_SQL = f"""
SELECT year(d)::INTEGER AS order_year, month(d)::INTEGER AS order_month, {_SP},
  {exact_sum_sql('discount')} AS discount
FROM (SELECT *, {_OD} AS d FROM store_orders) WHERE d IS NOT NULL GROUP BY ALL
"""

PEAK_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_TREND_SQL}) ORDER BY sales DESC, order_year, order_month LIMIT 10
"""

SALES_PER_UNIT_SQL = f"""
SELECT sub_category, sales, quantity, sales / nullif(quantity, 0)::DOUBLE AS sales_per_unit
FROM (SELECT sub_category, {exact_sum_sql('sales')} AS sales, sum(quantity)::BIGINT AS quantity
      FROM store_orders GROUP BY sub_category)
"""

BASKETS_SQL = """
SELECT order_id, list(product_name ORDER BY row_id) AS products, count(*)::BIGINT AS n_lines
FROM store_orders GROUP BY order_id
"""

PRODUCT_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT order_id, product_name FROM store_orders WHERE product_name IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id) AS n FROM store_orders)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*)::BIGINT AS orders,
  count(*)::DOUBLE / (SELECT n FROM n) AS support
FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCT_PAIRS_LIFT_SQL = """
WITH s AS (SELECT DISTINCT order_id, product_name FROM store_orders WHERE product_name IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM store_orders),
     c AS (SELECT product_name, count(*) AS k FROM s GROUP BY product_name),
     p AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
           FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_name < b.product_name
           GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, orders::BIGINT AS orders, ca.k::BIGINT AS orders_a, cb.k::BIGINT AS orders_b,
  orders / (SELECT n FROM n) AS support, orders::DOUBLE / ca.k AS confidence_ab,
  orders::DOUBLE / cb.k AS confidence_ba,
  (orders / (SELECT n FROM n)) / ((ca.k / (SELECT n FROM n)) * (cb.k / (SELECT n FROM n))) AS lift
FROM p JOIN c ca ON ca.product_name = p.product_a JOIN c cb ON cb.product_name = p.product_b
"""

POSTAL_CODE_CHECK_SQL = f"""
WITH t AS (SELECT *, {_OD} AS od, {_SD} AS sd FROM store_orders),
c AS (SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE postal_code IS NULL) AS postal_code_null,
  count(*) FILTER (WHERE postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{{5}}')) AS postal_code_not_5_digits,
  count(*) FILTER (WHERE od IS NULL) AS order_date_unparsed,
  count(*) FILTER (WHERE sd IS NULL) AS ship_date_unparsed,
  count(*) FILTER (WHERE od IS NOT NULL AND sd IS NOT NULL AND sd < od) AS ship_before_order
  FROM t)
SELECT "check", bad_rows::BIGINT AS bad_rows, total_rows::BIGINT AS total_rows,
  bad_rows::DOUBLE / nullif(total_rows, 0) * 100.0 AS percent
FROM (UNPIVOT c ON postal_code_null, postal_code_not_5_digits, order_date_unparsed,
      ship_date_unparsed, ship_before_order INTO NAME "check" VALUE bad_rows)
"""
