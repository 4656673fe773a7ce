"""Quick-commerce delivery analyses over ``delivery_orders``.

Most reports group by the cleaned platform or product category. Cleaning a
label (strip Unicode white space, title-case every run of letters) is a
regular-expression job, so the reports first aggregate by the *raw* labels,
with a map-side combine, and clean only the few distinct raw labels that
survive; the cleaned groups are then re-aggregated from those partial sums.
Means are carried as (sum, count) pairs so they re-aggregate exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import clean_label, elapsed_seconds, percent, percent_label, ratio, strip_space
from keelson.operators.dedupe import recode
from keelson.operators.profiling import duplicate_row_count, null_counts
from keelson.operators.statistics import approx_quantiles_long, box_stats_from_histogram, exact_quantiles
from keelson.plans.sqltext import clean_sql, strip_sql
from keelson.sources import read_table

TABLE = "delivery_orders"
LABELS = ("platform", "product_category")


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


# --------------------------------------------------------------------------
# Stages


def clean_labels(orders: DataFrame, title: bool = True) -> DataFrame:
    """Rows with platform and category stripped and, by default, title-cased."""
    return orders.withColumns({c: clean_label(c, title) for c in LABELS})


def _measures() -> list[Column]:
    """Partial measures per raw-label group; every one re-aggregates by summing."""
    def yes(c: str) -> Column:
        return F.count_if(F.col(c) == "Yes")

    def no(c: str) -> Column:
        return F.count_if(F.col(c) == "No")

    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("orders"),
        F.count("customer_id").alias("customer_rows"),
        yes("delivery_delay").alias("delayed"),
        no("delivery_delay").alias("on_time"),
        yes("refund_requested").alias("refunds"),
        no("refund_requested").alias("not_refunded"),
        F.sum("order_value").alias("value_sum"),
        F.count("order_value").alias("value_n"),
        F.sum("delivery_minutes").alias("minutes_sum"),
        F.count("delivery_minutes").alias("minutes_n"),
        F.sum("service_rating").alias("rating_sum"),
        F.count("service_rating").alias("rating_n"),
    ]


_SUMMED = (
    "rows orders customer_rows delayed on_time refunds not_refunded "
    "value_sum value_n minutes_sum minutes_n rating_sum rating_n"
).split()


def label_summary(orders: DataFrame, keys: tuple[str, ...], title: bool = True) -> DataFrame:
    """Measures per cleaned label group; groups whose cleaned label is null are dropped.

    The first aggregate runs on raw labels, the label cleaning runs on its
    output, and a second small aggregate merges raw spellings that clean to
    the same label.
    """
    # A cleaned label is null exactly when the raw one is, so the null filter
    # runs on the raw column and never makes Spark clean labels row by row.
    present = orders
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    raw = present.groupBy(*keys).agg(*_measures())
    cleaned = raw.withColumns({k: clean_label(k, title) for k in keys})
    return cleaned.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMMED])


def _mean(sum_col: str, n_col: str) -> Column:
    return ratio(F.col(sum_col), F.col(n_col))


# --------------------------------------------------------------------------
# Reports


def category_frequency(orders: DataFrame) -> DataFrame:
    """Rows per raw product category, most frequent first."""
    return (
        orders.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("product_category"))
    )


def null_count_report(orders: DataFrame) -> DataFrame:
    """Null values in each of the twelve columns."""
    return null_counts(orders)


def duplicate_count(orders: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row exactly."""
    return duplicate_row_count(orders)


def recode_flags(orders: DataFrame) -> DataFrame:
    """Exact 'Yes'/'No' flags become the text 'True'/'False'; other values pass."""
    return recode(orders, ["delivery_delay", "refund_requested"], {"Yes": "True", "No": "False"})


def revenue_by_category(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, ("product_category",))
    return s.select(
        "product_category", F.coalesce(F.col("value_sum"), F.lit(0)).cast("bigint").alias("revenue")
    ).orderBy(F.col("revenue").desc(), "product_category")


def order_mix(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, LABELS)
    return s.select("platform", "product_category", F.col("rows").cast("bigint").alias("orders"))


def category_scorecard(orders: DataFrame) -> DataFrame:
    """Per cleaned category: orders, delayed, refund requests and mean rating."""
    s = label_summary(orders, ("product_category",))
    return s.select(
        "product_category",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("delayed").cast("bigint").alias("delayed"),
        F.col("refunds").cast("bigint").alias("refunds"),
        _mean("rating_sum", "rating_n").alias("avg_rating"),
    )


def avg_value_by_platform(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, ("platform",))
    return s.select("platform", _mean("value_sum", "value_n").alias("avg_order_value"))


def platform_usage(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, ("platform",))
    return s.select("platform", F.col("rows").cast("bigint").alias("orders")).orderBy(
        F.col("orders").desc(), "platform"
    )


def avg_time(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, LABELS)
    return s.select(
        "platform", "product_category", _mean("minutes_sum", "minutes_n").alias("avg_minutes")
    ).orderBy(F.col("avg_minutes").asc_nulls_last(), "platform", "product_category")


def median_value(orders: DataFrame) -> DataFrame:
    """Exact median of order_value, without gathering its distinct values in one task."""
    return exact_quantiles(orders, [], "order_value", [0.5], ["median_order_value"]).select("median_order_value")


def high_value_orders(orders: DataFrame, above: int = 1500) -> DataFrame:
    """Rows whose order value exceeds ``above``; the filter reaches the scan."""
    hits = orders.where(F.col("order_value") > F.lit(above))
    return clean_labels(hits).select("customer_id", "product_category", "platform", "order_value")


def avg_rating(orders: DataFrame) -> DataFrame:
    return orders.agg(F.avg("service_rating").alias("avg_rating"))


def feedback_listing(orders: DataFrame) -> DataFrame:
    """Every row's labels, rating and feedback, sorted by feedback in code-point order.

    Few texts hold most rows, so equal ones are sorted by a hash of the row: the
    sort can then split them over tasks.
    """
    return (
        clean_labels(orders)
        .orderBy(F.col("customer_feedback").asc_nulls_last(), F.xxhash64("order_id", "ingested_at"))
        .select("product_category", "platform", "service_rating", "customer_feedback")
    )


def punctuality(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, LABELS)
    return s.select(
        "platform",
        "product_category",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("delayed").cast("bigint").alias("delayed"),
        F.col("on_time").cast("bigint").alias("on_time"),
        _mean("minutes_sum", "minutes_n").alias("avg_minutes"),
    ).orderBy(F.col("avg_minutes").desc_nulls_last(), "platform", "product_category")


def revenue_by_platform(orders: DataFrame) -> DataFrame:
    s = label_summary(orders, ("platform",))
    return s.select(
        "platform", F.coalesce(F.col("value_sum"), F.lit(0)).cast("bigint").alias("revenue")
    ).orderBy(F.col("revenue").desc(), "platform")


def rating_by_platform(orders: DataFrame, ascending: bool = False) -> DataFrame:
    s = label_summary(orders, ("platform",))
    r = F.col("avg_rating")
    return s.select("platform", _mean("rating_sum", "rating_n").alias("avg_rating")).orderBy(
        r.asc_nulls_last() if ascending else r.desc_nulls_last(), "platform"
    )


def delay_share(orders: DataFrame) -> DataFrame:
    """Count and percent per stored delay flag; null flags are outside the denominator."""
    counts = (
        orders.where(F.col("delivery_delay").isNotNull())
        .groupBy("delivery_delay")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The window runs over the grouped flags only: a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    pct = percent(F.col("rows"), total)
    return (
        counts.withColumn("percent", pct)
        .withColumn("label", percent_label(F.col("percent")))
        .orderBy(F.col("rows").desc(), "delivery_delay")
    )


def _time_spread(orders: DataFrame, key: str) -> DataFrame:
    """Box statistics of delivery minutes per cleaned ``key``.

    Rows are first counted per (raw label, minutes): minutes are few distinct
    integers, so the histogram is tiny and the label cleaning runs on it.
    """
    hist = (
        orders.where(F.col("delivery_minutes").isNotNull() & F.col(key).isNotNull())
        .groupBy(key, "delivery_minutes")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(key, clean_label(key))
        .groupBy(key, "delivery_minutes")
        .agg(F.sum("_n").alias("_n"))
    )
    return box_stats_from_histogram(hist, [key], "delivery_minutes")


def time_spread_by_platform(orders: DataFrame) -> DataFrame:
    return _time_spread(orders, "platform")


def time_spread_by_category(orders: DataFrame) -> DataFrame:
    return _time_spread(orders, "product_category")


def platform_scorecard(orders: DataFrame) -> DataFrame:
    """Per stripped (case kept) platform: orders, mean minutes, refund count, mean rating."""
    s = label_summary(orders, ("platform",), title=False)
    return s.select(
        "platform",
        F.col("orders").cast("bigint").alias("orders"),
        _mean("minutes_sum", "minutes_n").alias("avg_minutes"),
        F.col("refunds").cast("bigint").alias("refunds"),
        _mean("rating_sum", "rating_n").alias("avg_rating"),
    )


def refunds_by_category(orders: DataFrame) -> DataFrame:
    """Per stripped category: rows with a customer id, refund Yes rows and refund No rows."""
    s = label_summary(orders, ("product_category",), title=False)
    return s.select(
        "product_category",
        F.col("customer_rows").cast("bigint").alias("customer_rows"),
        F.col("refunds").cast("bigint").alias("refunded"),
        F.col("not_refunded").cast("bigint").alias("not_refunded"),
    )


def delayed_percent(orders: DataFrame) -> DataFrame:
    """Rows flagged exactly 'Yes' over all rows x 100; null on an empty table."""
    return orders.agg(
        percent(F.count_if(F.col("delivery_delay") == "Yes"), F.count(F.lit(1))).alias(
            "delayed_percent"
        )
    )


def unique_customers(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
    )


def value_quantiles_approx(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of order value and delivery minutes per cleaned platform."""
    cleaned = orders.where(F.col("platform").isNotNull()).select(
        clean_label("platform").alias("platform"), "order_value", "delivery_minutes"
    )
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    out = approx_quantiles_long(cleaned, ["platform"], ["order_value", "delivery_minutes"], probs, accuracy)
    return out.select("platform", "measure", "p", F.col("value").cast("bigint").alias("value"))


def customer_count_approx(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per cleaned platform and month of order.

    Mergeable HLL sketches are built per raw platform and month, so labels are
    cleaned on the small sketch table, and sketches of spellings that clean to
    the same platform are unioned. Relative error is about 1.04 / sqrt(2^lg_k).
    """
    sketches = (
        orders.where(F.col("platform").isNotNull())
        .withColumn("month", F.trunc(F.col("ordered_at").cast("date"), "month"))
        .groupBy("platform", "month")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("_s"))
        .withColumn("platform", clean_label("platform"))
    )
    return sketches.groupBy("platform", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_s", True)).alias("customers")
    )


def late_arrivals(orders: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per ingestion day: records, late records, corrections and exact repeats.

    late = ingested more than ``late_after_hours`` after the order time;
    correction = a distinct record of an order that already had a record
    ingested earlier; repeats = rows minus distinct rows of the day. The first
    ingestion time per order is an aggregate joined back, so a very frequent
    order is combined map-side instead of windowed in one task.
    """
    delay_s = elapsed_seconds("ordered_at", "ingested_at")
    first = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("ingested_at").alias("_first")
    )
    distinct_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    tagged = distinct_rows.join(first, "order_id", "left").withColumns(
        {
            "ingest_day": F.to_date("ingested_at"),
            "_late": delay_s > F.lit(late_after_hours * 3600),
            "_correction": F.col("ingested_at") > F.col("_first"),
        }
    )
    return tagged.groupBy("ingest_day").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("late"),
        F.count_if(F.col("_correction")).alias("corrections"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeats"),
    )


def clean_labels_report(orders: DataFrame, title: bool = True) -> DataFrame:
    return clean_labels(orders, title)


# --------------------------------------------------------------------------
# Entry points: (spark, root) -> DataFrame over the tables under ``root``.


def run_category_frequency(spark: SparkSession, root: str) -> DataFrame:
    return category_frequency(read_orders(spark, root))


def run_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return null_count_report(read_orders(spark, root))


def run_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_count(read_orders(spark, root))


def run_recode_flags(spark: SparkSession, root: str) -> DataFrame:
    return recode_flags(read_orders(spark, root))


def run_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_category(read_orders(spark, root))


def run_order_mix(spark: SparkSession, root: str) -> DataFrame:
    return order_mix(read_orders(spark, root))


def run_category_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return category_scorecard(read_orders(spark, root))


def run_avg_value_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return avg_value_by_platform(read_orders(spark, root))


def run_platform_usage(spark: SparkSession, root: str) -> DataFrame:
    return platform_usage(read_orders(spark, root))


def run_avg_time(spark: SparkSession, root: str) -> DataFrame:
    return avg_time(read_orders(spark, root))


def run_median_value(spark: SparkSession, root: str) -> DataFrame:
    return median_value(read_orders(spark, root))


def run_high_value_orders(spark: SparkSession, root: str) -> DataFrame:
    return high_value_orders(read_orders(spark, root))


def run_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    return avg_rating(read_orders(spark, root))


def run_feedback_listing(spark: SparkSession, root: str) -> DataFrame:
    return feedback_listing(read_orders(spark, root))


def run_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return punctuality(read_orders(spark, root))


def run_revenue_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_platform(read_orders(spark, root))


def run_rating_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_platform(read_orders(spark, root))


def run_delay_share(spark: SparkSession, root: str) -> DataFrame:
    return delay_share(read_orders(spark, root))


def run_time_spread_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return time_spread_by_platform(read_orders(spark, root))


def run_time_spread_by_category(spark: SparkSession, root: str) -> DataFrame:
    return time_spread_by_category(read_orders(spark, root))


def run_platform_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return platform_scorecard(read_orders(spark, root))


def run_refunds_by_category(spark: SparkSession, root: str) -> DataFrame:
    return refunds_by_category(read_orders(spark, root))


def run_delayed_percent(spark: SparkSession, root: str) -> DataFrame:
    return delayed_percent(read_orders(spark, root))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_orders(spark, root))


def run_clean_labels(spark: SparkSession, root: str) -> DataFrame:
    return clean_labels_report(read_orders(spark, root))


def run_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return unique_customers(read_orders(spark, root))


def run_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return value_quantiles_approx(read_orders(spark, root))


def run_customer_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return customer_count_approx(read_orders(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_CP = clean_sql("platform")
_CC = clean_sql("product_category")
_SP = strip_sql("platform")
_SC = strip_sql("product_category")

CATEGORY_FREQUENCY_SQL = """
SELECT product_category, count(*)::BIGINT AS rows
FROM delivery_orders WHERE product_category IS NOT NULL
GROUP BY product_category
"""

NULL_COUNTS_SQL = """
SELECT column_name, null_count::BIGINT AS null_count FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE platform IS NULL) AS platform,
    count(*) FILTER (WHERE product_category IS NULL) AS product_category,
    count(*) FILTER (WHERE ordered_at IS NULL) AS ordered_at,
    count(*) FILTER (WHERE delivery_minutes IS NULL) AS delivery_minutes,
    count(*) FILTER (WHERE order_value IS NULL) AS order_value,
    count(*) FILTER (WHERE customer_feedback IS NULL) AS customer_feedback,
    count(*) FILTER (WHERE service_rating IS NULL) AS service_rating,
    count(*) FILTER (WHERE delivery_delay IS NULL) AS delivery_delay,
    count(*) FILTER (WHERE refund_requested IS NULL) AS refund_requested,
    count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM delivery_orders) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

DUPLICATE_COUNT_SQL = """
SELECT ((SELECT count(*) FROM delivery_orders)
      - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_orders)))::BIGINT AS duplicate_rows
"""

RECODE_FLAGS_SQL = """
SELECT order_id, customer_id, platform, product_category, ordered_at, delivery_minutes,
  order_value, customer_feedback, service_rating,
  CASE delivery_delay WHEN 'Yes' THEN 'True' WHEN 'No' THEN 'False' ELSE delivery_delay END AS delivery_delay,
  CASE refund_requested WHEN 'Yes' THEN 'True' WHEN 'No' THEN 'False' ELSE refund_requested END AS refund_requested,
  ingested_at
FROM delivery_orders
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT c AS product_category, coalesce(sum(order_value), 0)::BIGINT AS revenue
FROM (SELECT {_CC} AS c, order_value FROM delivery_orders) WHERE c IS NOT NULL GROUP BY c
"""

ORDER_MIX_SQL = f"""
SELECT p AS platform, c AS product_category, count(*)::BIGINT AS orders
FROM (SELECT {_CP} AS p, {_CC} AS c FROM delivery_orders)
WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY p, c
"""

CATEGORY_SCORECARD_SQL = f"""
SELECT c AS product_category,
  count(order_id)::BIGINT AS orders,
  count(*) FILTER (WHERE delivery_delay = 'Yes')::BIGINT AS delayed,
  count(*) FILTER (WHERE refund_requested = 'Yes')::BIGINT AS refunds,
  avg(service_rating)::DOUBLE AS avg_rating
FROM (SELECT {_CC} AS c, * FROM delivery_orders) WHERE c IS NOT NULL GROUP BY c
"""

AVG_VALUE_BY_PLATFORM_SQL = f"""
SELECT p AS platform, avg(order_value)::DOUBLE AS avg_order_value
FROM (SELECT {_CP} AS p, order_value FROM delivery_orders) WHERE p IS NOT NULL GROUP BY p
"""

PLATFORM_USAGE_SQL = f"""
SELECT p AS platform, count(*)::BIGINT AS orders
FROM (SELECT {_CP} AS p FROM delivery_orders) WHERE p IS NOT NULL GROUP BY p
"""

AVG_TIME_SQL = f"""
SELECT p AS platform, c AS product_category, avg(delivery_minutes)::DOUBLE AS avg_minutes
FROM (SELECT {_CP} AS p, {_CC} AS c, delivery_minutes FROM delivery_orders)
WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY p, c
"""

MEDIAN_VALUE_SQL = """
SELECT quantile_cont(order_value, 0.5)::DOUBLE AS median_order_value FROM delivery_orders
"""

HIGH_VALUE_ORDERS_SQL = f"""
SELECT customer_id, {_CC} AS product_category, {_CP} AS platform, order_value
FROM delivery_orders WHERE order_value > 1500
"""

AVG_RATING_SQL = "SELECT avg(service_rating)::DOUBLE AS avg_rating FROM delivery_orders"

FEEDBACK_LISTING_SQL = f"""
SELECT {_CC} AS product_category, {_CP} AS platform, service_rating, customer_feedback
FROM delivery_orders
"""

PUNCTUALITY_SQL = f"""
SELECT p AS platform, c AS product_category,
  count(order_id)::BIGINT AS orders,
  count(*) FILTER (WHERE delivery_delay = 'Yes')::BIGINT AS delayed,
  count(*) FILTER (WHERE delivery_delay = 'No')::BIGINT AS on_time,
  avg(delivery_minutes)::DOUBLE AS avg_minutes
FROM (SELECT {_CP} AS p, {_CC} AS c, * FROM delivery_orders)
WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY p, c
"""

REVENUE_BY_PLATFORM_SQL = f"""
SELECT p AS platform, coalesce(sum(order_value), 0)::BIGINT AS revenue
FROM (SELECT {_CP} AS p, order_value FROM delivery_orders) WHERE p IS NOT NULL GROUP BY p
"""

RATING_BY_PLATFORM_SQL = f"""
SELECT p AS platform, avg(service_rating)::DOUBLE AS avg_rating
FROM (SELECT {_CP} AS p, service_rating FROM delivery_orders) WHERE p IS NOT NULL GROUP BY p
"""

DELAY_SHARE_SQL = """
SELECT delivery_delay, rows, pct AS percent,
  printf('%.1f%%', round_even(pct * 10.0, 0) / 10.0) AS label
FROM (SELECT delivery_delay, rows, rows::DOUBLE / sum(rows) OVER () * 100.0 AS pct
      FROM (SELECT delivery_delay, count(*)::BIGINT AS rows FROM delivery_orders
            WHERE delivery_delay IS NOT NULL GROUP BY delivery_delay))
"""


def _spread_sql(expr: str, name: str) -> str:
    return f"""
WITH v AS (SELECT {expr} AS g, delivery_minutes AS m FROM delivery_orders
           WHERE delivery_minutes IS NOT NULL),
     v2 AS (SELECT * FROM v WHERE g IS NOT NULL),
     q AS (SELECT g, count(*)::BIGINT AS n, quantile_cont(m, 0.25)::DOUBLE AS q1,
                  quantile_cont(m, 0.5)::DOUBLE AS med, quantile_cont(m, 0.75)::DOUBLE AS q3
           FROM v2 GROUP BY g)
SELECT q.g AS {name}, n AS "values", q1, med AS median, q3,
  min(m) FILTER (WHERE m >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(m) FILTER (WHERE m <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE m < q1 - 1.5 * (q3 - q1) OR m > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v2 ON q.g = v2.g GROUP BY q.g, n, q1, med, q3
"""


TIME_SPREAD_BY_PLATFORM_SQL = _spread_sql(_CP, "platform")
TIME_SPREAD_BY_CATEGORY_SQL = _spread_sql(_CC, "product_category")

PLATFORM_SCORECARD_SQL = f"""
SELECT p AS platform, count(order_id)::BIGINT AS orders,
  avg(delivery_minutes)::DOUBLE AS avg_minutes,
  count(*) FILTER (WHERE refund_requested = 'Yes')::BIGINT AS refunds,
  avg(service_rating)::DOUBLE AS avg_rating
FROM (SELECT {_SP} AS p, * FROM delivery_orders) WHERE p IS NOT NULL GROUP BY p
"""

REFUNDS_BY_CATEGORY_SQL = f"""
SELECT c AS product_category, count(customer_id)::BIGINT AS customer_rows,
  count(*) FILTER (WHERE refund_requested = 'Yes')::BIGINT AS refunded,
  count(*) FILTER (WHERE refund_requested = 'No')::BIGINT AS not_refunded
FROM (SELECT {_SC} AS c, * FROM delivery_orders) WHERE c IS NOT NULL GROUP BY c
"""

DELAYED_PERCENT_SQL = """
SELECT (count(*) FILTER (WHERE delivery_delay = 'Yes'))::DOUBLE / nullif(count(*), 0) * 100.0
  AS delayed_percent FROM delivery_orders
"""

CLEAN_LABELS_SQL = f"""
SELECT order_id, customer_id, {_CP} AS platform, {_CC} AS product_category, ordered_at,
  delivery_minutes, order_value, customer_feedback, service_rating, delivery_delay,
  refund_requested, ingested_at
FROM delivery_orders
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM delivery_orders GROUP BY ALL),
     f AS (SELECT order_id, min(ingested_at) AS first_at FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT ingested_at::DATE AS ingest_day, sum(n)::BIGINT AS records,
  coalesce(sum(n) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ordered_at) > 24 * 3600000000), 0)::BIGINT AS late,
  count(*) FILTER (WHERE ingested_at > first_at)::BIGINT AS corrections,
  sum(n - 1)::BIGINT AS repeats
FROM d LEFT JOIN f USING (order_id) GROUP BY 1
"""

UNIQUE_CUSTOMERS_SQL = """
SELECT count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT order_id)::BIGINT AS orders
FROM delivery_orders
"""
