"""Delivery reports against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from keelson.plans import delivery as d
from oracle import assert_matches_sql

CASES = [
    (d.run_category_frequency, d.CATEGORY_FREQUENCY_SQL),
    (d.run_null_counts, d.NULL_COUNTS_SQL),
    (d.run_duplicate_count, d.DUPLICATE_COUNT_SQL),
    (d.run_recode_flags, d.RECODE_FLAGS_SQL),
    (d.run_revenue_by_category, d.REVENUE_BY_CATEGORY_SQL),
    (d.run_order_mix, d.ORDER_MIX_SQL),
    (d.run_category_scorecard, d.CATEGORY_SCORECARD_SQL),
    (d.run_avg_value_by_platform, d.AVG_VALUE_BY_PLATFORM_SQL),
    (d.run_platform_usage, d.PLATFORM_USAGE_SQL),
    (d.run_avg_time, d.AVG_TIME_SQL),
    (d.run_median_value, d.MEDIAN_VALUE_SQL),
    (d.run_high_value_orders, d.HIGH_VALUE_ORDERS_SQL),
    (d.run_avg_rating, d.AVG_RATING_SQL),
    (d.run_feedback_listing, d.FEEDBACK_LISTING_SQL),
    (d.run_punctuality, d.PUNCTUALITY_SQL),
    (d.run_revenue_by_platform, d.REVENUE_BY_PLATFORM_SQL),
    (d.run_rating_by_platform, d.RATING_BY_PLATFORM_SQL),
    (d.run_delay_share, d.DELAY_SHARE_SQL),
    (d.run_time_spread_by_platform, d.TIME_SPREAD_BY_PLATFORM_SQL),
    (d.run_time_spread_by_category, d.TIME_SPREAD_BY_CATEGORY_SQL),
    (d.run_platform_scorecard, d.PLATFORM_SCORECARD_SQL),
    (d.run_refunds_by_category, d.REFUNDS_BY_CATEGORY_SQL),
    (d.run_delayed_percent, d.DELAYED_PERCENT_SQL),
    (d.run_clean_labels, d.CLEAN_LABELS_SQL),
    (d.run_unique_customers, d.UNIQUE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_title_case_and_strip(spark):
    # Labels made up for the test: tabs, no-break spaces, hyphens, digits.
    rows = [("\tready-to-eAT ",), ("  ",), (None,), ("3d snacks",), ("ÉCLAIR bar",)]
    df = spark.createDataFrame(rows, "platform string").withColumn("product_category", F.col("platform"))
    got = [r.platform for r in d.clean_labels(df).collect()]
    assert got == ["Ready-To-Eat", "", None, "3D Snacks", "Éclair Bar"]
    stripped = [r.platform for r in d.clean_labels(df, title=False).collect()]
    assert stripped == ["ready-to-eAT", "", None, "3d snacks", "ÉCLAIR bar"]


def test_delay_share_label_rounds_half_even(spark):
    # 1 of 16 rows is 6.25 percent, which rounds half to even as 6.2.
    rows = [Row(delivery_delay="Yes")] + [Row(delivery_delay="No")] * 15 + [Row(delivery_delay=None)]
    df = spark.createDataFrame(rows, "delivery_delay string")
    got = {r.delivery_delay: r.label for r in d.delay_share(df).collect()}
    assert got == {"Yes": "6.2%", "No": "93.8%"}


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "order_value bigint")
    assert d.median_value(df).collect()[0][0] == 2.5


def test_value_quantiles_within_rank_error(spark, sf001):
    orders = d.read_orders(spark, sf001)
    got = d.value_quantiles_approx(orders).where("measure = 'order_value'").collect()
    clean = d.clean_labels(orders).select("platform", "order_value").toPandas().dropna()
    for r in got:
        vals = sorted(clean[clean.platform == r.platform].order_value.tolist())
        n = len(vals)
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        target = r.p * n
        assert r.value in vals
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_customer_count_within_bound(spark, sf001):
    orders = d.read_orders(spark, sf001)
    got = {(r.platform, r.month): r.customers for r in d.customer_count_approx(orders).collect()}
    exact = (
        d.clean_labels(orders)
        .where(F.col("platform").isNotNull())
        .groupBy("platform", F.trunc(F.col("ordered_at").cast("date"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r.platform, r.month)]
        assert abs(est - r.n) <= max(0.05 * r.n, 2 if r.n < 40 else 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_arrivals_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(d.run_late_arrivals(spark, root), root, d.LATE_ARRIVALS_SQL)
