"""Forecast of orders an hour: patterns, which records count, and error against last week's orders."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keelson.functions import clean_label, whole_hour
from keelson.plans.demand_forecast import demand_forecast
from keelson.sources import read_table
from keelson.sources.schemas import DELIVERY_ORDERS

MONDAY = datetime(2024, 6, 3)


def _orders(spark, rows):
    """Records of (order_id, platform, ordered_at, ingested_at); other columns are null or made up."""
    names = DELIVERY_ORDERS.fieldNames()
    known = [dict(zip(("order_id", "platform", "ordered_at", "ingested_at"), r), customer_id="C1") for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in known], DELIVERY_ORDERS)


def _noon_orders(weeks=20, a_day=40):
    """Orders at noon only, and twice as many on Saturdays."""
    for day in range(1, 7 * weeks + 1):
        at = MONDAY - timedelta(days=day) + timedelta(hours=12)
        for i in range(a_day * (2 if at.weekday() == 5 else 1)):
            yield f"{day}-{i}", " quickCART" if i % 2 else "Quickcart", at, at + timedelta(minutes=5)


def test_hours_and_weekdays_are_learnt(spark):
    rows = demand_forecast(_orders(spark, _noon_orders()), MONDAY, 7).collect()
    found = {r.hour_start: r.expected_orders for r in rows}
    assert {r.platform for r in rows} == {"Quickcart"} and len(rows) == 7 * 24
    assert min(found) == MONDAY and max(found) == MONDAY + timedelta(days=7, hours=-1)
    assert found[MONDAY + timedelta(hours=12)] == pytest.approx(40, rel=0.1)
    assert found[MONDAY + timedelta(days=5, hours=12)] == pytest.approx(80, rel=0.1)
    assert found[MONDAY + timedelta(hours=3)] < 0.5


def test_only_first_records_that_had_arrived_count(spark):
    rows = list(_noon_orders(4, 5))
    want = sorted(demand_forecast(_orders(spark, rows), MONDAY, 2).collect())
    correction = ("1-0", "Quickcart", MONDAY - timedelta(days=2), MONDAY - timedelta(hours=1))
    late = [(f"late-{i}", "Gofresh", MONDAY - timedelta(days=1), MONDAY) for i in range(50)]
    got = sorted(demand_forecast(_orders(spark, [*rows, rows[0], correction, *late]), MONDAY, 2).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r.expected_orders for r in got] == pytest.approx([r.expected_orders for r in want])


def test_platforms_without_past_orders_and_no_orders_at_all(spark):
    ahead = ("1", "Gofresh", MONDAY + timedelta(days=1), MONDAY - timedelta(days=1))
    unnamed = ("2", None, MONDAY - timedelta(days=1), MONDAY - timedelta(days=1))
    rows = demand_forecast(_orders(spark, [ahead, unnamed]), MONDAY, 1).collect()
    assert len(rows) == 24 and {(r.platform, r.expected_orders) for r in rows} == {("Gofresh", 0.0)}
    assert demand_forecast(_orders(spark, []), MONDAY).count() == 0


def test_hours_start_at_the_first_whole_hour(spark):
    rows = demand_forecast(_orders(spark, _noon_orders(2, 1)), MONDAY + timedelta(minutes=30), 1).collect()
    assert len(rows) == 24 and min(r.hour_start for r in rows) == MONDAY + timedelta(hours=1)


@pytest.mark.parametrize("cutoff", [datetime(2024, 12, 1), datetime(2023, 7, 2)])
def test_error_is_below_that_of_repeating_last_week(spark, sf001, cutoff):
    orders = read_table(spark, sf001, "delivery_orders")
    first = orders.groupBy("order_id").agg(F.min_by(F.struct("platform", "ordered_at"), "ingested_at").alias("r"))
    keys = [clean_label("r.platform").alias("platform"), whole_hour("r.ordered_at").alias("hour_start")]
    real = {(r.platform, r.hour_start): r["count"] for r in first.groupBy(*keys).count().collect()}
    ours = naive = 0.0
    for r in demand_forecast(orders, cutoff).collect():
        week_before = r.hour_start - timedelta(days=7 * (1 + (r.hour_start - cutoff).days // 7))
        orders_then = real.get((r.platform, r.hour_start), 0)
        ours += (r.expected_orders - orders_then) ** 2
        naive += (real.get((r.platform, week_before), 0) - orders_then) ** 2
    assert ours < 0.7 * naive
