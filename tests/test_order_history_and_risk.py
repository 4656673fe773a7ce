"""Order versions over several loads, and refund risk on orders with a known pattern."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.jobs import order_history
from keelson.plans.refund_risk import refund_risk
from keelson.sources.schemas import DELIVERY_ORDERS
from oracle import assert_matches_sql, spark_rows

DAY = dt.datetime(2024, 6, 1)


def record(order, day, rating=5, refund="No", feedback=None, ordered=DAY):
    """A delivery record; made up for the test."""
    return (order, "c1", "DashMart", "Dairy", ordered, 20, 300, feedback, rating, "No", refund, DAY + dt.timedelta(days=day))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(order_history.run_order_history(spark, root, str(tmp_path)), root, order_history.ORDER_HISTORY_SQL)


def test_several_loads_give_the_history_of_one(spark, tmp_path):
    loads = [
        [record("o1", 1), record("o1", 5, rating=2, refund="Yes"), record("o2", 1)],
        [record("o1", 3, feedback="late"), record("o1", 1)],
        [record("o3", 2), record("o2", 2)],
    ]
    for rows in [*loads, loads[1]]:  # the last one comes again
        found = order_history.add_records(spark.createDataFrame(rows, DELIVERY_ORDERS), str(tmp_path))
    every = spark.createDataFrame([row for rows in loads for row in rows], DELIVERY_ORDERS)
    assert spark_rows(found)[1] == spark_rows(order_history.versions(every))[1]
    changes = {(r.order_id, r.version): (r.is_current, r.changed_columns) for r in found.collect()}
    assert changes == {
        ("o1", 1): (False, None), ("o1", 2): (False, "customer_feedback"),
        ("o1", 3): (True, "customer_feedback,service_rating,refund_requested"),
        ("o2", 1): (False, None), ("o2", 2): (True, ""), ("o3", 1): (True, None),
    }


def test_repeated_and_empty_records_of_an_order_without_id(spark):
    empty, late = (None,) * 12, (None,) * 11 + (DAY,)
    rows = [late, empty, record("o1", 1), late, empty, record("o1", 1), record("o1", 1, feedback="cold")]
    found = order_history.versions(spark.createDataFrame(rows, DELIVERY_ORDERS)).collect()
    assert sorted((r.order_id or "", r.version, r.valid_from, r.is_current, r.changed_columns) for r in found) == [
        ("", 1, None, False, None), ("", 2, DAY, True, ""),
        ("o1", 1, DAY + dt.timedelta(days=1), False, None), ("o1", 2, DAY + dt.timedelta(days=1), True, "customer_feedback"),
    ]


def test_records_are_shuffled_and_sorted_once(spark):
    plan = order_history.versions(spark.createDataFrame([record("o1", 1)], DELIVERY_ORDERS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_runs_over_parts_of_a_table_equal_one_over_all(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/delivery_orders.parquet")
    for number in range(2):
        part = table.where(f"pmod(xxhash64(order_id, ingested_at, customer_feedback), 2) = {number}")
        part.write.parquet(f"{tmp_path}/part{number}/delivery_orders.parquet")
        found = order_history.run_order_history(spark, f"{tmp_path}/part{number}", f"{tmp_path}/out")
    assert_matches_sql(found, sf001, order_history.ORDER_HISTORY_SQL)


def test_risk_is_learnt_from_the_past_and_ignores_later_records(spark):
    past = [record(f"p{i}", 0, rating=1 + i % 5, refund=" YES" if i % 5 < 2 else "no") for i in range(100)]
    new = dt.datetime(2024, 7, 1)
    first = [record("bad", 40, rating=1, ordered=new), record("good", 40, rating=5, ordered=new)]
    later = [record("good", 50, rating=1, refund="Yes", feedback="cold", ordered=new)]
    scores = []
    for rows in (past + first, past + first + later):
        scores.append({r.order_id: r.refund_risk for r in refund_risk(spark.createDataFrame(rows, DELIVERY_ORDERS)).collect()})
    assert scores[0] == pytest.approx(scores[1])
    assert 0 <= scores[0]["good"] < 0.2 and 0.8 < scores[0]["bad"] <= 1


@pytest.mark.parametrize("answers,risk", [([], 0.5), (["No"], 0.0), (["Yes"], 1.0)])
def test_risk_without_both_answers_is_their_share(spark, answers, risk):
    rows = [record(f"p{i}", 0, refund=a) for i, a in enumerate(answers)] + [record("new", 40, ordered=dt.datetime(2024, 8, 1))]
    assert [r.refund_risk for r in refund_risk(spark.createDataFrame(rows, DELIVERY_ORDERS)).collect()] == [risk]
