"""Active customers: the report against SQL, and any range after any order of loads."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keelson.jobs.active_customers import ACTIVE_CUSTOMERS_SQL, add_records, customers_between, daily_report, read_summary, run_active_customers
from oracle import assert_matches_sql, spark_rows

DAY = dt.datetime(2024, 2, 27, 23, 59)


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(run_active_customers(spark, root, f"{tmp_path}/out"), root, ACTIVE_CUSTOMERS_SQL)


def test_loads_in_any_order_answer_every_range(spark, tmp_path):
    draw = random.Random(1)
    rows = [(f"c{draw.randrange(12)}", DAY + dt.timedelta(days=draw.randrange(25))) for _ in range(90)]
    schema, out = "customer_id string, ordered_at timestamp_ntz", f"{tmp_path}/out"
    for part in (rows[:30], rows[20:60], rows[60:], rows[:10]):
        add_records(spark.createDataFrame(part, schema), out)
    summary = read_summary(spark, out).cache()
    for _ in range(12):
        first, last = sorted(DAY.date() + dt.timedelta(days=draw.randrange(-2, 28)) for _ in range(2))
        assert customers_between(summary, first, last) == len({c for c, at in rows if first <= at.date() <= last})
    add_records(spark.createDataFrame(rows, schema), f"{tmp_path}/once")
    assert spark_rows(daily_report(summary))[1] == spark_rows(daily_report(read_summary(spark, f"{tmp_path}/once")))[1]


def test_no_records(spark, tmp_path):
    add_records(spark.createDataFrame([], "customer_id string, ordered_at timestamp_ntz"), f"{tmp_path}/out")
    summary = read_summary(spark, f"{tmp_path}/out")
    assert daily_report(summary).count() == 0 and customers_between(summary, DAY.date(), DAY.date()) == 0
