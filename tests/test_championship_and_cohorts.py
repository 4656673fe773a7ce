"""Standings and retention against reference SQL and small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.plans import championship, cohorts
from oracle import assert_matches_sql

CASES = [
    (championship.run_championship, championship.CHAMPIONSHIP_SQL),
    (cohorts.run_customer_cohorts, cohorts.CUSTOMER_COHORTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=["championship", "cohorts"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_a_driver_who_misses_a_round_keeps_points(spark):
    rows = [(1, "R", "AAA", 1, 25.0), (1, "R", "BBB", 2, 18.0), (2, "S", "BBB", 1, 7.0), (2, "Q", "CCC", 1, 0.0), (3, "R", "CCC", 1, 25.0)]
    results = spark.createDataFrame([(2020, *r) for r in rows], "season long, round_number long, session string, driver string, position long, points double")
    found = {(r.round_number, r.driver): (r.round_points, r.total_points, r.wins, r.standing) for r in championship.championship(results).collect()}
    assert found == {
        (1, "AAA"): (25.0, 25.0, 1, 1), (1, "BBB"): (18.0, 18.0, 0, 2),
        (2, "AAA"): (0.0, 25.0, 1, 1), (2, "BBB"): (7.0, 25.0, 0, 1),
        (3, "AAA"): (0.0, 25.0, 1, 1), (3, "BBB"): (0.0, 25.0, 0, 1), (3, "CCC"): (25.0, 25.0, 1, 1),
    }


def test_a_correction_counts_in_place_of_its_order(spark):
    day = dt.datetime
    rows = [("o1", "c1", day(2024, 1, 31), 5, day(2024, 1, 31)), ("o1", "c1", day(2024, 1, 31), 9, day(2024, 2, 9)),
            ("o2", "c1", day(2024, 3, 1), None, day(2024, 3, 1)), ("o3", "c2", day(2024, 1, 1), 2, day(2024, 1, 1))]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, ordered_at timestamp_ntz, order_value long, ingested_at timestamp_ntz")
    found = sorted(tuple(r) for r in cohorts.customer_cohorts(orders).collect())
    january = dt.date(2024, 1, 1)
    assert found == [(january, 0, 2, 2, 1.0, 2, 11), (january, 2, 2, 1, 0.5, 1, 0)]
