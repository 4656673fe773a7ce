"""Funnels and visits: small timelines worked out by hand, and a stream fed in any order."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.plans import journeys
from keelson.sources.schemas import EVENTS
from keelson.streaming.journeys import run_sessions_stream, run_visits
from oracle import assert_matches_sql, spark_rows

START = dt.datetime(2024, 3, 9, 12)


def events(spark, rows):
    """Events of (user, minutes after START, type, value); made up for the test."""
    full = [(i, None if m is None else START + dt.timedelta(minutes=m), u, kind, value, None) for i, (u, m, kind, value) in enumerate(rows)]
    return spark.createDataFrame(full, EVENTS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(journeys.run_funnel, journeys.FUNNEL_SQL), (run_sessions_stream, journeys.VISITS_SQL)], ids=["funnel", "visits"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_funnel_takes_any_series_within_the_window(spark):
    day = 24 * 60
    rows = [
        (1, 0, "view", 1.0), (1, day, "view", 1.0), (1, day + 1, "click", 1.0), (1, 2 * day, "signup", 1.0),  # from the second view
        (2, 0, "view", 1.0), (2, 0, "click", 1.0),  # not later than the view
        (3, 0, "view", 1.0), (3, day, "click", 1.0),  # just in time
        (4, 0, "view", 1.0), (4, day + 1, "click", 1.0),  # too late
        (5, 0, "click", 1.0), (None, 0, "view", 1.0), (6, None, "view", 1.0),
    ]
    found = [tuple(r) for r in journeys.funnel(events(spark, rows)).orderBy("step").collect()]
    assert found == [(1, "view", 4, 1.0, None), (2, "click", 2, 0.5, 0.5), (3, "signup", 1, 0.25, 0.5), (4, "purchase", 0, 0.0, 1.0)]


def test_funnel_of_no_events_has_every_step(spark):
    found = [tuple(r) for r in journeys.funnel(events(spark, []), ["view", "click"]).collect()]
    assert found == [(1, "view", 0, None, None), (2, "click", 0, None, None)]


def test_a_gap_of_exactly_half_an_hour_starts_a_visit(spark):
    rows = [(1, 0, "view", 5.0), (1, 29, "purchase", 2.5), (1, 59, "purchase", None), (1, 700, "view", 1.0), (1, 725, "purchase", 1.0)]
    found = sorted(((r.visit_start - START).seconds // 60, r.events, r.purchases, r.purchase_value) for r in journeys.visits(events(spark, rows)).collect())
    assert found == [(0, 2, 1, 2.5), (59, 1, 1, 0.0), (700, 2, 1, 1.0)]


def test_late_events_join_visits_across_restarts(spark, tmp_path):
    rows = [(1, 0, "view", 1.0), (1, 50, "purchase", 2.0), (1, 25, "click", 1.0), (1, 300, "view", 1.0), (2, 10, "view", 1.0), (1, -20, "view", 1.0)]
    whole = events(spark, rows).cache()
    root, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for batch in ([0, 1, 4], [2, 0], [3], [5, 5]):
        for event in batch:
            whole.where(f"event_id = {event}").write.mode("append").parquet(f"{root}/events.parquet")
        found = run_visits(spark, root, out, max_files=1)
    assert spark_rows(found)[1] == spark_rows(journeys.visits(whole))[1]
    assert found.count() == 3
