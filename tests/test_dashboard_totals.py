"""Dashboard totals against SQL, and a small table added up by hand."""

from __future__ import annotations

import re

import pytest

from keelson.jobs.dashboard_totals import DASHBOARD_TOTALS_SQL, dashboard_totals, run_dashboard_totals
from oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(run_dashboard_totals(spark, root, str(tmp_path)), root, DASHBOARD_TOTALS_SQL)


def test_a_missing_year_is_a_value_and_no_total(spark):
    rows = [("o1", "c1", "1/2/2015", "West", "Home", "Chairs", 1.5, 1.0, 2), ("o1", "c1", "2015-02-01", "West", "Home", "Pens", 0.25, -1.0, 1)]
    columns = "order_id string, customer_id string, order_date string, region string, segment string, category string, sales double, profit double, quantity long"
    found = [tuple(r) for r in dashboard_totals(spark.createDataFrame(rows, columns)).collect()]
    assert ("", None, None, None, None, 1.75, 0.0, 3, 1, 1) in found
    assert ("order_year", None, None, None, None, 0.25, -1.0, 1, 1, 1) in found and ("order_year", 2015, None, None, None, 1.5, 1.0, 2, 1, 1) in found
    assert len({r[0] for r in found}) == 16


COLUMNS = "order_id string, customer_id string, order_date string, region string, segment string, category string, sales double, profit double, quantity long"


def test_missing_ids_and_repeated_lines(spark):
    line = ("o1", "c1", "1/2/2015", "West", None, "Pens", 2.0, None, 1)
    rows = [line, line, (None, "c1", *line[2:]), (None, None, "1/2/2015", "East", None, "Pens", None, None, None), ("o1", "c2", *line[2:5], "Chairs", 1.0, 0.5, 1)]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard_totals(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found["", None, None, None, None] == (7.0, 0.5, 4, 1, 2)
    assert found["region", None, "East", None, None] == (None, None, None, 0, 0)
    assert found["segment", None, None, None, None] == found["", None, None, None, None]
    assert found["region,category", None, "West", None, "Pens"] == (6.0, None, 3, 1, 1)
    assert dashboard_totals(spark.createDataFrame([], COLUMNS)).collect() == []


def test_ids_are_not_repeated_for_every_total_before_a_shuffle(spark):
    plan = dashboard_totals(spark.createDataFrame([], COLUMNS))._jdf.queryExecution().sparkPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\], functions", plan)
    assert keys and not any("id#" in k and "region#" in k for k in keys)
