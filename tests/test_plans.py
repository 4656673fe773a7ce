"""Plan checks and partition independence of the registered analyses."""

from __future__ import annotations

import pytest

from keelson.plans import delivery, sales

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(delivery.run_avg_rating(spark, sf001))
    assert "ReadSchema: struct<service_rating:bigint>" in plan
