"""Exact ranks and quantiles against sorting in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keelson.operators.ranks import with_rows_below
from keelson.operators.statistics import exact_quantiles, value_histogram

DRAW = random.Random(5)
GROUPS = {
    "skewed": [1] * 700 + [DRAW.randint(0, 10**6) for _ in range(300)],
    "two": [4, 9],
    "same": [3] * 50,
    None: [DRAW.randint(-50, 50) for _ in range(201)],
}


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(g, v) for g, vs in GROUPS.items() for v in vs] + [("two", None), ("none", None)], "g string, v long")


def test_rows_below_are_exact_per_group(values):
    for row in with_rows_below(value_histogram(values, ["g"], "v"), ["g"], "v", slices=7).collect():
        assert row["_below"] == sum(v < row.v for v in GROUPS[row.g])
        assert row["_total"] == len(GROUPS[row.g])


def test_quantiles_equal_linear_interpolation(values):
    found = {r.g: (r.low, r.mid, r.high) for r in exact_quantiles(values, ["g"], "v", [0.1, 0.5, 0.75], ["low", "mid", "high"]).collect()}
    assert found.keys() == GROUPS.keys()
    for group, got in found.items():
        assert got == pytest.approx(tuple(np.quantile(GROUPS[group], [0.1, 0.5, 0.75])))


def test_no_values_give_null(values):
    assert exact_quantiles(values.where("v is null"), [], "v", [0.5], ["mid"]).first().mid is None
