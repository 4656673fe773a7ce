"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions import clean_label, percent_label, round_half_even, strip_space

# Unicode White_Space code points.
WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"

TEXT = st.text(alphabet=st.sampled_from(list("aBcÉéß-_ 3'.") + list(WHITE[:6]) + ["\xa0", "　"]), max_size=12)


def py_strip(s):
    return s.strip(WHITE)


def py_title(s):
    return "".join(
        run[:1].title() + run[1:].lower() if unicodedata.category(run[0]).startswith("L") else run
        for run in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s)
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_and_title_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_space("s").alias("a"), clean_label("s").alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == py_strip(v)
        assert r.b == py_title(py_strip(v))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**10), min_size=1, max_size=30))
def test_round_half_even_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x") / 1_000_000.0, 2).alias("r")).collect()]
    want = [float(np.round(v / 1_000_000.0, 2)) for v in values]
    assert got == want


def test_percent_label_rounds_half_even(spark):
    df = spark.createDataFrame([(6.25,), (93.75,), (0.05,), (100.0,)], "p double")
    got = [r.l for r in df.select(percent_label(F.col("p")).alias("l")).collect()]
    assert got == ["6.2%", "93.8%", "0.0%", "100.0%"]


def test_elapsed_days_floor_the_difference(spark):
    import datetime as dt

    from keelson.functions import elapsed_days

    t0 = dt.datetime(2024, 1, 1, 23, 0)
    rows = [(t0, t0 + dt.timedelta(hours=2)), (t0, t0 + dt.timedelta(hours=49)), (t0, t0 - dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [0, 2, -1]


def test_split_on_a_literal_pipe(spark):
    from keelson.functions import split_literal

    df = spark.createDataFrame([("Action|Sci-Fi",), ("Drama",), ("a||b",)], "g string")
    got = [r.p for r in df.select(split_literal("g", "|").alias("p")).collect()]
    assert got == [["Action", "Sci-Fi"], ["Drama"], ["a", "", "b"]]


def test_scale_settings_size_shuffles_to_the_input():
    from keelson.session import scale_settings

    conf = scale_settings(100 * 1024**4)
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_title_case_of_text_holding_the_marker(spark):
    from keelson.functions import title_runs

    # Text made up for the test: it holds the control character the fast path uses.
    df = spark.createDataFrame([("ab\u0001 cd-ef",), ("x-y",)], "s string")
    got = [r.t for r in df.select(title_runs("s").alias("t")).collect()]
    assert got == ["Ab\u0001 Cd-Ef", "X-Y"]
