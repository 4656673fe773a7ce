"""Rules on clock times, case folding and JSON bodies, with results worked out by hand."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelson.functions import (
    elapsed_days,
    elapsed_seconds,
    fold_text,
    parse_timestamp,
    parse_timestamp_strict,
    whole_hour,
    whole_minute,
)
from keelson.plans.store import postal_code_check


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clock_times_do_not_depend_on_the_zone(spark, zone):
    # 02:00 to 03:00 on 10 March 2024 does not exist in New York.
    row = spark.sql("select timestamp_ntz'2024-03-10 02:45:10.5' t, timestamp_ntz'2024-03-09 02:45:10.5' s, '3/10/2024 2:30' x")
    found = row.select(
        whole_hour("t").alias("hour"), whole_minute("t").alias("minute"), elapsed_seconds("s", "t").alias("seconds"),
        elapsed_days("s", "t").alias("days"), parse_timestamp("x").alias("x"), parse_timestamp_strict("x").alias("y"),
    ).selectExpr("string(hour)", "string(minute)", "seconds", "days", "string(x)", "string(y)").first()
    assert found[:2] == ("2024-03-10 02:00:00", "2024-03-10 02:45:00")
    assert (float(found[2]), found[3]) == (86_400.0, 1)
    assert found[4] == found[5] == "2024-03-10 02:30:00"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parse_fails_on_other_text(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = spark.createDataFrame([("2024-03-10",), (None,)], "x string")
        assert texts.where("x is null").select(parse_timestamp_strict("x")).first()[0] is None
        with pytest.raises(PySparkException):
            texts.select(parse_timestamp_strict("x")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_folding_equals_unicode_case_folding(spark):
    # Cherokee folds to capitals in Unicode and to small letters here: groups are the same.
    letters = [chr(i) for i in range(0x10000) if unicodedata.category(chr(i)).startswith("L")]
    letters = [c for c in letters if "CHEROKEE" not in unicodedata.name(c, "")] + ["Stra\u00dfe", "STRASSE", "\u039f\u0394\u039f\u03a3"]
    found = spark.createDataFrame([(c,) for c in letters], "c string").select("c", fold_text("c").alias("f")).collect()
    assert [r.c for r in found if r.f != r.c.casefold()] == []


def test_postal_code_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("12345\n", "1/2/2015", "1/2/2015"), ("01234", "1/2/2015", "1/2/2015")],
                                 "postal_code string, order_date string, ship_date string")
    found = {r.check: r.bad_rows for r in postal_code_check(rows).collect()}
    assert found["postal_code_not_5_digits"] == 1
