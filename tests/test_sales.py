"""Sales reports against their reference SQL, plus stage rules."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Row

from keelson.plans import sales as s
from oracle import assert_matches_sql

CASES = [
    (s.run_first_line_per_order, s.FIRST_LINE_PER_ORDER_SQL),
    (s.run_order_count, s.ORDER_COUNT_SQL),
    (s.run_by_status_and_line, s.BY_STATUS_AND_LINE_SQL),
    (s.run_large_orders, s.LARGE_ORDERS_SQL),
    (s.run_bulk_orders, s.BULK_ORDERS_SQL),
    (s.run_by_line_and_year, s.BY_LINE_AND_YEAR_SQL),
    (s.run_avg_price_by_line, s.AVG_PRICE_BY_LINE_SQL),
    (s.run_best_month, s.BEST_MONTH_SQL),
    (s.run_earliest_orders, s.EARLIEST_ORDERS_SQL),
    (s.run_top_orders, s.TOP_ORDERS_SQL),
    (s.run_total_price, s.TOTAL_PRICE_SQL),
    (s.run_month_name, s.MONTH_NAME_SQL),
    (s.run_merge_lines, s.MERGE_LINES_SQL),
    (s.run_by_year, s.BY_YEAR_SQL),
    (s.run_quarter_pivot, s.QUARTER_PIVOT_SQL),
    (s.run_avg_msrp_by_line, s.AVG_MSRP_BY_LINE_SQL),
    (s.run_quantity_by_line, s.QUANTITY_BY_LINE_SQL),
    (s.run_by_quarter, s.BY_QUARTER_SQL),
    (s.run_top_order_in_year, s.TOP_ORDER_IN_YEAR_SQL),
    (s.run_export, s.EXPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def _lines(spark, rows):
    cols = s.SOURCE_COLUMNS
    base = dict.fromkeys(cols)
    data = [Row(**{**base, **r}) for r in rows]
    return spark.createDataFrame(data, s.MODEL_ORDERS)


def test_first_line_is_lowest_line_number(spark):
    df = _lines(
        spark,
        [
            {"order_number": 1, "order_line_number": 3, "sales": 30.0, "order_date": "2/24/2003 0:00"},
            {"order_number": 1, "order_line_number": 1, "sales": 10.0, "order_date": "2/24/2003 0:00"},
            {"order_number": 2, "order_line_number": 2, "sales": 5.0, "order_date": "10/1/2003 0:00"},
        ],
    )
    got = sorted((r.order_number, r.order_line_number) for r in s.first_lines(df).collect())
    assert got == [(1, 1), (2, 2)]


def test_month_name_is_full_english(spark):
    df = _lines(spark, [{"order_number": 1, "order_line_number": 1, "order_date": "2/24/2003 0:00"}])
    assert s.month_names(df).collect()[0].month_name == "February"


def test_unparsable_order_date_fails(spark):
    df = _lines(spark, [{"order_number": 1, "order_line_number": 1, "order_date": "2003-02-24"}])
    with pytest.raises((PySparkException, AnalysisException)):
        s.month_names(df).collect()


def test_earliest_orders_sort_text(spark):
    df = _lines(
        spark,
        [
            {"order_number": 1, "order_line_number": 1, "order_date": "2/1/2003 0:00"},
            {"order_number": 2, "order_line_number": 1, "order_date": "10/1/2003 0:00"},
        ],
    )
    assert [r.order_number for r in s.earliest_orders(df, 2).collect()] == [2, 1]


def test_export_round_trip_keeps_odd_text(spark, tmp_path):
    # Names made up for the test: quotes, commas, edge spaces, accents, empty text.
    rows = [
        {"order_number": 1, "order_line_number": 1, "order_date": "2/24/2003 0:00",
         "customer_name": ' "Quoted", Ltd. ', "state": "", "city": "Zürich "},
        {"order_number": 2, "order_line_number": 1, "order_date": "2/24/2003 0:00",
         "customer_name": "Ôtel", "state": None},
    ]
    merged = s.merged_stage(_lines(spark, rows))
    back = s.export(merged, str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(merged.collect())
