"""Store reports against their reference SQL, plus date and basket rules."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from keelson.plans import store as st
from keelson.sources.schemas import STORE_ORDERS
from oracle import assert_matches_sql

CASES = [
    (st.run_date_features, st.DATE_FEATURES_SQL),
    (st.run_profit_by_subcategory, st.PROFIT_BY_SUBCATEGORY_SQL),
    (st.run_top_states, st.TOP_STATES_SQL),
    (st.run_discount_impact, st.DISCOUNT_IMPACT_SQL),
    (st.run_loss_products, st.LOSS_PRODUCTS_SQL),
    (st.run_delivery_by_ship_mode, st.DELIVERY_BY_SHIP_MODE_SQL),
    (st.run_profit_by_ship_mode, st.PROFIT_BY_SHIP_MODE_SQL),
    (st.run_region_ship_mode, st.REGION_SHIP_MODE_SQL),
    (st.run_segment_value, st.SEGMENT_VALUE_SQL),
    (st.run_top_customers, st.TOP_CUSTOMERS_SQL),
    (st.run_customer_behaviour, st.CUSTOMER_BEHAVIOUR_SQL),
    (st.run_monthly_trend, st.MONTHLY_TREND_SQL),
    (st.run_peak_months, st.PEAK_MONTHS_SQL),
    (st.run_sales_per_unit, st.SALES_PER_UNIT_SQL),
    (st.run_baskets, st.BASKETS_SQL),
    (st.run_product_pairs, st.PRODUCT_PAIRS_SQL),
    (st.run_postal_code_check, st.POSTAL_CODE_CHECK_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def _lines(spark, rows):
    names = [f.name for f in STORE_ORDERS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, STORE_ORDERS)


def test_day_first_parsing(spark):
    rows = [
        {"row_id": 1, "order_id": "A", "order_date": "3/4/2016", "ship_date": "8/4/2016"},
        {"row_id": 2, "order_id": "A", "order_date": "2016-04-03", "ship_date": "8/4/2016"},
        {"row_id": 3, "order_id": "B", "order_date": "12/29/2016", "ship_date": ""},
    ]
    got = {r.row_id: r for r in st.date_features_report(_lines(spark, rows)).collect()}
    assert str(got[1].order_day) == "2016-04-03" and got[1].delivery_days == 5
    assert got[1].order_month == 4
    assert got[2].order_day is None and got[2].delivery_days is None
    assert got[3].order_day is None and got[3].ship_day is None


def test_baskets_keep_row_order_repeats_and_nulls(spark):
    rows = [
        {"row_id": 3, "order_id": "A", "product_name": "Pen"},
        {"row_id": 1, "order_id": "A", "product_name": "Ink"},
        {"row_id": 2, "order_id": "A", "product_name": None},
        {"row_id": 4, "order_id": "A", "product_name": "Pen"},
    ]
    r = st.baskets(_lines(spark, rows)).collect()[0]
    assert r.products == ["Ink", None, "Pen", "Pen"] and r.n_lines == 4


def test_product_pairs_match_brute_force(spark, odd):
    orders = st.read_orders(spark, odd)
    got = {(r.product_a, r.product_b): r.orders for r in st.product_pairs(orders, 2).collect()}
    baskets = {}
    for r in orders.select("order_id", "product_name").collect():
        if r.product_name is not None:
            baskets.setdefault(r.order_id, set()).add(r.product_name)
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    want = {p: n for p, n in counts.items() if n >= 2}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_product_pairs_lift_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(st.run_product_pairs_lift(spark, root), root, st.PRODUCT_PAIRS_LIFT_SQL)
