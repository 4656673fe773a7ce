"""Product sets: every subset of small baskets, and triples against SQL."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from keelson.plans.product_sets import TRIPLES_SQL, product_sets, run_product_sets
from oracle import assert_matches_sql


def test_equals_all_subsets_of_every_basket(spark):
    draw = random.Random(2)
    baskets = [draw.sample("abcdefgé", draw.randint(1, 6)) for _ in range(40)]
    rows = [(f"o{i}", p) for i, basket in enumerate(baskets) for p in basket + basket[:1]]
    counts = Counter(c for basket in baskets for n in range(1, 7) for c in combinations(sorted(basket), n))
    found = {tuple(r.products): r for r in product_sets(spark.createDataFrame(rows, "order_id string, product_name string"), 3).collect()}
    assert {k: r.orders for k, r in found.items()} == {k: n for k, n in counts.items() if n >= 3 and len(k) >= 3}
    for products, row in found.items():
        expected = 1.0
        for p in products:
            expected *= counts[p,] / 40
        assert row.size == len(products) and row.lift == pytest.approx(row.orders / 40 / expected)


def test_no_orders(spark):
    assert product_sets(spark.createDataFrame([], "order_id string, product_name string")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_triples_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(run_product_sets(spark, root).where("size = 3"), root, TRIPLES_SQL)
