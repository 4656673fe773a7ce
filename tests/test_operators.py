"""Generic operators: CSV scans, unions, column checks, last-k."""

from __future__ import annotations

import pytest

from keelson.operators.ranking import last_k
from keelson.operators.sets import drop_columns, union_all
from keelson.sources.csv import read_headed_csv


def test_latin1_csv_with_null_tokens_and_doubled_quotes(spark, tmp_path):
    # Rows made up for the test: an accented name, a quoted comma, a doubled quote, 'NA' text.
    text = 'name,territory,amount\n"Café ""Lune"", Paris",NA,1.5\nZoë,EMEA,NULL\n'
    path = tmp_path / "in.csv"
    path.write_bytes(text.encode("iso-8859-1"))
    df = read_headed_csv(spark, str(path), "name string, territory string, amount string",
                         encoding="ISO-8859-1", null_tokens={"amount": ["NULL"]})
    rows = [tuple(r) for r in df.collect()]
    assert rows == [('Café "Lune", Paris', "NA", "1.5"), ("Zoë", "EMEA", None)]
    inferred = read_headed_csv(spark, str(path), encoding="ISO-8859-1")
    assert inferred.columns == ["name", "territory", "amount"]


def test_union_all_keeps_repeats_and_branch_order(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, n int")
    got = sorted(tuple(r) for r in union_all([a, b], "branch").collect())
    assert got == [(1, "x", 0), (2, "y", 1), (2, "y", 1)]


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])


def test_last_k_returns_tail_in_order(spark):
    df = spark.createDataFrame([(i,) for i in range(20)] + [(None,)], "v int")
    assert [r.v for r in last_k(df, 3, [("v", True)]).collect()] == [18, 19, None]
    assert [r.v for r in last_k(df, 2, [("v", False)]).collect()] == [0, None]


def _brute_box(values):
    import numpy as np

    a = np.array(sorted(values), dtype=float)
    q1, med, q3 = np.quantile(a, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = a[(a >= lo) & (a <= hi)]
    return (len(a), q1, med, q3, inside.min(), inside.max(), int(((a < lo) | (a > hi)).sum()))


def test_box_stats_match_brute_force_with_null_group_and_repeats(spark):
    from keelson.operators.statistics import box_stats

    # Rows made up for the test: a null group, repeated values, an outlier and null values.
    rows = [("a", v) for v in [1, 2, 2, 3, 4, 4, 4, 5, 100]] + [(None, v) for v in [7, 7, 8]]
    rows += [("b", None), ("b", 3), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = {r["g"]: r for r in box_stats(df, ["g"], "v").collect()}
    assert set(got) == {"a", None, "b"}
    for g in got:
        want = _brute_box([v for k, v in rows if k == g and v is not None])
        r = got[g]
        have = (r["values"], r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"])
        assert have == pytest.approx(want)


def test_pairs_of_a_basket_of_several_chunks_equal_brute_force(spark, monkeypatch):
    from itertools import combinations

    from keelson.operators import baskets

    monkeypatch.setattr(baskets, "CHUNK_ITEMS", 3)
    given = {1: "abcdefghijk", 2: "abcxyz", 3: "ka", 4: "q"}
    rows = [(basket, item) for basket, items in given.items() for item in items]
    found = baskets.pair_support(spark.createDataFrame(rows, "b long, i string"), "b", "i", 1).collect()
    want = {}
    for items in given.values():
        for pair in combinations(sorted(items), 2):
            want[pair] = want.get(pair, 0) + 1
    assert {(r.item_a, r.item_b): r.orders for r in found} == want
