"""Similar names against a comparison of every pair."""

from __future__ import annotations

import random

from keelson.operators.similar_text import similar_pairs
from keelson.plans.similar_names import run_similar_names, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def changed(draw: random.Random, text: str) -> str:
    for _ in range(draw.randint(0, 4)):
        at = draw.randint(0, len(text))
        text = text[:at] + draw.choice(["", "a", "é", "\U0001f600"]) + text[at + draw.randint(0, 1) :]
    return text


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(12)
    stems = ["".join(draw.choices("abcé", k=draw.randint(0, 14))) for _ in range(40)]
    texts = sorted({changed(draw, stem) for stem in stems for _ in range(8)} | {"", "a", "ab", "abc"})
    table = spark.createDataFrame([(t,) for t in [*texts, *texts[:9], None]], "name string")
    for limit in (0, 1, 2, 3):
        expected = {(a, b, edits(a, b)) for i, a in enumerate(texts) for b in texts[i + 1 :] if edits(a, b) <= limit}
        found = [tuple(r) for r in similar_pairs(table, "name", limit).collect()]
        assert set(found) == expected and len(found) == len(expected)


def test_stored_names_and_their_lines(spark):
    # Made-up names.
    names = ["Ana  Silva", "ANA SILVA ", "Ana Silvas", "Anna Silvass", "Bo Li", "Bo Li", None]
    found = similar_names(spark.createDataFrame([(n,) for n in names], "customer_name string"), "customer_name")
    assert {tuple(r) for r in found.collect()} == {
        ("ANA SILVA ", "Ana  Silva", 0, 1, 1), ("ANA SILVA ", "Ana Silvas", 1, 1, 1), ("Ana  Silva", "Ana Silvas", 1, 1, 1),
        ("Ana Silvas", "Anna Silvass", 2, 1, 1),
    }


def test_stored_orders(spark, odd):
    found = run_similar_names(spark, odd).collect()
    assert all(r.name_a < r.name_b and 0 <= r.edits <= 2 for r in found)
    assert len({r[:3] for r in found}) == len(found)
