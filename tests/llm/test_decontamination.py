from __future__ import annotations

import random

from keelson.llm.decontamination import overlaps, without_overlaps

WORDS = [a + b for a in "bcdfghjklm" for b in ("a", "e", "i", "o", "u", "an", "er", "is")]


def test_finds_whole_partial_and_changed_passages_only(spark):
    draw = random.Random(5)
    prose = lambda n: [draw.choice(WORDS) for _ in range(n)]
    items = {i: prose(40) for i in range(20)} | {20: prose(10), 21: prose(4)}
    changed = list(items[3])
    for place in range(4, 40, 9):
        changed[place] = "other"
    docs = {
        1: prose(300) + items[0] + prose(50),
        2: [w.upper() + "," for w in items[1]],
        3: prose(50) + items[2][10:30] + prose(9),
        4: prose(20) + changed + prose(700),
        5: prose(900),
        6: prose(30) + items[5][:8] + prose(30),
        7: prose(5) + items[20] + prose(3),
        8: items[21] * 3,
        9: [*prose(30), "\n", *items[21], "!\r\n", *prose(4)],
        10: items[21],
    }
    text = lambda words: " ".join(words)
    found = overlaps(
        spark.createDataFrame([(i, text(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, text(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 3), (7, 20), (9, 21), (10, 21)}
    assert all(0.8 <= r.similarity <= 1 for r in found)


def agrees(document: list[str], item: list[str]) -> bool:
    """Whether any 13 neighbouring words of both, place by place, agree in at least 0.8 of them."""
    size = min(13, len(item))
    pairs = ((a, b) for a in range(len(document) - size + 1) for b in range(len(item) - size + 1))
    return any(sum(x == y for x, y in zip(document[a : a + size], item[b : b + size])) >= 0.8 * size for a, b in pairs)


def test_finds_all_that_comparing_every_place_finds(spark):
    draw = random.Random(11)
    prose = lambda n: [draw.choice(WORDS) for _ in range(n)]
    shared = prose(9)  # begins a third of the passages
    items = {i: (shared if i % 3 == 0 else []) + prose(draw.randint(9, 40)) for i in range(40)}
    docs = {}
    for n in range(400):
        item = items[draw.randrange(40)]
        size = min(len(item), draw.randint(11, 16))
        start = draw.randint(0, len(item) - size)
        part = item[start : start + size]
        for place in draw.sample(range(size), draw.randint(0, 3)):
            part[place] = "other"
        docs[n] = prose(draw.randint(0, 20)) + part + prose(draw.randint(0, 20))
    expected = {(n, i) for n, words in docs.items() for i, item in items.items() if agrees(words, item)}
    found = overlaps(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and 150 < len(expected) < 500


def test_odd_rows_pass_unless_they_hold_a_passage(spark, odd_docs, no_docs):
    test_set = spark.createDataFrame(
        [(1, "Two three four five six seven eight nine ten"), (2, None), (3, ""), (None, "too short")], "item_id long, text string"
    )
    kept = without_overlaps(odd_docs, test_set)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 4, 4, 5, None]
    assert overlaps(no_docs, test_set).count() == 0
    assert without_overlaps(odd_docs, test_set.where("false")).count() == odd_docs.count()


def test_runs_without_python_code(spark, odd_docs):
    plan = overlaps(odd_docs, odd_docs.selectExpr("doc_id as item_id", "text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
