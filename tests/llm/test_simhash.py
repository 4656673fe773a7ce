from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicates, text_fingerprint


def plain_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\r\n", "a", "A b\x0bc d E", "ÉTÉ \u0085x y z w v", "x y " * 700])
def test_fingerprint_equals_plain_version(text):
    assert text_fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("segments", [5, 8, 12])
def test_links_equal_all_pairs(spark, segments):
    draw = random.Random(3)
    values = {0}
    for _ in range(60):
        start = draw.getrandbits(64)
        values.add(start)
        for _ in range(6):
            values.add(start ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, segments).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert got == want


def _components(links):
    """Least value reachable from each linked one, by repeated passes over the links."""
    low = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


@pytest.mark.parametrize("segments", [5, 12])
def test_spanning_links_join_the_same_values(spark, segments):
    draw = random.Random(4)
    values = set()
    for _ in range(40):
        # Chains whose ends are far apart, and groups around one value.
        at = draw.getrandbits(64)
        for _ in range(12):
            values |= {at, at ^ sum(1 << b for b in draw.sample(range(64), 4))}
            at ^= sum(1 << b for b in draw.sample(range(64), draw.choice([0, 3, 4])))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    every = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    some = {tuple(r) for r in fingerprint_links(prints, 4, segments, spanning=True).collect()}
    assert some <= every and _components(some) == _components(every)


def test_a_large_group_gives_few_spanning_links(spark):
    group = [sum(1 << b for b in bits) for bits in itertools.combinations(range(55), 2)]
    prints = spark.createDataFrame([(v,) for v in group], "fp long")
    links = fingerprint_links(prints, spanning=True)
    assert links.count() < 40 * len(group)
    found = {r.node for r in connected_components(links).collect()}
    assert len(found) == len(group) - 1


@pytest.mark.parametrize("spanning", [False, True])
def test_signed_values_are_never_broadcast(spark, capsys, spanning):
    links = fingerprint_links(spark.range(1000).select(F.xxhash64("id").alias("fp")), spanning=spanning)
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_components_of_a_chain_a_star_and_a_circle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(201, 200), (202, 201), (200, 202), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {201: 200, 202: 200}
    assert {k: v for k, v in found.items() if k != v} == want


def test_odd_rows_have_components(odd_docs, no_docs):
    found = sorted(map(tuple, near_duplicates(odd_docs).collect()), key=str)
    by_id = {i: (f, c) for i, f, c in found}
    assert len(found) == odd_docs.count()
    assert by_id[2] == by_id[3] == ("0" * 16, 2)
    assert by_id[6][1] == by_id[1][1] == 1
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_a_group_stays(odd_docs):
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, 5, None]
