"""Related artists: two made-up kinds of music whose artists never share a search."""

from __future__ import annotations

import random

import pytest

from keelson.plans.related_artists import related_artists

COLUMNS = "search_text string, artist_id string, artist_name string"


@pytest.fixture(scope="module")
def two_kinds():
    """Searches return three artists of one kind and often a star; the first two of a kind never meet."""
    rng, rows = random.Random(5), []
    for n in range(400):
        kind = "folk" if n % 2 else "metal"
        for i in rng.sample(range(12), 3):
            rows.append((f"{kind} {n}", f"{kind}{i}", f"The {kind} {i}"))
        if n % 3:
            rows.append((f"{kind} {n}", "star", "Star"))
    apart = {t for t, a, _ in rows if a[-1] == "0" and a[-2:] != "10"} & {t for t, a, _ in rows if a in ("folk1", "metal1")}
    return [r for r in rows if r[0] not in apart]


def test_relations_stay_within_a_kind_and_reach_artists_never_returned_together(spark, two_kinds):
    # Twelve relations: the eleven others of the kind and the star.
    found = related_artists(spark.createDataFrame(two_kinds, COLUMNS), related=12, factors=4).collect()
    same = [r.artist_id[:4] == r.related_id[:4] for r in found if "star" not in (r.artist_id, r.related_id)]
    assert sum(same) >= 0.95 * len(same)
    unseen = {(r.artist_id, r.related_id) for r in found if r.shared_searches == 0}
    assert {("folk0", "folk1"), ("metal1", "metal0")} <= unseen
    together = {}
    for text in {t for t, _, _ in two_kinds}:
        here = {a for t, a, _ in two_kinds if t == text}
        for pair in ((a, b) for a in here for b in here):
            together[pair] = together.get(pair, 0) + 1
    assert all(r.shared_searches == together.get((r.artist_id, r.related_id), 0) for r in found)


def test_ranks_names_and_spellings(spark):
    rows = [("Folk", "a", "A"), (" folk ", "b", "B"), ("FOLK", "a", "A"), ("x", None, "?"), ("y", "c", "C")]
    found = related_artists(spark.createDataFrame(rows, COLUMNS), related=1).collect()
    first = {r.artist_id: r for r in found}
    assert (first["a"].related_name, first["a"].rank, first["a"].shared_searches) == ("B", 1, 1)
    assert len(found) == len(first) and all(r.artist_id != r.related_id for r in found)


def test_no_searches(spark):
    assert related_artists(spark.createDataFrame([], COLUMNS)).count() == 0
