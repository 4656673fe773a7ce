"""Attribution: a chain solved by hand, and random journeys replayed path by path."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from keelson.plans.attribution import attribution
from keelson.sources.schemas import EVENTS

START = dt.datetime(2024, 3, 9, 12)


def events(spark, rows):
    """Events of (user, hours after START, type, value); made up for the test."""
    full = [(i, None if h is None else START + dt.timedelta(hours=h), u, kind, value, None) for i, (u, h, kind, value) in enumerate(rows)]
    return spark.createDataFrame(full, EVENTS)


def replayed(rows):
    """Paths one by one, and each chance by following the chain until little is left of it."""
    users = defaultdict(list)
    for i, (user, hour, kind, value) in enumerate(rows):
        if None not in (user, hour, kind):
            users[user].append((hour, i, kind))
    paths = []
    for found in users.values():
        path = []
        for _, _, kind in sorted(found):
            if kind == "purchase":
                paths.append((path, True))
                path = []
            else:
                path.append(kind)
        if path:
            paths.append((path, False))
    moves = defaultdict(Counter)
    for path, bought in paths:
        states = [0, *path, 1 if bought else 2]
        for a, b in zip(states, states[1:]):
            moves[a][b] += 1

    def chance(without=None):
        here, bought = {0: 1.0}, 0.0
        for _ in range(3000):
            after = Counter()
            for state, p in here.items():
                for following, n in moves[state].items():
                    if following == 1:
                        bought += p * n / moves[state].total()
                    elif following not in (2, without):
                        after[following] += p * n / moves[state].total()
            here = after
        return bought

    whole = chance()
    kinds = {kind for path, _ in paths for kind in path}
    return {k: (sum(k in path for path, _ in paths), 1 - chance(k) / whole) for k in kinds}


def test_worked_example(spark):
    rows = [
        (1, 0, "ad", 1.0), (1, 30, "visit", 1.0), (1, 60, "purchase", 10.0),  # over three days
        (2, 0, "ad", 1.0), (3, 0, "visit", 1.0), (3, 1, "purchase", 5.5), (3, 2, "purchase", None),
        (None, 0, "ad", 1.0), (4, None, "ad", 1.0), (5, 0, None, 1.0),
    ]
    found = {r.event_type: r for r in attribution(events(spark, rows)).collect()}
    # start: ad 2/4, visit 1/4, bought 1/4; ad: visit 1/2, lost 1/2; visit: bought always. p = 3/4.
    assert found["ad"].removal_effect == pytest.approx(1 / 3) and found["visit"].removal_effect == pytest.approx(2 / 3)
    assert [found[k].paths for k in ("ad", "visit")] == [2, 2]
    assert found["visit"].purchases == pytest.approx(2) and found["ad"].purchase_value == pytest.approx(15.5 / 3)


def test_equals_paths_followed_one_by_one(spark):
    draw = random.Random(6)
    kinds = ["view", "click", "signup", "error", "purchase"]
    rows = [(draw.choice([1, 1, 1, *range(2, 40)]), draw.randrange(400), draw.choice(kinds), 1.0) for _ in range(900)]
    table = events(spark, rows)
    found = attribution(table.union(table.limit(50))).collect()
    expected = replayed(rows)
    assert {r.event_type: r.paths for r in found} == {k: n for k, (n, _) in expected.items()}
    for row in found:
        assert row.removal_effect == pytest.approx(expected[row.event_type][1], abs=1e-9)
    assert sum(r.share for r in found) == pytest.approx(1)


def test_without_purchases_or_events(spark):
    found = attribution(events(spark, [(1, 0, "view", 1.0)])).collect()
    assert [tuple(r) for r in found] == [("view", 1, None, None, None, None)]
    assert attribution(events(spark, [])).count() == 0
    assert attribution(events(spark, [(1, 0, "purchase", 1.0)])).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shares_of_the_stored_events_add_up(spark, request, which):
    from keelson.plans.attribution import run_attribution

    found = run_attribution(spark, request.getfixturevalue(which)).collect()
    assert len(found) >= 3 and sum(r.share for r in found) == pytest.approx(1)
