"""Laps compared at equal distance and split by pace, against plain loops over every lap."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from keelson.plans.lap_comparison import lap_comparison, run_lap_comparison
from keelson.plans.pace_changes import even_runs, pace_changes, run_pace_changes
from keelson.plans.racing import DRIVER, driver_fastest_laps
from keelson.sources import read_table
from keelson.sources.schemas import CAR_SAMPLES, RACE_LAPS


def lap(driver, number, start, end, time=None, stint=1, best=True):
    """A lap of one session, times in seconds; made up for the test."""
    known = {
        "season": 2021, "round_number": 1, "session": "Q", "driver": driver, "lap_number": number, "stint": stint,
        "lap_start_time_us": int(start * 1e6), "time_us": int(end * 1e6), "is_personal_best": best,
        "lap_time_us": None if time is None else int(time * 1e6),
    }
    return tuple(known.get(c) for c in RACE_LAPS.names)


def sample(driver, at, speed, rpm=1.0):
    """A car sample, its time in seconds; made up for the test."""
    known = {"season": 2021, "round_number": 1, "session": "Q", "driver": driver, "session_time_us": int(at * 1e6), "speed": float(speed), "rpm": rpm}
    return tuple(known.get(c) for c in CAR_SAMPLES.names)


def test_worked_laps(spark):
    laps = [lap("AAA", 3, 100, 110, 10), lap("BBB", 2, 50, 62, 12), lap("CCC", 1, 0, 9, 9), lap("DDD", 1, 0, 5, 5)]
    car = [
        sample("AAA", 101, 100), sample("AAA", 101, 100),  # even speed; the repeat counts once
        sample("BBB", 50, 100), sample("BBB", 54, 0), sample("BBB", 56, 60, 1.0), sample("BBB", 56, 140, 2.0), sample("BBB", 60, 0),
        sample("DDD", 2, 0), sample("AAA", 99, 300),
    ]
    found = lap_comparison(spark.createDataFrame(laps, RACE_LAPS), spark.createDataFrame(car, CAR_SAMPLES), 2)
    rows = {(r.driver, r.stretch): (r.benchmark_driver, *(round(x, 9) for x in (r.time_s, r.time_lost_s, r.total_lost_s))) for r in found.collect()}
    # BBB covers half its distance in 4 s and stands for 2 s there, then again for 2 s at the end.
    assert rows == {
        ("AAA", 1): ("AAA", 5, 0, 0), ("AAA", 2): ("AAA", 5, 0, 0),
        ("BBB", 1): ("AAA", 6, 1, 1), ("BBB", 2): ("AAA", 6, 1, 2),
    }
    whole = lap_comparison(spark.createDataFrame(laps, RACE_LAPS), spark.createDataFrame(car, CAR_SAMPLES), 1).collect()
    assert sorted((r.driver, r.stretch, r.time_s) for r in whole) == [("AAA", 1, 10), ("BBB", 1, 12)]


def seconds_per_stretch(start, end, samples, stretches):
    """One lap driven sample by sample."""
    times = sorted(samples)
    legs, distance = [], 0.0
    for i, t in enumerate(times):
        a, b = start if i == 0 else t, times[i + 1] if i + 1 < len(times) else end
        speed = sum(samples[t]) / len(samples[t])
        legs.append((a, distance, speed))
        distance += speed * (b - a)
    cuts = [start]
    for k in range(1, stretches):
        a, before, speed = [leg for leg in legs if leg[1] <= k * distance / stretches and leg[2] > 0][-1]
        cuts.append(a + (k * distance / stretches - before) / speed)
    return [(b - a) / 1e6 for a, b in zip(cuts, [*cuts[1:], end])]


def test_stored_laps_equal_laps_driven_one_by_one(spark, sf001):
    found = {}
    for r in run_lap_comparison(spark, sf001).collect():
        found.setdefault(tuple(r[c] for c in DRIVER), {})[r.stretch] = r
    laps = {tuple(r[c] for c in DRIVER): r for r in driver_fastest_laps(read_table(spark, sf001, "race_laps")).collect()}
    samples = {}
    for r in read_table(spark, sf001, "car_samples").distinct().collect():
        key = tuple(r[c] for c in DRIVER)
        if key in laps and laps[key].lap_start_time_us <= r.session_time_us <= laps[key].time_us:
            samples.setdefault(key, {}).setdefault(r.session_time_us, []).append(r.speed)
    assert found.keys() == samples.keys() and len(found) > 5
    for key, rows in found.items():
        expected = seconds_per_stretch(laps[key].lap_start_time_us, laps[key].time_us, samples[key], 20)
        assert [rows[k].time_s for k in range(1, 21)] == pytest.approx(expected, abs=1e-6)
        assert sum(r.time_lost_s for r in rows.values()) == pytest.approx(rows[20].total_lost_s, abs=1e-6)


def cheapest(times, penalty):
    """Every way to split, in the order of preference for ties."""
    def cost(run):
        mean = sum(run) / len(run)
        return sum((t - mean) ** 2 for t in run) / 1e12 + penalty

    splits = [(0, *cuts, len(times)) for n in range(len(times)) for cuts in combinations(range(1, len(times)), n)]
    return min(
        (round(sum(cost(times[a:b]) for a, b in zip(s, s[1:])), 9), len(s), [a - b for a, b in zip(s, s[1:])]) for s in splits
    )[2]


def test_runs_equal_the_best_of_all_splits():
    draw = random.Random(9)
    for _ in range(60):
        times = [draw.choice([80, 81, 82, 84]) * 1_000_000 for _ in range(draw.randint(1, 9))]
        assert [-n for n in even_runs(times, 2.0)] == cheapest(times, 2.0)
    assert even_runs([], 2.0) == [] and even_runs([90_000_000] * 30, 2.0) == [30]
    assert even_runs([80_000_000, 82_000_000], 2.0) == [2]  # as dear as two runs


def test_pace_changes(spark, sf001, odd):
    laps = [lap("AAA", n, n, n + 1, 80 if n < 5 else 84, stint=1) for n in range(1, 9)] + [lap("AAA", 9, 9, 10), lap("AAA", 10, 10, 11, stint=2)]
    found = pace_changes(spark.createDataFrame(laps, RACE_LAPS)).orderBy("run").collect()
    assert [tuple(r)[5:] for r in found] == [(1, 1, 4, 4, 80.0, None), (2, 5, 8, 4, 84.0, 4.0)]
    for root in (sf001, odd):
        timed = read_table(spark, root, "race_laps").where("lap_time_us is not null").count()
        assert run_pace_changes(spark, root).agg({"laps": "sum"}).first()[0] == timed
