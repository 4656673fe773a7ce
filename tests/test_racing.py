"""Racing reports against their reference SQL, plus alignment rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from keelson.plans import racing as r
from keelson.sources.schemas import CAR_POSITIONS, CAR_SAMPLES, RACE_LAPS
from oracle import assert_matches_sql

CASES = [
    (r.run_schedule, r.SCHEDULE_SQL),
    (r.run_round, r.ROUND_SQL),
    (r.run_session_table, r.SESSION_TABLE_SQL),
    (r.run_laps_in_seconds, r.LAPS_IN_SECONDS_SQL),
    (r.run_driver_roster, r.DRIVER_ROSTER_SQL),
    (r.run_driver_fastest_laps, r.DRIVER_FASTEST_LAPS_SQL),
    (r.run_session_fastest_lap, r.SESSION_FASTEST_LAP_SQL),
    (r.run_top_pace, r.TOP_PACE_SQL),
    (r.run_stint_summary, r.STINT_SUMMARY_SQL),
    (r.run_lap_telemetry, r.LAP_TELEMETRY_SQL),
    (r.run_speed_trace, r.SPEED_TRACE_SQL),
    (r.run_gear_trace, r.GEAR_TRACE_SQL),
    (r.run_lap_speed_stats, r.LAP_SPEED_STATS_SQL),
    (r.run_telemetry_quality, r.TELEMETRY_QUALITY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


KEY = {"season": 2021, "round_number": 1, "session": "R", "driver": "ABC"}


def test_alignment_interpolates_and_carries_gear(spark):
    laps = _frame(spark, RACE_LAPS, [
        {**KEY, "lap_number": 1, "lap_time_us": 100, "lap_start_time_us": 0, "time_us": 100,
         "is_personal_best": True},
    ])
    car = _frame(spark, CAR_SAMPLES, [
        {**KEY, "session_time_us": 10, "speed": 100.0, "n_gear": 3},
        {**KEY, "session_time_us": 10, "speed": 100.0, "n_gear": 3},
        {**KEY, "session_time_us": 50, "speed": 200.0, "n_gear": 5},
        {**KEY, "session_time_us": 150, "speed": 999.0, "n_gear": 8},
    ])
    pos = _frame(spark, CAR_POSITIONS, [
        {**KEY, "session_time_us": 5, "x": 0.0, "y": 0.0},
        {**KEY, "session_time_us": 30, "x": 10.0, "y": 20.0},
        {**KEY, "session_time_us": 60, "x": 40.0, "y": 20.0},
    ])
    got = {(row.session_time_us, row.source): row for row in r.lap_telemetry(laps, car, pos).collect()}
    assert sorted(got) == [(5, "pos"), (10, "car"), (30, "pos"), (50, "car"), (60, "pos")]
    assert got[(10, "car")].x == pytest.approx(2.0) and got[(10, "car")].y == pytest.approx(4.0)
    assert got[(30, "pos")].speed == pytest.approx(150.0) and got[(30, "pos")].n_gear == 3
    assert got[(5, "pos")].speed == 100.0 and got[(5, "pos")].n_gear == 3
    assert got[(60, "pos")].speed == 200.0 and got[(60, "pos")].n_gear == 5
    segs = r.speed_trace(laps, car, pos).orderBy("seq").collect()
    assert [s.seq for s in segs] == [0, 1, 2, 3]
    assert segs[0].speed_scaled == 0.0 and segs[3].speed_scaled == 1.0


def test_lap_speed_stats_boundary_sample_in_both_laps(spark):
    laps = _frame(spark, RACE_LAPS, [
        {**KEY, "lap_number": 1, "lap_start_time_us": 0, "time_us": 100},
        {**KEY, "lap_number": 2, "lap_start_time_us": 100, "time_us": 200_000_000},
        {**KEY, "lap_number": 3, "lap_start_time_us": 300_000_000, "time_us": 400_000_000},
    ])
    car = _frame(spark, CAR_SAMPLES, [
        {**KEY, "session_time_us": 100, "speed": 10.0, "throttle": 100.0, "brake": False},
        {**KEY, "session_time_us": 150_000_000, "speed": 30.0, "throttle": 50.0, "brake": True},
    ])
    got = {row.lap_number: row for row in r.lap_speed_stats(laps, car).collect()}
    assert got[1].samples == 1 and got[2].samples == 2 and got[3].samples == 0
    assert got[2].mean_speed == 20.0 and got[2].brake_share == 0.5
    assert got[3].max_speed is None


def test_unknown_session_table_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        r.session_table(spark, sf001, "tyres", 2021, 1, "R")


def test_every_session_table_is_served_by_name(spark, sf001):
    for name, table in r.SESSION_TABLES.items():
        rows = r.read(spark, sf001, table)
        key = rows.select(*r.SESSION).first()
        same = rows.where((rows.season == key.season) & (rows.round_number == key.round_number) & (rows.session == key.session))
        found = r.session_table(spark, sf001, name, *key)
        assert found.columns == rows.columns and found.count() == same.count() > 0


def test_speed_quantiles_within_rank_error(spark, sf001):
    car = r.read(spark, sf001, "car_samples")
    got = r.speed_quantiles_approx(car).collect()
    pdf = car.distinct().toPandas()
    for row in got:
        g = pdf[(pdf.season == row.season) & (pdf.round_number == row.round_number)
                & (pdf.session == row.session) & (pdf.driver == row.driver)]
        vals = sorted(g.speed.tolist())
        n = len(vals)
        assert row.samples == n and row.max_speed == max(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert v in vals and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_longest_gap_spans_chunks_and_single_time_is_null(spark):
    times = [("a", 0), ("a", 10), ("a", 200_000_000), ("a", 200_000_005), ("a", 200_000_005), ("b", 7)]
    rows = [(2020, 1, "R", driver, t, None if t == 10 else 1.0) for driver, t in times]
    car = spark.createDataFrame(rows, "season long, round_number long, session string, driver string, session_time_us long, rpm double")
    found = {x.driver: (x.rows, x.repeats, x.null_rpm, x.max_gap_us, x.first_us, x.last_us) for x in r.telemetry_quality(car).collect()}
    assert found == {"a": (5, 1, 1, 199_999_990, 0, 200_000_005), "b": (1, 0, 0, None, 7, 7)}
