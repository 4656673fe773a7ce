"""Placing car samples on the track while both streams still arrive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from keelson.sources import read_table
from keelson.sources.schemas import CAR_POSITIONS, CAR_SAMPLES
from keelson.streaming import placement
from oracle import assert_matches_sql

MINUTE = 60_000_000
START = dt.datetime(2021, 5, 2, 15)


def _cars(spark, *seconds, driver="AAA"):
    rows = [
        (2021, 3, "Race", driver, int(s * 1e6), START + dt.timedelta(seconds=s), 9000.0, 200.0, 5, 80.0, False, 0)
        for s in seconds
    ]
    return spark.createDataFrame(rows, CAR_SAMPLES)


def _positions(spark, *places, driver="AAA"):
    rows = [
        (2021, 3, "Race", driver, int(s * 1e6), START + dt.timedelta(seconds=s), x, -x, 0.0, "OnTrack") for s, x in places
    ]
    return spark.createDataFrame(rows, CAR_POSITIONS)


def _land(df, root, name):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _placed(spark, root, out):
    rows = placement.run_placement(spark, root, out).collect()
    return {(r.driver, r.session_time_us / 1e6): (r.x, r.y) for r in rows}


def test_late_positions_correct_samples_many_minutes_away(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(_cars(spark, 10, 300, 300, 610), root, "car_samples")
    _land(_positions(spark, (0, 0.0)), root, "car_positions")
    # With positions on one side only, the nearest one's values hold.
    assert set(_placed(spark, root, out).values()) == {(0.0, 0.0)}
    _land(_positions(spark, (600, 600.0)), root, "car_positions")
    assert _placed(spark, root, out) == {("AAA", 10): (10, -10), ("AAA", 300): (300, -300), ("AAA", 610): (600, -600)}
    # A position at a sample's own time gives its values, and moves the sample before it.
    _land(_positions(spark, (300, 0.0)), root, "car_positions")
    assert _placed(spark, root, out) == {("AAA", 10): (0, 0), ("AAA", 300): (0, 0), ("AAA", 610): (600, -600)}


def test_driver_without_positions_has_no_place_until_they_arrive(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(_cars(spark, 5, driver="BBB"), root, "car_samples")
    _land(_positions(spark, (5, 1.0)), root, "car_positions")
    assert _placed(spark, root, out) == {("BBB", 5): (None, None)}
    _land(_positions(spark, (1000, 7.0), driver="BBB"), root, "car_positions")
    assert _placed(spark, root, out) == {("BBB", 5): (7, -7)}


def test_only_minutes_around_a_new_position_are_placed_again(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(_cars(spark, *range(30, 900, 60)), root, "car_samples")
    _land(_positions(spark, *[(s, float(s)) for s in range(0, 900, 60)]), root, "car_positions")
    _placed(spark, root, out)
    _land(_positions(spark, (425, 0.0)), root, "car_positions")
    _placed(spark, root, out)
    again = spark.read.parquet(f"{out}/placed/changes/epoch=1")
    assert {r.session_time_us // MINUTE for r in again.collect()} == {6, 7, 8}


@pytest.mark.parametrize("latest_first", [False, True])
def test_any_arrival_order_and_a_restart_give_the_batch_answer(spark, odd, tmp_path, latest_first):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    tables = {name: read_table(spark, odd, name) for name in ("car_samples", "car_positions")}
    middle = tables["car_positions"].selectExpr("median(session_time_us) m").first().m
    for late in (latest_first, not latest_first):
        for name, rows in tables.items():
            # The two streams arrive in opposite order.
            newer = late if name == "car_samples" else not late
            _land(rows.where(f"session_time_us {'>=' if newer else '<'} {middle}"), root, name)
        result = placement.run_placement(spark, root, out)
    assert_matches_sql(result, odd, placement.LIVE_TELEMETRY_SQL)


def test_replayed_batch_changes_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    columns = placement.LOG.fieldNames()
    cars = read_table(spark, odd, "car_samples").selectExpr("*", "'car' kind", "double(null) x", "double(null) y").select(columns)
    for _ in range(2):
        placement.placement_batch(out, cars, 0)
    assert placement.placed_table(out).read(spark).count() == cars.distinct().count()


def test_batch_without_samples_leaves_the_table_empty(spark, tmp_path):
    placement.placement_batch(str(tmp_path), spark.createDataFrame([], placement.LOG), 0)
    assert placement.placed_table(str(tmp_path)).read(spark).collect() == []
