"""Streaming jobs: final tables equal the batch rule, across batches and restarts."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from keelson.sources import read_table
from keelson.streaming import delivery, music, placement, racing, store
from oracle import assert_matches_sql

CASES = [
    (delivery.run_upsert_stream, delivery.UPSERT_STREAM_SQL),
    (delivery.run_hourly_orders_stream, delivery.HOURLY_ORDERS_STREAM_SQL),
    (music.run_latest_reply_stream, music.LATEST_REPLY_STREAM_SQL),
    (racing.run_telemetry_stream, racing.TELEMETRY_STREAM_SQL),
    (placement.run_live_telemetry_stream, placement.LIVE_TELEMETRY_SQL),
    (store.run_incremental_load, store.INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__module__ + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_single_pass_matches_batch_rule(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def _land(spark, src_root, name, landing, parts, order_col):
    """Split a table into ``parts`` files, newest rows first, under ``landing``."""
    df = read_table(spark, src_root, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col(order_col).desc())))
    folders = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _move_in(folders, target):
    os.makedirs(target, exist_ok=True)
    for f in folders:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.rename(os.path.join(f, name), os.path.join(target, os.path.basename(f) + "-" + name))


STREAMS = [
    ("delivery_orders", "ingested_at", delivery.run_upsert, delivery.UPSERT_STREAM_SQL, None),
    ("delivery_orders", "ingested_at", delivery.run_hourly, delivery.HOURLY_ORDERS_STREAM_SQL, "orders"),
    ("catalog_responses", "fetched_at", music.run_latest_replies, music.LATEST_REPLY_STREAM_SQL, None),
    ("car_samples", "sample_time", racing.run_minutes, racing.TELEMETRY_STREAM_SQL, None),
    ("store_orders", "row_id", store.run_load, store.INCREMENTAL_LOAD_SQL, None),
]


@pytest.mark.parametrize("name,order_col,run,sql,positive", STREAMS, ids=[s[2].__module__ + "." + s[2].__name__ for s in STREAMS])
def test_restart_in_reverse_arrival_order(spark, odd, tmp_path, name, order_col, run, sql, positive):
    # Newest rows arrive first, in three files; the job stops after two and restarts.
    folders = _land(spark, odd, name, str(tmp_path / "split"), 3, order_col)
    root = str(tmp_path / "landing")
    table_dir = os.path.join(root, f"{name}.parquet")
    out = str(tmp_path / "out")
    _move_in(folders[:2], table_dir)
    run(spark, root, out, max_files=1)
    _move_in(folders[2:], table_dir)
    result = run(spark, root, out, max_files=1)
    assert_matches_sql(result, odd, sql)
    # A third run with nothing new changes nothing.
    again = run(spark, root, out, max_files=1)
    assert sorted(again.collect()) == sorted(result.collect())


def test_replayed_batch_is_not_counted_twice(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    batch = read_table(spark, odd, "car_samples")
    racing.minutes_batch(out, batch, 0)
    racing.minutes_batch(out, batch, 0)
    assert_matches_sql(racing.minute_table(out).read(spark), odd, racing.TELEMETRY_STREAM_SQL)


def test_compaction_keeps_the_table(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    orders = read_table(spark, odd, "delivery_orders")
    halves = orders.randomSplit([0.5, 0.5], seed=7)
    delivery.upsert_batch(out, halves[0], 0)
    delivery.order_table(out).compact(spark, 0)
    delivery.upsert_batch(out, halves[1], 1)
    assert_matches_sql(delivery.order_table(out).read(spark), odd, delivery.UPSERT_STREAM_SQL)


def test_periodic_compaction_during_a_stream(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery, "COMPACT_EVERY", 2)
    folders = _land(spark, odd, "delivery_orders", str(tmp_path / "split"), 5, "ingested_at")
    root = str(tmp_path / "landing")
    _move_in(folders, os.path.join(root, "delivery_orders.parquet"))
    out = str(tmp_path / "out")
    result = delivery.run_upsert(spark, root, out, max_files=1)
    assert os.path.isdir(os.path.join(out, "orders", "base"))
    assert_matches_sql(result, odd, delivery.UPSERT_STREAM_SQL)


def test_hourly_totals_follow_a_correction_into_another_hour(spark, tmp_path):
    import datetime as dt

    from keelson.sources.schemas import DELIVERY_ORDERS

    def rec(order_id, hour, value, delay, ingested):
        return (order_id, "c1", "App", "Food", dt.datetime(2024, 1, 1, hour, 15), 30, value, "ok", 4,
                delay, "No", dt.datetime(2024, 1, 2, ingested))

    # Records made up for the test. Batch 2 moves order "a" from 10:00 to 12:00
    # (emptying 10:00); batch 3 brings an older record of "a" that must not win,
    # plus a record without an order id.
    batches = [
        [rec("a", 10, 100, "Yes", 1), rec("b", 11, 50, "No", 1)],
        [rec("a", 12, 70, "No", 5)],
        [rec("a", 10, 999, "Yes", 3), rec(None, 11, 5, "No", 6)],
    ]
    table_dir = tmp_path / "landing" / "delivery_orders.parquet"
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, DELIVERY_ORDERS).coalesce(1)
        df.write.parquet(str(tmp_path / f"b{i}"))
        _move_in([str(tmp_path / f"b{i}")], str(table_dir))
        result = delivery.run_hourly(spark, str(tmp_path / "landing"), out, max_files=1)
    got = sorted((r.hour_start.hour, r.orders, r.revenue, r.delayed) for r in result.collect())
    assert got == [(11, 1, 50, 0), (12, 1, 70, 0)]
