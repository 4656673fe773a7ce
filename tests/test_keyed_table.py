"""A keyed table over several snapshots, with replayed batches, against a plain dictionary."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keelson.streaming.keyed import KeyedTable


def test_snapshots_and_replays_keep_the_newest_rows(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, at long").schema
    table, newest = KeyedTable(str(tmp_path), ["k"], [F.col("at").desc()], schema), {}
    for epoch in [0, 1, 2, 2, 3, 4, 4, 5, 6]:
        rows = [(epoch % 3, 10 - epoch), (epoch, epoch), (7, epoch * 5 % 7)]
        table.append(spark.createDataFrame(rows, schema), epoch)
        table.maybe_compact(spark, epoch, every=2)
        for key, at in rows:
            newest[key] = max(at, newest.get(key, at))
        assert {r.k: r["at"] for r in table.read(spark).collect()} == newest
    assert sorted(os.listdir(tmp_path / "base")) == ["0", "1"]


def test_only_several_change_sets_are_compared(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, at long").schema
    table = KeyedTable(str(tmp_path), ["k"], [F.col("at").desc()], schema)

    def compared_and_rows(**limits):
        found = table.read(spark, **limits)
        return "Window" in found._jdf.queryExecution().executedPlan().toString(), {r.k: r["at"] for r in found.collect()}

    table.append(spark.createDataFrame([(1, 1), (1, 2), (None, 3), (None, 4)], schema), 0)
    assert compared_and_rows() == (False, {1: 2, None: 4})
    table.append(spark.createDataFrame([(1, 5), (2, 1)], schema), 1)
    assert compared_and_rows() == (True, {1: 5, 2: 1, None: 4})
    assert compared_and_rows(up_to=0)[1] == {1: 2, None: 4}
