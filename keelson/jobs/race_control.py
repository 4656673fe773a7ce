"""Racing load job for what is recorded around the cars: results, weather, track status and messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import write_table
from keelson.jobs.racing import read_sessions, store_sessions, with_validity
from keelson.plans.racing import SESSION
from keelson.session import run_dir
from keelson.sources import read_table

# Table read, and the column that orders its rows within a session, by name of the table written.
SOURCES = {
    "results": ("race_results", "driver"),
    "weather_samples": ("race_weather", "time_us"),
    "status_changes": ("race_track_status", "time_us"),
    "messages": ("race_control_messages", "message_time"),
}


def session_contents(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """One row per session found in any table: whether the calendar has it, and the rows of each table."""
    counts = [df.groupBy(*SESSION).agg(F.count(F.lit(1)).alias(name)) for name, df in tables.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    summed = every.groupBy(*SESSION).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in tables])
    return with_validity(summed, events).select(*SESSION, "event_name", "valid", *tables)


def load(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the four tables without exact repeats, their quarantines and the session index.

    Repeats are dropped once, into staged tables that the later steps read. A
    rerun replaces the seasons it holds, in every table, and keeps the others.
    """
    tables = {}
    for name, (source, order) in SOURCES.items():
        staged = f"{out}/_staged/{name}"
        write_table(read_table(spark, root, source).repartitionByRange(*SESSION, order).distinct(), staged)
        tables[name] = spark.read.parquet(staged)
    events = read_table(spark, root, "race_events")
    return store_sessions(tables, session_contents(tables, events), events, out)


def run_load_session_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = load(spark, root, out or run_dir(spark, "racing_load_session_data"))
    return read_sessions(spark, paths, ", ".join(f"{name} bigint" for name in SOURCES))


# Reference SQL (DuckDB)
LOAD_SESSION_DATA_SQL = """
WITH n AS (
  SELECT season, round_number, session, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM (SELECT DISTINCT * FROM race_results)
  UNION ALL SELECT season, round_number, session, 0, 1, 0, 0 FROM (SELECT DISTINCT * FROM race_weather)
  UNION ALL SELECT season, round_number, session, 0, 0, 1, 0 FROM (SELECT DISTINCT * FROM race_track_status)
  UNION ALL SELECT season, round_number, session, 0, 0, 0, 1 FROM (SELECT DISTINCT * FROM race_control_messages))
SELECT n.season, n.round_number, n.session, e.event_name,
  coalesce((e.event_format = 'conventional' AND n.session IN ('FP1', 'FP2', 'FP3', 'Q', 'R')) OR
    (e.event_format = 'sprint' AND n.session IN ('FP1', 'Q', 'SQ', 'S', 'R')), false) AS valid,
  sum(a)::BIGINT AS results, sum(b)::BIGINT AS weather_samples, sum(c)::BIGINT AS status_changes, sum(d)::BIGINT AS messages
FROM n LEFT JOIN race_events e ON e.season = n.season AND e.round_number = n.round_number GROUP BY ALL
"""
