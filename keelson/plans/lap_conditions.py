"""The weather and the track statuses that each lap was driven in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.timeseries import interval_join, latest_before
from keelson.plans.racing import LAP, SESSION
from keelson.sources import read_table

# Safety car, red flag, virtual safety car and its end.
NEUTRAL_STATUSES = ["4", "5", "6", "7"]


def lap_conditions(laps: DataFrame, weather: DataFrame, track_status: DataFrame) -> DataFrame:
    """One row per lap: the newest weather reading when it began and the statuses in force during it.

    A status is in force during a lap if it was the newest one when the lap
    began, or if it was set before the lap ended. A lap without length has none.
    """
    lap = laps.select(*LAP, "lap_time_us", "lap_start_time_us", "time_us").distinct()
    began = latest_before(lap, weather, SESSION, "lap_start_time_us", "time_us", ["air_temp", "track_temp", "rainfall"])
    began = latest_before(began, track_status, SESSION, "lap_start_time_us", "time_us", ["status"])
    changes = track_status.select(*SESSION, F.col("time_us").alias("changed_at"), F.col("status").alias("changed_to"))
    during = (
        interval_join(changes, lap, SESSION, "changed_at", "lap_start_time_us", "time_us")
        .where((F.col("changed_at") > F.col("lap_start_time_us")) & (F.col("changed_at") < F.col("time_us")))
        .groupBy(*LAP)
        .agg(F.collect_set("changed_to").alias("later"))
    )
    nothing = F.array().cast("array<string>")
    first = F.when(F.col("lap_start_time_us") < F.col("time_us"), F.array_compact(F.array("status")))
    codes = F.array_sort(F.array_union(F.coalesce(first, nothing), F.coalesce("later", nothing)))
    return (
        began.join(during, LAP, "left")
        .withColumn("codes", codes)
        .select(
            *LAP, "lap_time_us", "air_temp", "track_temp", "rainfall",
            F.when(F.size("codes") > 0, F.array_join("codes", "")).alias("track_statuses"),
            F.arrays_overlap("codes", F.array(*map(F.lit, NEUTRAL_STATUSES))).alias("neutralised"),
        )
    )


def run_lap_conditions(spark: SparkSession, root: str) -> DataFrame:
    return lap_conditions(*(read_table(spark, root, t) for t in ("race_laps", "race_weather", "race_track_status")))


# Reference SQL (DuckDB)
LAP_CONDITIONS_SQL = """
WITH s AS (SELECT *, lead(time_us) OVER (PARTITION BY season, round_number, session ORDER BY time_us) AS until
           FROM (SELECT DISTINCT season, round_number, session, time_us, status FROM race_track_status)),
held AS (SELECT l.season, l.round_number, l.session, l.driver, l.lap_number,
           string_agg(DISTINCT s.status, '' ORDER BY s.status) AS codes
         FROM race_laps l JOIN s ON s.season = l.season AND s.round_number = l.round_number AND s.session = l.session
           AND s.time_us < l.time_us AND coalesce(s.until, 9223372036854775807) > l.lap_start_time_us
           AND l.lap_start_time_us < l.time_us
         GROUP BY ALL)
SELECT l.season, l.round_number, l.session, l.driver, l.lap_number, l.lap_time_us, w.air_temp, w.track_temp, w.rainfall,
  h.codes AS track_statuses, coalesce(regexp_matches(h.codes, '[4567]'), false) AS neutralised
FROM (SELECT DISTINCT season, round_number, session, driver, lap_number, lap_time_us, lap_start_time_us FROM race_laps) l
ASOF LEFT JOIN (SELECT DISTINCT * FROM race_weather) w ON w.season = l.season AND w.round_number = l.round_number
  AND w.session = l.session AND w.time_us <= l.lap_start_time_us
LEFT JOIN held h ON h.season = l.season AND h.round_number = l.round_number AND h.session = l.session
  AND h.driver = l.driver AND h.lap_number = l.lap_number
"""
