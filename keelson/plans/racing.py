"""Motor-racing timing analyses over the calendar, laps, car data and positions.

Every analysis runs over all sessions and drivers at once, keyed by the
session key (season, round_number, session); choosing one session is a filter
that reaches the Parquet scan. Telemetry work is joined by session and driver
and windowed per lap, so no step pairs a sample with more than the few laps
around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import exact_mean, micros_to_seconds, ratio
from keelson.operators.dedupe import keep_first
from keelson.operators.ranking import first_appearance_number, top_k_per_group
from keelson.operators.timeseries import align_two_clocks, interval_join, scale_within, segments
from keelson.sources import read_table

SESSION = ["season", "round_number", "session"]
DRIVER = [*SESSION, "driver"]
LAP = [*DRIVER, "lap_number"]

# Named timing tables of a session.
SESSION_TABLES = {
    "laps": "race_laps", "results": "race_results", "weather": "race_weather", "track_status": "race_track_status",
    "messages": "race_control_messages", "car_data": "car_samples", "positions": "car_positions",
}

# Duration and session-clock columns of a lap, in microseconds.
LAP_TIME_COLUMNS = [
    "time_us", "lap_time_us", "pit_out_time_us", "pit_in_time_us",
    "sector1_time_us", "sector2_time_us", "sector3_time_us",
    "sector1_session_time_us", "sector2_session_time_us", "sector3_session_time_us",
    "lap_start_time_us",
]

# Session codes each event format holds.
FORMAT_SESSIONS = {
    "conventional": ["FP1", "FP2", "FP3", "Q", "R"],
    "sprint": ["FP1", "Q", "SQ", "S", "R"],
    "testing": [],
}

DEFAULT_SEASON = 2021


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --------------------------------------------------------------------------
# Calendar and tables


def schedule(events: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    return events.where(F.col("season") == season).orderBy("round_number")


def round_details(events: DataFrame, season: int = DEFAULT_SEASON, round_number: int = 1) -> DataFrame:
    return events.where((F.col("season") == season) & (F.col("round_number") == round_number)).select(
        "event_date", "event_name", "session1", "session2", "session3", "session4", "session5"
    )


def session_table(
    spark: SparkSession, root: str, name: str, season: int, round_number: int, session: str
) -> DataFrame:
    """Rows of one named timing table for one session; an unknown name is an error."""
    if name not in SESSION_TABLES:
        raise ValueError(f"unknown timing table {name!r}; choose one of {sorted(SESSION_TABLES)}")
    df = read(spark, root, SESSION_TABLES[name])
    return df.where(
        (F.col("season") == season) & (F.col("round_number") == round_number) & (F.col("session") == session)
    )


def laps_in_seconds(laps: DataFrame) -> DataFrame:
    return laps.select(
        *LAP, *[micros_to_seconds(c).alias(c[: -len("_us")]) for c in LAP_TIME_COLUMNS]
    )


def driver_roster(laps: DataFrame) -> DataFrame:
    return first_appearance_number(laps, SESSION, "driver", F.min("lap_start_time_us"), "number").select(
        *DRIVER, F.col("number").cast("int").alias("number")
    )


# --------------------------------------------------------------------------
# Fastest laps and pace


def driver_fastest_laps(laps: DataFrame) -> DataFrame:
    """Per session and driver, the fastest lap among laps flagged as personal bests."""
    pb = laps.where((F.col("is_personal_best") == F.lit(True)) & F.col("lap_time_us").isNotNull())
    best = keep_first(pb, DRIVER, [F.col("lap_time_us"), F.col("lap_number")])
    return best.select(*LAP, "lap_time_us", "lap_start_time_us", "time_us", "compound")


def session_fastest_lap(laps: DataFrame) -> DataFrame:
    timed = laps.where(F.col("lap_time_us").isNotNull())
    best = keep_first(
        timed, SESSION, [F.col("lap_time_us"), F.col("lap_start_time_us").asc_nulls_last(), F.col("driver")]
    )
    return best.select(
        *SESSION, "driver", "lap_number", "lap_time_us", micros_to_seconds("lap_time_us").alias("lap_time_s")
    )


def top_pace(laps: DataFrame, k: int = 5) -> DataFrame:
    means = (
        laps.where(F.col("lap_time_us").isNotNull())
        .groupBy(*DRIVER)
        .agg((F.avg("lap_time_us") / F.lit(1_000_000.0)).alias("mean_lap_time_s"))
    )
    ranked = top_k_per_group(means, SESSION, k, [F.col("mean_lap_time_s"), F.col("driver")])
    return ranked.select(*SESSION, F.col("rank").cast("int").alias("rank"), "driver", "mean_lap_time_s")


def stint_summary(laps: DataFrame) -> DataFrame:
    return laps.groupBy(*DRIVER, "stint").agg(
        F.min_by("compound", "lap_number").alias("compound"),
        F.count(F.lit(1)).alias("laps"),
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count("lap_time_us").alias("timed_laps"),
        (F.avg("lap_time_us") / F.lit(1_000_000.0)).alias("mean_lap_time_s"),
        F.max("tyre_life").alias("max_tyre_life"),
    )


# --------------------------------------------------------------------------
# Telemetry


def lap_telemetry(laps: DataFrame, car: DataFrame, positions: DataFrame) -> DataFrame:
    """Aligned position, speed and gear samples of each driver's fastest lap per session."""
    fast = driver_fastest_laps(laps).select(*LAP, "lap_start_time_us", "time_us")
    bounds = F.col("session_time_us").between(F.col("lap_start_time_us"), F.col("time_us"))
    # Exact repeats share a lap, so samples are de-duplicated after the join
    # keeps only those inside a fastest lap: the shuffle carries those alone.
    c = car.select(*DRIVER, "session_time_us", "speed", "n_gear")
    p = positions.select(*DRIVER, "session_time_us", "x", "y")
    c_in = c.join(fast, DRIVER).where(bounds).drop("lap_start_time_us", "time_us").distinct()
    p_in = p.join(fast, DRIVER).where(bounds).drop("lap_start_time_us", "time_us").distinct()
    aligned = align_two_clocks(
        c_in, p_in, LAP, "session_time_us", "car", "pos",
        a_linear=["speed"], a_carried=["n_gear"], b_linear=["x", "y"],
    )
    return aligned.select(*LAP, "session_time_us", "source", "x", "y", "speed", "n_gear")


def speed_trace(laps: DataFrame, car: DataFrame, positions: DataFrame) -> DataFrame:
    pts = lap_telemetry(laps, car, positions).withColumn("speed_scaled", scale_within("speed", LAP))
    return segments(pts, LAP, "session_time_us", ("x", "y"), ["speed", "speed_scaled"])


def gear_trace(laps: DataFrame, car: DataFrame, positions: DataFrame) -> DataFrame:
    pts = lap_telemetry(laps, car, positions)
    return segments(pts, LAP, "session_time_us", ("x", "y"), ["n_gear"])


def lap_speed_stats(laps: DataFrame, car: DataFrame) -> DataFrame:
    """Per lap: distinct car samples inside it and their speed, throttle and brake figures."""
    bounds = laps.select(*LAP, "lap_start_time_us", "time_us")
    inside = interval_join(car, bounds, DRIVER, "session_time_us", "lap_start_time_us", "time_us", distinct=True)
    n = F.count(F.lit(1))
    stats = inside.groupBy(*LAP).agg(
        n.alias("samples"),
        F.max("speed").alias("max_speed"),
        exact_mean("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        ratio(F.count_if(F.col("throttle") >= 99), n).alias("full_throttle_share"),
        ratio(F.count_if(F.col("brake") == F.lit(True)), n).alias("brake_share"),
    )
    return laps.select(*LAP).join(stats, LAP, "left").select(
        *LAP,
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "max_speed", "mean_speed", "min_speed", "full_throttle_share", "brake_share",
    )


def telemetry_quality(car: DataFrame, chunk: int = 60_000_000) -> DataFrame:
    """Per session and driver: rows, exact repeats, null rpm, longest gap, first and last time.

    A driver's timeline is cut into chunks of ``chunk`` microseconds. Gaps inside
    a chunk come from a window per chunk and gaps between chunks from one summary
    row per chunk, so no window holds all samples of a driver.
    """
    t = F.col("session_time_us")
    in_chunk = Window.partitionBy(*DRIVER, "chunk").orderBy(t)
    chunks = (
        car.groupBy(*car.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("chunk", F.floor(t / F.lit(chunk)).cast("bigint"))
        .withColumn("gap", F.nullif(t - F.lag(t).over(in_chunk), F.lit(0)))
        .groupBy(*DRIVER, "chunk")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.sum(F.when(F.col("rpm").isNull(), F.col("copies")).otherwise(0)).alias("null_rpm"),
            F.max("gap").alias("gap"),
            F.min(t).alias("first_us"),
            F.max(t).alias("last_us"),
        )
    )
    until_next = F.lead("first_us").over(Window.partitionBy(*DRIVER).orderBy("chunk")) - F.col("last_us")
    return chunks.withColumn("gap", F.greatest("gap", until_next)).groupBy(*DRIVER).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "repeats", "null_rpm")],
        F.max("gap").alias("max_gap_us"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
    )


def speed_quantiles_approx(car: DataFrame, accuracy: int = 10_000) -> DataFrame:
    found = car.distinct().groupBy(*DRIVER).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("speed").alias("max_speed"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return found.select(*DRIVER, "samples", "max_speed", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# --------------------------------------------------------------------------
# Entry points


def _laps(spark, root):
    return read(spark, root, "race_laps")


def run_schedule(spark: SparkSession, root: str) -> DataFrame:
    return schedule(read(spark, root, "race_events"))


def run_round(spark: SparkSession, root: str) -> DataFrame:
    return round_details(read(spark, root, "race_events"))


def run_session_table(spark: SparkSession, root: str) -> DataFrame:
    """The laps of the first session key present in the lap table."""
    first = _laps(spark, root).select(*SESSION).orderBy(*SESSION).first()
    if first is None:
        return _laps(spark, root).select(*LAP, "lap_time_us").limit(0)
    df = session_table(spark, root, "laps", first.season, first.round_number, first.session)
    return df.select(*LAP, "lap_time_us")


def run_laps_in_seconds(spark: SparkSession, root: str) -> DataFrame:
    return laps_in_seconds(_laps(spark, root))


def run_driver_roster(spark: SparkSession, root: str) -> DataFrame:
    return driver_roster(_laps(spark, root))


def run_driver_fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    return driver_fastest_laps(_laps(spark, root))


def run_lap_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return lap_telemetry(_laps(spark, root), read(spark, root, "car_samples"), read(spark, root, "car_positions"))


def run_speed_trace(spark: SparkSession, root: str) -> DataFrame:
    return speed_trace(_laps(spark, root), read(spark, root, "car_samples"), read(spark, root, "car_positions"))


def run_gear_trace(spark: SparkSession, root: str) -> DataFrame:
    return gear_trace(_laps(spark, root), read(spark, root, "car_samples"), read(spark, root, "car_positions"))


def run_session_fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    return session_fastest_lap(_laps(spark, root))


def run_top_pace(spark: SparkSession, root: str) -> DataFrame:
    return top_pace(_laps(spark, root))


def run_lap_speed_stats(spark: SparkSession, root: str) -> DataFrame:
    return lap_speed_stats(_laps(spark, root), read(spark, root, "car_samples"))


def run_telemetry_quality(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_quality(read(spark, root, "car_samples"))


def run_speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return speed_quantiles_approx(read(spark, root, "car_samples"))


def run_stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return stint_summary(_laps(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

SCHEDULE_SQL = f"SELECT * FROM race_events WHERE season = {DEFAULT_SEASON}"

ROUND_SQL = f"""
SELECT event_date, event_name, session1, session2, session3, session4, session5
FROM race_events WHERE season = {DEFAULT_SEASON} AND round_number = 1
"""

SESSION_TABLE_SQL = """
SELECT season, round_number, session, driver, lap_number, lap_time_us FROM race_laps
WHERE (season, round_number, session) = (SELECT (season, round_number, session) FROM race_laps
  ORDER BY season, round_number, session LIMIT 1)
"""

LAPS_IN_SECONDS_SQL = "SELECT season, round_number, session, driver, lap_number, " + ", ".join(
    f"{c} / 1000000.0 AS {c[:-3]}" for c in LAP_TIME_COLUMNS
) + " FROM race_laps"

DRIVER_ROSTER_SQL = """
SELECT season, round_number, session, driver,
  row_number() OVER (PARTITION BY season, round_number, session ORDER BY first_start, driver)::INTEGER AS number
FROM (SELECT season, round_number, session, driver, min(lap_start_time_us) AS first_start
      FROM race_laps GROUP BY ALL)
"""

_FASTEST = """(SELECT * FROM race_laps WHERE is_personal_best AND lap_time_us IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, round_number, session, driver
                             ORDER BY lap_time_us, lap_number) = 1)"""

DRIVER_FASTEST_LAPS_SQL = f"""
SELECT season, round_number, session, driver, lap_number, lap_time_us, lap_start_time_us, time_us, compound
FROM {_FASTEST}
"""

SESSION_FASTEST_LAP_SQL = """
SELECT season, round_number, session, driver, lap_number, lap_time_us, lap_time_us / 1000000.0 AS lap_time_s
FROM race_laps WHERE lap_time_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round_number, session
                           ORDER BY lap_time_us, lap_start_time_us, driver) = 1
"""

TOP_PACE_SQL = """
SELECT season, round_number, session, rank::INTEGER AS rank, driver, m AS mean_lap_time_s FROM (
  SELECT *, row_number() OVER (PARTITION BY season, round_number, session ORDER BY m, driver) AS rank
  FROM (SELECT season, round_number, session, driver, avg(lap_time_us) / 1000000.0 AS m
        FROM race_laps WHERE lap_time_us IS NOT NULL GROUP BY ALL)) WHERE rank <= 5
"""

STINT_SUMMARY_SQL = """
SELECT season, round_number, session, driver, stint, arg_min(compound, lap_number) AS compound,
  count(*)::BIGINT AS laps, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
  count(lap_time_us)::BIGINT AS timed_laps, avg(lap_time_us) / 1000000.0 AS mean_lap_time_s,
  max(tyre_life) AS max_tyre_life
FROM race_laps GROUP BY season, round_number, session, driver, stint
"""

_ALIGNED = f"""
WITH f AS (SELECT season, round_number, session, driver, lap_number, lap_start_time_us AS s, time_us AS e FROM {_FASTEST}),
c AS (SELECT DISTINCT season, round_number, session, driver, session_time_us, speed, n_gear FROM car_samples),
p AS (SELECT DISTINCT season, round_number, session, driver, session_time_us, x, y FROM car_positions),
u AS (
  SELECT f.season, f.round_number, f.session, f.driver, f.lap_number, c.session_time_us AS t, 'car' AS source,
         c.speed, c.n_gear, NULL::DOUBLE AS x, NULL::DOUBLE AS y
  FROM c JOIN f USING (season, round_number, session, driver) WHERE c.session_time_us BETWEEN f.s AND f.e
  UNION ALL
  SELECT f.season, f.round_number, f.session, f.driver, f.lap_number, p.session_time_us, 'pos',
         NULL::DOUBLE, NULL::BIGINT, p.x, p.y
  FROM p JOIN f USING (season, round_number, session, driver) WHERE p.session_time_us BETWEEN f.s AND f.e),
w AS (
  SELECT *,
    last_value(CASE WHEN source = 'pos' THEN t END IGNORE NULLS) OVER b AS pt0,
    first_value(CASE WHEN source = 'pos' THEN t END IGNORE NULLS) OVER a AS pt1,
    last_value(CASE WHEN source = 'pos' THEN x END IGNORE NULLS) OVER b AS x0,
    first_value(CASE WHEN source = 'pos' THEN x END IGNORE NULLS) OVER a AS x1,
    last_value(CASE WHEN source = 'pos' THEN y END IGNORE NULLS) OVER b AS y0,
    first_value(CASE WHEN source = 'pos' THEN y END IGNORE NULLS) OVER a AS y1,
    last_value(CASE WHEN source = 'car' THEN t END IGNORE NULLS) OVER b AS ct0,
    first_value(CASE WHEN source = 'car' THEN t END IGNORE NULLS) OVER a AS ct1,
    last_value(CASE WHEN source = 'car' THEN speed END IGNORE NULLS) OVER b AS s0,
    first_value(CASE WHEN source = 'car' THEN speed END IGNORE NULLS) OVER a AS s1,
    last_value(CASE WHEN source = 'car' THEN n_gear END IGNORE NULLS) OVER b AS g0,
    first_value(CASE WHEN source = 'car' THEN n_gear END IGNORE NULLS) OVER a AS g1
  FROM u
  WINDOW b AS (PARTITION BY season, round_number, session, driver, lap_number ORDER BY t, source
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY season, round_number, session, driver, lap_number ORDER BY t, source
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
al AS (
  SELECT season, round_number, session, driver, lap_number, t AS session_time_us, source,
    CASE WHEN source = 'pos' THEN x
         WHEN pt0 IS NOT NULL AND pt1 IS NOT NULL THEN x0 + (x1 - x0) * ((t - pt0)::DOUBLE / (pt1 - pt0)::DOUBLE)
         ELSE coalesce(x0, x1) END AS x,
    CASE WHEN source = 'pos' THEN y
         WHEN pt0 IS NOT NULL AND pt1 IS NOT NULL THEN y0 + (y1 - y0) * ((t - pt0)::DOUBLE / (pt1 - pt0)::DOUBLE)
         ELSE coalesce(y0, y1) END AS y,
    CASE WHEN source = 'car' THEN speed
         WHEN ct0 IS NOT NULL AND ct1 IS NOT NULL THEN s0 + (s1 - s0) * ((t - ct0)::DOUBLE / (ct1 - ct0)::DOUBLE)
         ELSE coalesce(s0, s1) END AS speed,
    CASE WHEN source = 'car' THEN n_gear ELSE coalesce(g0, g1) END AS n_gear
  FROM w)
"""

LAP_TELEMETRY_SQL = _ALIGNED + "SELECT * FROM al"

_SEG = """
, sg AS (SELECT *, (row_number() OVER o - 1)::INTEGER AS seq, lead(x) OVER o AS nx, lead(y) OVER o AS ny,
            lead(session_time_us) OVER o AS nt,
            min(speed) OVER l AS lo, max(speed) OVER l AS hi
     FROM al WINDOW o AS (PARTITION BY season, round_number, session, driver, lap_number ORDER BY session_time_us, source),
                    l AS (PARTITION BY season, round_number, session, driver, lap_number))
"""

SPEED_TRACE_SQL = _ALIGNED + _SEG + """
SELECT season, round_number, session, driver, lap_number, seq, x AS x0, y AS y0, nx AS x1, ny AS y1, speed,
  CASE WHEN hi = lo THEN 0.0 ELSE (speed - lo) / (hi - lo) END AS speed_scaled
FROM sg WHERE nt IS NOT NULL
"""

GEAR_TRACE_SQL = _ALIGNED + _SEG + """
SELECT season, round_number, session, driver, lap_number, seq, x AS x0, y AS y0, nx AS x1, ny AS y1, n_gear
FROM sg WHERE nt IS NOT NULL
"""

LAP_SPEED_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM car_samples),
s AS (SELECT l.season, l.round_number, l.session, l.driver, l.lap_number, count(*) AS n,
        max(c.speed) AS mx, CAST(sum(CAST(c.speed AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS mean,
        min(c.speed) AS mn, count(*) FILTER (WHERE c.throttle >= 99)::DOUBLE / count(*) AS ft,
        count(*) FILTER (WHERE c.brake)::DOUBLE / count(*) AS br
      FROM race_laps l JOIN c USING (season, round_number, session, driver)
      WHERE c.session_time_us BETWEEN l.lap_start_time_us AND l.time_us GROUP BY ALL)
SELECT l.season, l.round_number, l.session, l.driver, l.lap_number, coalesce(n, 0)::BIGINT AS samples,
  mx AS max_speed, mean AS mean_speed, mn AS min_speed, ft AS full_throttle_share, br AS brake_share
FROM race_laps l LEFT JOIN s USING (season, round_number, session, driver, lap_number)
"""

TELEMETRY_QUALITY_SQL = """
WITH r AS (SELECT season, round_number, session, driver, count(*)::BIGINT AS rows,
             count(*) FILTER (WHERE rpm IS NULL)::BIGINT AS null_rpm,
             min(session_time_us) AS first_us, max(session_time_us) AS last_us
           FROM car_samples GROUP BY ALL),
d AS (SELECT season, round_number, session, driver, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM car_samples) GROUP BY ALL),
g AS (SELECT season, round_number, session, driver, max(gap) AS max_gap_us FROM (
        SELECT *, session_time_us - lag(session_time_us) OVER (PARTITION BY season, round_number, session, driver
                                                              ORDER BY session_time_us) AS gap
        FROM (SELECT DISTINCT season, round_number, session, driver, session_time_us FROM car_samples))
      GROUP BY ALL)
SELECT season, round_number, session, driver, rows, (rows - distinct_rows)::BIGINT AS repeats, null_rpm,
  max_gap_us, first_us, last_us
FROM r JOIN d USING (season, round_number, session, driver) JOIN g USING (season, round_number, session, driver)
"""
