"""Racing load job: check session keys against the calendar, drop repeated samples,
write lap, car and position tables partitioned by season and round, and a session index."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import write_table
from keelson.plans.racing import FORMAT_SESSIONS, SESSION
from keelson.session import run_dir
from keelson.sources import read_table


def allowed_session(fmt: Column, session: Column) -> Column:
    """Whether ``session`` is a code of event format ``fmt``."""
    expr = F.lit(False)
    for name, codes in FORMAT_SESSIONS.items():
        if codes:
            expr = F.when(fmt == name, session.isin(codes)).otherwise(expr)
    return expr


def with_validity(df: DataFrame, events: DataFrame) -> DataFrame:
    """Rows with ``event_name`` and ``valid`` from the calendar.

    The calendar holds one row per event (a few dozen a season). No hint is
    given: Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (from the file size when planning,
    from the shuffle statistics under adaptive execution) and falls back to a
    sort-merge join on the two keys otherwise.
    """
    cal = events.select("season", "round_number", "event_name", "event_format")
    joined = df.join(cal, ["season", "round_number"], "left")
    valid = F.coalesce(allowed_session(F.col("event_format"), F.col("session")) & F.col("event_name").isNotNull(), F.lit(False))
    return joined.withColumn("valid", valid).drop("event_format")


def session_index(
    laps: DataFrame, car: DataFrame, positions: DataFrame, events: DataFrame, car_distinct: bool = False
) -> DataFrame:
    """One row per session key present in any timing table, from one union and one aggregate.

    ``car_distinct`` says the car samples are already free of exact repeats.
    """
    null_l = F.lit(None).cast("bigint")
    null_t = F.lit(None).cast("timestamp_ntz")
    lap_part = laps.groupBy(*SESSION).agg(
        F.count_distinct("driver").alias("drivers"), F.count(F.lit(1)).alias("laps")
    ).select(*SESSION, "drivers", "laps", null_l.alias("car_samples"), null_l.alias("positions"),
             null_t.alias("first_sample"), null_t.alias("last_sample"))
    car_part = (car if car_distinct else car.distinct()).groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("car_samples"), F.min("sample_time").alias("first_sample"),
        F.max("sample_time").alias("last_sample"),
    ).select(*SESSION, null_l.alias("drivers"), null_l.alias("laps"), "car_samples",
             null_l.alias("positions"), "first_sample", "last_sample")
    pos_part = positions.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("positions"), F.min("sample_time").alias("first_sample"),
        F.max("sample_time").alias("last_sample"),
    ).select(*SESSION, null_l.alias("drivers"), null_l.alias("laps"), null_l.alias("car_samples"),
             "positions", "first_sample", "last_sample")
    merged = lap_part.unionByName(car_part).unionByName(pos_part).groupBy(*SESSION).agg(
        F.coalesce(F.sum("drivers"), F.lit(0)).cast("bigint").alias("drivers"),
        F.coalesce(F.sum("laps"), F.lit(0)).cast("bigint").alias("laps"),
        F.coalesce(F.sum("car_samples"), F.lit(0)).cast("bigint").alias("car_samples"),
        F.coalesce(F.sum("positions"), F.lit(0)).cast("bigint").alias("positions"),
        F.min("first_sample").alias("first_sample"),
        F.max("last_sample").alias("last_sample"),
    )
    return with_validity(merged, events).select(
        *SESSION, "event_name", "valid", "drivers", "laps", "car_samples", "positions",
        "first_sample", "last_sample",
    )


def replace_seasons(df: DataFrame, path: str, seasons: list[int]) -> None:
    """Write ``df`` by season and round so that ``seasons`` hold exactly its rows and others stay.

    Rounds present are replaced in one write. Where an earlier run left a round
    that ``df`` no longer has, that season is written once more as a whole.
    """
    spark, keys = df.sparkSession, ["season", "round_number"]
    try:
        before = spark.read.schema(df.schema).parquet(path).where(F.col("season").isin(seasons)).select(*keys).distinct()
        stale = {r.season for r in before.exceptAll(df.select(*keys).distinct()).collect()} if seasons else set()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stale = set()
    write_table(df, path, keys, dynamic=True)
    for season in sorted(stale):
        write_table(df.where(F.col("season") == season).drop("season"), f"{path}/season={season}", ["round_number"])


def load(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write laps, de-duplicated car samples and positions, their quarantines and the index.

    Car samples are de-duplicated once into a staged table in the output
    folder, so the quarantine and table writes reuse that shuffle and the
    lineage is cut there; the session index reads the staged table too. Every
    table, quarantine and index included, keeps the seasons that the input lacks.
    """
    events = read_table(spark, root, "race_events")
    staged = f"{out}/_staged/car_samples"
    # Range partitioning on (session key, driver, time) satisfies the
    # de-duplication's clustering, so it is the only shuffle; each task then
    # holds a contiguous slice of the timeline (a very long session is still
    # split by time), and the partitioned writes below touch few folders per task.
    car = read_table(spark, root, "car_samples")
    write_table(car.repartitionByRange(*SESSION, "driver", "session_time_us").distinct(), staged)
    tables = {
        "laps": read_table(spark, root, "race_laps"),
        "car_samples": spark.read.parquet(staged),
        "positions": read_table(spark, root, "car_positions"),
    }
    index = session_index(tables["laps"], tables["car_samples"], tables["positions"], events, car_distinct=True)
    return store_sessions(tables, index, events, out)


def store_sessions(tables: dict[str, DataFrame], index: DataFrame, events: DataFrame, out: str) -> dict[str, str]:
    """Write each table's rows of valid sessions, the others to its quarantine, and the session index.

    In all of them the seasons of the index are replaced and others stay.
    """
    spark, paths = index.sparkSession, {}
    # One row per session: small enough to stage and to list its seasons on the driver.
    write_table(index, f"{out}/_staged/sessions")
    index = spark.read.schema(index.schema).parquet(f"{out}/_staged/sessions")
    seasons = [r.season for r in index.where("season is not null").select("season").distinct().collect()]
    for name, df in tables.items():
        tagged = with_validity(df, events)
        replace_seasons(
            tagged.where(~F.col("valid")).drop("valid").withColumn("reason", F.lit("session not in calendar format")),
            f"{out}/quarantine/{name}",
            seasons,
        )
        paths[name] = f"{out}/{name}"
        replace_seasons(tagged.where(F.col("valid")).drop("valid", "event_name"), paths[name], seasons)
    paths["sessions"] = f"{out}/sessions"
    # The index has a row for every season that is replaced, so whole seasons can be overwritten.
    write_table(index, paths["sessions"], ["season"], dynamic=True)
    return paths


def read_sessions(spark: SparkSession, paths: dict[str, str], figures: str) -> DataFrame:
    """The stored session index with its ``figures``, also if no session was ever stored."""
    schema = f"season bigint, round_number bigint, session string, event_name string, valid boolean, {figures}"
    index = spark.read.schema(schema).parquet(paths["sessions"])
    return index.select(*[column.split()[0] for column in schema.split(", ")])


def run_load_timing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = load(spark, root, out or run_dir(spark, "racing_load_timing"))
    counts = "drivers bigint, laps bigint, car_samples bigint, positions bigint"
    return read_sessions(spark, paths, f"{counts}, first_sample timestamp_ntz, last_sample timestamp_ntz")


# Reference SQL (DuckDB)
LOAD_TIMING_SQL = """
WITH k AS (SELECT season, round_number, session FROM race_laps UNION SELECT season, round_number, session FROM car_samples
           UNION SELECT season, round_number, session FROM car_positions),
l AS (SELECT season, round_number, session, count(DISTINCT driver) AS drivers, count(*) AS laps FROM race_laps GROUP BY ALL),
c AS (SELECT season, round_number, session, count(*) AS n, min(sample_time) AS f, max(sample_time) AS t
      FROM (SELECT DISTINCT * FROM car_samples) GROUP BY ALL),
p AS (SELECT season, round_number, session, count(*) AS n, min(sample_time) AS f, max(sample_time) AS t
      FROM car_positions GROUP BY ALL)
SELECT k.season, k.round_number, k.session, e.event_name,
  coalesce(e.event_name IS NOT NULL AND (
    (e.event_format = 'conventional' AND k.session IN ('FP1', 'FP2', 'FP3', 'Q', 'R')) OR
    (e.event_format = 'sprint' AND k.session IN ('FP1', 'Q', 'SQ', 'S', 'R'))), false) AS valid,
  coalesce(l.drivers, 0)::BIGINT AS drivers, coalesce(l.laps, 0)::BIGINT AS laps,
  coalesce(c.n, 0)::BIGINT AS car_samples, coalesce(p.n, 0)::BIGINT AS positions,
  least(c.f, p.f) AS first_sample, greatest(c.t, p.t) AS last_sample
FROM k LEFT JOIN l USING (season, round_number, session) LEFT JOIN c USING (season, round_number, session)
  LEFT JOIN p USING (season, round_number, session)
  LEFT JOIN race_events e ON e.season = k.season AND e.round_number = k.round_number
"""
