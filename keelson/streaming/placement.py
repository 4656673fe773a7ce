"""Streaming job: where on the track each car sample was taken.

Car data and positions arrive as two streams, each on its own clock and in any
order. Every batch appends both to one sample log and works out which minutes
its samples bear on: those that hold them, and those whose nearest position
outside the minute is new. Only the car samples of these minutes are placed
again, so a late position corrects the samples around it, and the table equals
the placement of both whole inputs at once.

A minute is placed by itself. What it needs from outside is the last position
before it and the first one after it, which come from a summary of one row per
driver and minute; no task holds a driver's whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from keelson.operators.timeseries import DEFAULT_BUCKET, deal, interpolate
from keelson.plans.racing import DRIVER
from keelson.session import run_dir
from keelson.sources.schemas import CAR_SAMPLES
from keelson.streaming.keyed import KeyedTable
from keelson.streaming.racing import COMPACT_EVERY, read_log
from keelson.streaming.source import run_until_caught_up, table_stream

CAR, POSITION = "car", "position"
PLACE = [StructField("x", DoubleType()), StructField("y", DoubleType())]
LOG = StructType([StructField("kind", StringType()), *CAR_SAMPLES.fields, *PLACE])
PLACED = StructType([*CAR_SAMPLES.fields, *PLACE])
COLUMNS = [*DRIVER, "session_time_us", "sample_time", "speed", "n_gear", "x", "y"]
MINUTE = [*DRIVER, "span"]


def placed_table(out: str) -> KeyedTable:
    """Placed samples; a distinct car sample is its own key, and its latest placement holds."""
    return KeyedTable(f"{out}/placed", CAR_SAMPLES.fieldNames(), [], PLACED)


def minutes_to_place(samples: DataFrame) -> DataFrame:
    """Minutes of each driver whose placement may change, with the positions around them.

    ``samples`` has the columns of the log, ``span`` (the minute) and ``fresh``
    (whether the row is new). ``before`` and ``after`` are the nearest positions
    outside the minute, null where there are none.
    """
    spot = F.when(F.col("kind") == POSITION, F.struct("session_time_us", "x", "y"))
    minutes = samples.groupBy(*MINUTE).agg(
        F.min(spot).alias("first"),
        F.max(spot).alias("last"),
        F.max("fresh").alias("fresh"),
        F.coalesce(F.max(F.when(F.col("kind") == POSITION, F.col("fresh"))), F.lit(False)).alias("moved"),
    )
    # Running frames in both directions: Spark extends them row by row.
    driver = Window.partitionBy(*DRIVER)
    earlier = driver.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    later = driver.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)

    def nearest(column: str, frame) -> F.Column:
        return F.last(F.when(F.col("last").isNotNull(), F.col(column)), ignorenulls=True).over(frame)

    around = minutes.select(
        *MINUTE,
        "fresh",
        nearest("last", earlier).alias("before"),
        nearest("first", later).alias("after"),
        F.coalesce(nearest("moved", earlier), F.lit(False)).alias("moved_before"),
        F.coalesce(nearest("moved", later), F.lit(False)).alias("moved_after"),
    )
    return around.where("fresh or moved_before or moved_after").select(*MINUTE, "before", "after")


def place(samples: DataFrame, minutes: DataFrame) -> DataFrame:
    """The distinct car samples of ``minutes`` with the driver's x and y at their time."""
    here = samples.select(*LOG.fieldNames(), "span").join(minutes, MINUTE)
    # Repeats are dropped after the join, in the partitions it has made.
    here = here.distinct()
    spot = F.when(F.col("kind") == POSITION, F.struct("session_time_us", "x", "y"))
    minute, time = Window.partitionBy(*MINUTE), F.col("session_time_us")
    is_car = (F.col("kind") == CAR).cast("int")
    so_far = minute.orderBy(time, is_car).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = minute.orderBy(time.desc(), is_car).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = here.withColumns(
        {
            "_p": F.coalesce(F.last(spot, ignorenulls=True).over(so_far), "before"),
            "_n": F.coalesce(F.last(spot, ignorenulls=True).over(from_here), "after"),
        }
    ).where(F.col("kind") == CAR)
    at = {c: interpolate(time, F.col("_p.session_time_us"), F.col(f"_p.{c}"), F.col("_n.session_time_us"), F.col(f"_n.{c}")) for c in "xy"}
    return found.select(*CAR_SAMPLES.fieldNames(), *[value.alias(c) for c, value in at.items()])


def placement_batch(out: str, batch: DataFrame, epoch: int) -> None:
    spark = batch.sparkSession
    folder = f"{out}/samples/epoch={epoch}"
    deal(batch, [*DRIVER, "session_time_us"], by_range=True).distinct().write.mode("overwrite").partitionBy("season", "round_number").parquet(folder)
    # One look at the new files, without their columns, gives the rounds they touch and the number of new samples.
    sizes = spark.read.schema(LOG).parquet(folder).groupBy("season", "round_number").count()
    rounds = sizes.collect()
    new = sum(r["count"] for r in rounds)
    log = read_log(spark, f"{out}/samples", LOG, epoch, spark.createDataFrame(rounds, sizes.schema)).withColumns(
        {
            "span": F.floor(F.col("session_time_us") / DEFAULT_BUCKET),
            "fresh": F.col("epoch") == epoch,
        }
    )
    log = deal(log, MINUTE, part_of=log.where(~F.col("fresh")), known=new)
    table = placed_table(out)
    table.append(place(log, minutes_to_place(log)), epoch)
    table.maybe_compact(spark, epoch, COMPACT_EVERY)


def both_streams(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Car samples and positions as one stream with the columns of the log."""
    cars = table_stream(spark, root, "car_samples", max_files).withColumn("kind", F.lit(CAR))
    positions = table_stream(spark, root, "car_positions", max_files).withColumn("kind", F.lit(POSITION))
    columns = [*DRIVER, "session_time_us", "sample_time", "kind", "x", "y"]
    return cars.unionByName(positions.select(*columns), allowMissingColumns=True).select(*LOG.fieldNames())


def run_placement(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Place every sample that has arrived under ``root``; a later run goes on where this one stopped."""
    stream = both_streams(spark, root, max_files)
    run_until_caught_up(stream, lambda df, e: placement_batch(out, df, e), f"{out}/_checkpoint")
    return placed_table(out).read(spark).select(*COLUMNS)


def run_live_telemetry_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_placement(spark, root, out or run_dir(spark, "racing_live_telemetry_stream"))


# Reference SQL (DuckDB): the same rule over both whole tables.
LIVE_TELEMETRY_SQL = """
WITH cars AS (SELECT DISTINCT * FROM car_samples),
before AS (
  SELECT c.*, p.session_time_us AS t0, p.x AS x0, p.y AS y0
  FROM cars c ASOF LEFT JOIN car_positions p
    ON c.season = p.season AND c.round_number = p.round_number AND c.session = p.session
    AND c.driver = p.driver AND c.session_time_us >= p.session_time_us),
around AS (
  SELECT b.*, p.session_time_us AS t1, p.x AS x1, p.y AS y1
  FROM before b ASOF LEFT JOIN car_positions p
    ON b.season = p.season AND b.round_number = p.round_number AND b.session = p.session
    AND b.driver = p.driver AND b.session_time_us <= p.session_time_us)
SELECT season, round_number, session, driver, session_time_us, sample_time, speed, n_gear,
  CASE WHEN t0 IS NULL THEN x1 WHEN t1 IS NULL OR t1 = t0 THEN x0
    ELSE x0 + (x1 - x0) * ((session_time_us - t0)::DOUBLE / (t1 - t0)::DOUBLE) END AS x,
  CASE WHEN t0 IS NULL THEN y1 WHEN t1 IS NULL OR t1 = t0 THEN y0
    ELSE y0 + (y1 - y0) * ((session_time_us - t0)::DOUBLE / (t1 - t0)::DOUBLE) END AS y
FROM around
"""
