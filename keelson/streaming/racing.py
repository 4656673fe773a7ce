"""Streaming job: per session, driver and minute of sample time, car-sample totals.

Each batch appends its distinct samples to a sample log (one folder per epoch,
replaced on replay, partitioned by season and round so later batches read only
the rounds they touch). The minutes a batch touches are then recomputed from the
distinct samples of the whole log and written as that batch's change set of a
keyed minute table, so repeats across batches count once and late samples
still count: the table equals the batch answer over the distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from keelson.functions import exact_mean, whole_minute
from keelson.operators.timeseries import deal
from keelson.plans.racing import DRIVER
from keelson.session import run_dir
from keelson.sources.schemas import CAR_SAMPLES, RACE_LAPS
from keelson.streaming.keyed import KeyedTable
from keelson.streaming.source import run_until_caught_up, table_stream

MINUTE_KEYS = [*DRIVER, "minute"]
MINUTE_SCHEMA = StructType(
    [RACE_LAPS[c] for c in DRIVER]
    + [
        StructField("minute", TimestampNTZType()),
        StructField("samples", LongType()),
        StructField("max_speed", DoubleType()),
        StructField("mean_speed", DoubleType()),
    ]
)


COMPACT_EVERY = 50


def minute_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/minutes", MINUTE_KEYS, [], MINUTE_SCHEMA)


def _minute() -> F.Column:
    return whole_minute("sample_time").alias("minute")


def minute_totals(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*DRIVER, _minute()).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("speed").alias("max_speed"),
        exact_mean("speed").alias("mean_speed"),
    )


def read_log(spark: SparkSession, path: str, columns: StructType, up_to: int, rounds: DataFrame) -> DataFrame:
    """Samples of a log, with their ``epoch``, up to one epoch and for the given (season, round_number) pairs.

    The log is partitioned by epoch, season and round. The touched pairs are
    few (bounded by the event calendar, not by the data), so they are read
    into static partition filters and the other rounds' files are never opened.
    """
    schema = StructType([*columns.fields, StructField("epoch", LongType())])
    try:
        log = spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    pairs = [(r.season, r.round_number) for r in rounds.collect()]
    if not pairs:
        return spark.createDataFrame([], schema)
    seasons = sorted({p[0] for p in pairs})
    round_numbers = sorted({p[1] for p in pairs})
    pruned = log.where(
        (F.col("epoch") <= up_to) & F.col("season").isin(seasons) & F.col("round_number").isin(round_numbers)
    )
    # The semi-join side is built from the pairs already in hand, so its size
    # is known here rather than re-derived from the batch.
    touched = spark.createDataFrame(pairs, StructType([columns["season"], columns["round_number"]]))
    return pruned.join(F.broadcast(touched), ["season", "round_number"], "left_semi")


def minutes_batch(out: str, batch: DataFrame, epoch: int) -> None:
    # Reads inside a micro-batch use the batch's own session.
    spark = batch.sparkSession
    epoch_dir = f"{out}/samples/epoch={epoch}"
    deal(batch, [*DRIVER, "session_time_us"], by_range=True).distinct().write.mode("overwrite").partitionBy("season", "round_number").parquet(epoch_dir)
    # What the batch touched is read back from the folder just written, so the
    # source files are read once and later steps start from durable data.
    written = spark.read.schema(CAR_SAMPLES).parquet(epoch_dir)
    touched = written.select(*DRIVER, _minute()).distinct()
    rounds = touched.select("season", "round_number").distinct()
    # Only the batch's own span of time is read back from the rounds it touches.
    first, last = touched.agg(F.min("minute"), F.max("minute")).first()
    if first is None:
        return
    start, end = (F.lit(str(minute)).cast("timestamp_ntz") for minute in (first, last))
    span = (F.col("sample_time") >= start) & (F.col("sample_time") < end + F.expr("interval 1 minute"))
    log = read_log(spark, f"{out}/samples", CAR_SAMPLES, epoch, rounds).where(span).withColumn("minute", _minute())
    affected = deal(log.drop("epoch"), MINUTE_KEYS).join(touched, MINUTE_KEYS, "left_semi").distinct()
    table = minute_table(out)
    table.append(minute_totals(affected), epoch)
    table.maybe_compact(spark, epoch, COMPACT_EVERY)


def run_minutes(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "car_samples", max_files)
    run_until_caught_up(stream, lambda df, e: minutes_batch(out, df, e), f"{out}/_checkpoint")
    return minute_table(out).read(spark)


def run_telemetry_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_minutes(spark, root, out or run_dir(spark, "racing_telemetry_stream"))


# Reference SQL (DuckDB): the batch answer over distinct samples.
TELEMETRY_STREAM_SQL = """
SELECT season, round_number, session, driver, date_trunc('minute', sample_time) AS minute,
  count(*)::BIGINT AS samples, max(speed) AS max_speed,
  CAST(sum(CAST(speed AS DECIMAL(38,6))) AS DOUBLE) / count(speed) AS mean_speed
FROM (SELECT DISTINCT * FROM car_samples) GROUP BY ALL
"""
