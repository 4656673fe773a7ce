"""Streaming job: the visits of web users, kept right when events arrive late or twice.

Each batch adds its events to an event log, by day, in a folder of its epoch that
a replay replaces. An event can only change visits of its user that lie within
the idle gap of it. So the batch works out anew, for each of its users, the
stretch of time that these visits and its own events cover, and upserts the
result. A visit that was joined to an earlier one stays as a row without events,
which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from keelson.plans.journeys import VISIT_GAP, visits
from keelson.session import run_dir
from keelson.sources.schemas import EVENTS
from keelson.streaming.keyed import KeyedTable
from keelson.streaming.source import run_until_caught_up, table_stream

VISITS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("visit_start", TimestampNTZType()),
        StructField("visit_end", TimestampNTZType()),
        StructField("events", LongType()),
        StructField("purchases", LongType()),
        StructField("purchase_value", DoubleType()),
    ]
)
LOG = StructType([*EVENTS.fields, StructField("epoch", LongType()), StructField("day", DateType())])
COMPACT_EVERY = 50


def visit_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/visits", ["user_id", "visit_start"], [], VISITS)


def visits_batch(out: str, batch: DataFrame, epoch: int) -> None:
    spark, table = batch.sparkSession, visit_table(out)
    # Each task holds a slice of time, so it drops repeats by itself and writes few days.
    usable = batch.where("user_id is not null and ts is not null").repartitionByRange("ts").distinct()
    usable.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day").parquet(f"{out}/log/epoch={epoch}")
    log = spark.read.schema(LOG).parquet(f"{out}/log").where(F.col("epoch") <= epoch)
    arrived = log.where(F.col("epoch") == epoch).groupBy("user_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))

    gap = F.lit(VISIT_GAP)
    known = table.read_matching(spark, lambda rows: rows.join(arrived, "user_id", "left_semi"), up_to=epoch - 1).where("events > 0")
    near = known.join(arrived, "user_id").where((F.col("visit_end") > F.col("first") - gap) & (F.col("visit_start") < F.col("last") + gap))
    near.select(*VISITS.names).write.mode("overwrite").parquet(f"{out}/near/epoch={epoch}")
    near = spark.read.schema(VISITS).parquet(f"{out}/near/epoch={epoch}")
    covered = (
        arrived.unionByName(near.select("user_id", F.col("visit_start").alias("first"), F.col("visit_end").alias("last")))
        .groupBy("user_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    start, end = covered.agg(F.to_date(F.min("first")), F.to_date(F.max("last"))).first()
    if start is None:
        return
    affected = (
        log.where(F.col("day").between(F.lit(start), F.lit(end)))
        .join(covered, "user_id")
        .where(F.col("ts").between(F.col("first"), F.col("last")))
        .select(*EVENTS.names)
    )
    emptied = near.select("user_id", "visit_start", F.col("visit_start").alias("visit_end"), *[F.lit(0).alias(c) for c in VISITS.names[3:]])
    # Where a visit still starts at the same moment, its new row wins over the emptied one.
    rows = visits(affected).unionByName(emptied).groupBy("user_id", "visit_start")
    changes = rows.agg(F.max_by(F.struct(*VISITS.names[2:]), "events").alias("visit")).select("user_id", "visit_start", "visit.*")
    table.append(changes, epoch)
    table.maybe_compact(spark, epoch, COMPACT_EVERY)


def run_visits(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "events", max_files)
    run_until_caught_up(stream, lambda df, e: visits_batch(out, df, e), f"{out}/_checkpoint")
    return visit_table(out).read(spark).where("events > 0")


def run_sessions_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_visits(spark, root, out or run_dir(spark, "journey_sessions_stream"))
