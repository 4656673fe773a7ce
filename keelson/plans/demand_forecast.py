"""Orders each platform can expect for every hour of the coming days.

The forecast starts from a platform's mean orders an hour and corrects it step
by step: by hour of the day, by weekday, by their combination, and last by how
the most recent weeks compare with what the rest expects. Each correction is
the ratio of seen to expected orders of a group, drawn towards 1 by ``PRIOR``
orders, so a group with few orders keeps close to the coarser forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import clean_label, whole_hour
from keelson.sources import read_table

CUTOFF = datetime(2024, 12, 1)
DAYS = 14
RECENT_DAYS = 56
PRIOR = 30.0
PATTERNS = [["hour"], ["weekday"], ["platform", "hour"], ["platform", "weekday"], ["platform", "weekday", "hour"]]


def _time(value: datetime) -> Column:
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def hourly_orders(known: DataFrame, cutoff: datetime) -> DataFrame:
    """Orders per platform and hour before ``cutoff``, each counted once by its first record."""
    first = known.groupBy("order_id").agg(F.min_by(F.struct("platform", "ordered_at"), "ingested_at").alias("r"))
    raw = first.select("r.*").where(F.col("ordered_at") < _time(cutoff))
    # Labels are cleaned after counting, once per raw label and hour.
    counted = raw.groupBy("platform", whole_hour("ordered_at").alias("hour_start")).agg(F.count("*").alias("n"))
    return counted.groupBy(clean_label("platform").alias("platform"), "hour_start").agg(F.sum("n").alias("orders"))


def _with_calendar(hours: DataFrame) -> DataFrame:
    return hours.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})


def demand_forecast(orders: DataFrame, cutoff: datetime = CUTOFF, days: int = DAYS) -> DataFrame:
    """platform, hour_start and expected_orders for each hour of ``days`` days from ``cutoff`` on.

    Only records that had arrived before ``cutoff`` are used. A platform whose
    records hold no order before it is expected to have none.
    """
    at = _time(cutoff)
    known = orders.where((F.col("ingested_at") < at) & F.col("platform").isNotNull())
    platforms = known.select("platform").distinct().select(clean_label("platform").alias("platform")).distinct()
    seen = hourly_orders(orders.where(F.col("ingested_at") < at), cutoff).where("platform is not null")
    hour = F.expr("interval 1 hour")
    spans = seen.groupBy("platform").agg(F.min("hour_start").alias("start"))
    past = spans.select("platform", F.explode(F.sequence("start", whole_hour(at - F.expr("interval 1 microsecond")), hour)).alias("hour_start"))
    recent = (F.col("hour_start") >= at - F.make_dt_interval(F.lit(RECENT_DAYS))).cast("int")
    # From here on there is one row per platform, weekday and hour, of recent weeks and of earlier ones.
    cells = (
        _with_calendar(past.join(seen, ["platform", "hour_start"], "left"))
        .groupBy("platform", "weekday", "hour", recent.alias("recent"))
        .agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.count("*").alias("hours"))
    )
    whole = Window.partitionBy("platform")
    cells = cells.withColumn("rate", F.sum("orders").over(whole) / F.sum("hours").over(whole))
    for group in [*PATTERNS, ["platform", "recent"]]:
        peers = Window.partitionBy(*group)
        expected = F.sum(F.col("rate") * F.col("hours")).over(peers)
        cells = cells.withColumn("rate", F.col("rate") * (F.sum("orders").over(peers) + PRIOR) / (expected + PRIOR))
    # An hour of the week that recent weeks lack takes its rate from the earlier ones.
    rates = cells.groupBy("platform", "weekday", "hour").agg(F.max_by("rate", "recent").alias("rate"))
    start = F.when(whole_hour(at) == at, at).otherwise(whole_hour(at) + hour)
    coming = platforms.select(
        "platform", F.explode(F.transform(F.sequence(F.lit(0), F.lit(24 * days - 1)), lambda i: start + F.make_dt_interval(F.lit(0), i))).alias("hour_start")
    )
    return (
        _with_calendar(coming)
        .join(rates, ["platform", "weekday", "hour"], "left")
        .select("platform", "hour_start", F.coalesce("rate", F.lit(0.0)).alias("expected_orders"))
    )


def run_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(read_table(spark, root, "delivery_orders"))
