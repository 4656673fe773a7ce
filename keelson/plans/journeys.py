"""Paths of users through the events of a web service: visits and funnels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import ratio
from keelson.functions.dates import elapsed_seconds
from keelson.sources import read_table

FUNNEL_STEPS = ("view", "click", "signup", "purchase")
VISIT_GAP = timedelta(minutes=30)
VISIT_SUMS = ["events", "purchases", "purchase_value"]


def _join_stretches(stretches: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge stretches of activity with the same keys that lie less than ``gap`` apart."""
    in_time = Window.partitionBy(*keys).orderBy("visit_start")
    idle = F.col("visit_start") - F.lag("visit_end").over(in_time)
    number = F.sum(F.when(idle < F.lit(gap), 0).otherwise(1)).over(in_time)
    return (
        stretches.withColumn("number", number)
        .groupBy(*keys, "number")
        .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
             *[F.sum(c).alias(c) for c in VISIT_SUMS])
        .drop("number")
    )


def visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """One row per visit: a user's events, each less than ``gap`` after the one before.

    Events without user or time are left out and exact repeats count once. The
    events of a day are joined first and the days of a user afterwards, so a
    user with very many events is spread over tasks by day.
    """
    bought = F.col("event_type") == "purchase"
    single = events.where("user_id is not null and ts is not null").distinct().select(
        "user_id",
        F.to_date("ts").alias("day"),
        F.col("ts").alias("visit_start"),
        F.col("ts").alias("visit_end"),
        F.lit(1).cast("bigint").alias("events"),
        F.when(bought, 1).otherwise(0).cast("bigint").alias("purchases"),
        F.coalesce(F.when(bought, F.col("value")), F.lit(0.0)).cast("decimal(28,6)").alias("purchase_value"),
    )
    joined = _join_stretches(_join_stretches(single, ["user_id", "day"], gap), ["user_id"], gap)
    return joined.withColumn("purchase_value", F.col("purchase_value").cast("double"))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Users who go through ``steps`` in order within ``window``, and the share each step loses.

    For every event the latest possible start of a series that ends with it is
    carried along the user's timeline. A series spans at most two neighbouring
    stretches of length ``window``, so each such pair of stretches is looked at
    by itself and a user with very many events is spread over tasks.
    """
    span = window // timedelta(microseconds=1)
    stretch = F.floor(F.col("at") / F.lit(span)).cast("bigint")
    at = (elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), "ts") * 1_000_000).cast("bigint")
    found = (
        events.where(F.col("event_type").isin(list(steps)))
        .where("user_id is not null and ts is not null")
        .select("user_id", "event_type", at.alias("at"))
        .distinct()
        .withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    )
    earlier = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    reached = F.lit(0)
    for number, step in enumerate(steps, 1):
        start = F.col("at") if number == 1 else F.max(f"start{number - 1}").over(earlier)
        found = found.withColumn(f"start{number}", F.when(F.col("event_type") == step, start))
        in_time = F.col("at") - F.col(f"start{number}") <= span
        reached = F.when(in_time, number).otherwise(reached)
    furthest = found.groupBy("user_id").agg(F.max(reached).alias("furthest"))
    counts = furthest.agg(*[F.count_if(F.col("furthest") >= n).alias(f"users{n}") for n in range(1, len(steps) + 1)])
    rows = [
        F.struct(
            F.lit(n).alias("step"),
            F.lit(step).alias("event_type"),
            F.col(f"users{n}").alias("users"),
            ratio(F.col(f"users{n}"), F.col("users1")).alias("share_of_first"),
            (F.lit(1.0) - ratio(F.col(f"users{n}"), F.col(f"users{n - 1}")) if n > 1 else F.lit(None).cast("double")).alias("drop_off"),
        )
        for n, step in enumerate(steps, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))


def run_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel(read_table(spark, root, "events"))


# Reference SQL (DuckDB)
FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, ts AS s, ts AS t FROM e WHERE event_type = 'view'),
s2 AS (SELECT e.user_id, max(s) AS s, e.ts AS t FROM s1 JOIN e ON e.user_id = s1.user_id AND e.ts > t AND e.ts <= s + INTERVAL 24 HOUR
       WHERE event_type = 'click' GROUP BY e.user_id, e.ts),
s3 AS (SELECT e.user_id, max(s) AS s, e.ts AS t FROM s2 JOIN e ON e.user_id = s2.user_id AND e.ts > t AND e.ts <= s + INTERVAL 24 HOUR
       WHERE event_type = 'signup' GROUP BY e.user_id, e.ts),
s4 AS (SELECT e.user_id, max(s) AS s, e.ts AS t FROM s3 JOIN e ON e.user_id = s3.user_id AND e.ts > t AND e.ts <= s + INTERVAL 24 HOUR
       WHERE event_type = 'purchase' GROUP BY e.user_id, e.ts),
n AS (SELECT 1 AS step, 'view' AS event_type, count(DISTINCT user_id) AS users FROM s1
      UNION ALL SELECT 2, 'click', count(DISTINCT user_id) FROM s2
      UNION ALL SELECT 3, 'signup', count(DISTINCT user_id) FROM s3
      UNION ALL SELECT 4, 'purchase', count(DISTINCT user_id) FROM s4)
SELECT step, event_type, users, users / nullif(first(users) OVER (ORDER BY step), 0) AS share_of_first,
  1 - users / nullif(lag(users) OVER (ORDER BY step), 0) AS drop_off
FROM n
"""

VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER u < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WINDOW u AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(CAST(sum(CAST(value AS DECIMAL(28,6))) FILTER (event_type = 'purchase') AS DOUBLE), 0) AS purchase_value
FROM v GROUP BY user_id, visit
"""
