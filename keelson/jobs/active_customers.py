"""Active customers job: distinct customers of any range of days from a small stored summary.

Every customer seen in a range has exactly one last active day in it: a day of
the range whose next active day, if any, lies after the range. The summary
counts customers by active day and next active day, so the distinct customers of
a range are a plain sum over it and never need the orders again. Its size
depends on the calendar, not on the number of customers.

A load adds only what changes: the customers' new active days, and by how much
they raise or lower the counts of the summary. Both go into one write, so a
failed load leaves nothing behind, and adding records twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from keelson.session import run_dir
from keelson.sources import read_table

STORED = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("day", DateType()),
        StructField("next_day", DateType()),
        StructField("customers", LongType()),
        StructField("part", StringType()),
    ]
)
WINDOWS = (1, 7, 30)


def _stored(spark: SparkSession, out: str, part: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(out).where(F.col("part") == part)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def add_records(records: DataFrame, out: str) -> None:
    """Add the customers' active days in ``records`` to the summary under ``out``."""
    spark = records.sparkSession
    arrived = records.select("customer_id", F.to_date("ordered_at").alias("day")).where("day is not null").distinct()
    known = _stored(spark, out, "active_day").select("customer_id", "day")
    touched = known.join(arrived.select("customer_id").distinct(), "customer_id", "left_semi")
    days = (
        arrived.withColumn("is_new", F.lit(True))
        .union(touched.withColumn("is_new", F.lit(False)))
        .groupBy("customer_id", "day")
        .agg(F.min("is_new").alias("is_new"))
    )
    from_last = Window.partitionBy("customer_id").orderBy(F.desc("day"))
    known_later = F.last(F.when(~F.col("is_new"), F.col("day")), ignorenulls=True)
    timeline = days.withColumns(
        {
            "next_day": F.lag("day").over(from_last),
            "next_before": known_later.over(from_last.rowsBetween(Window.unboundedPreceding, -1)),
        }
    ).checkpoint()
    now = timeline.select("day", "next_day", F.lit(1).alias("n"))
    before = timeline.where("not is_new").select("day", F.col("next_before").alias("next_day"), F.lit(-1).alias("n"))
    changes = now.union(before).groupBy("day", "next_day").agg(F.sum("n").alias("customers")).where("customers <> 0")
    active = timeline.where("is_new").select("customer_id", "day").withColumn("part", F.lit("active_day"))
    rows = active.unionByName(changes.withColumn("part", F.lit("summary")), allowMissingColumns=True)
    rows.select(STORED.names).write.mode("append").partitionBy("part").parquet(out)


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """Customers by active day and next active day: rows (day, next_day, customers)."""
    return _stored(spark, out, "summary").groupBy("day", "next_day").agg(F.sum("customers").alias("customers"))


def customers_between(summary: DataFrame, first: dt.date, last: dt.date) -> int:
    """Distinct customers active from ``first`` to ``last``, both included."""
    inside = F.col("day").between(first, last) & (F.col("next_day").isNull() | (F.col("next_day") > last))
    return summary.where(inside).agg(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]


def daily_report(summary: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per calendar day, the distinct customers of the ``windows`` of days that end with it.

    A pair of active days counts for the windows that end from the first of
    them until the second or the window's length; the report sums up where
    these spans begin and end.
    """
    calendar = summary.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    every_day = F.explode(F.sequence("a", "b")).alias("day")
    parts = [calendar.select(every_day, *[F.lit(0).alias(f"active_{n}d") for n in windows], F.lit(True).alias("listed"))]
    for n in windows:
        end = F.least(F.date_add("day", n), F.col("next_day"))
        for day, change in ((F.col("day"), F.col("customers")), (end, -F.col("customers"))):
            parts.append(summary.select(day.alias("day"), *[(change if m == n else F.lit(0)).alias(f"active_{m}d") for m in windows], F.lit(False)))
    spans = parts[0]
    for part in parts[1:]:
        spans = spans.union(part)
    daily = spans.groupBy("day").agg(*[F.sum(f"active_{n}d").alias(f"active_{n}d") for n in windows], F.max("listed").alias("listed"))
    # One row per calendar day, so a single task sums them up.
    so_far = Window.orderBy("day")
    totals = daily.select("day", *[F.sum(f"active_{n}d").over(so_far).alias(f"active_{n}d") for n in windows], "listed")
    return totals.where("listed").drop("listed")


def run_active_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "delivery_active_customers")
    add_records(read_table(spark, root, "delivery_orders"), out)
    return daily_report(read_summary(spark, out))


# Reference SQL (DuckDB)
ACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, ordered_at::DATE AS day FROM delivery_orders),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM a)
SELECT d.day, count(DISTINCT customer_id) FILTER (a.day = d.day) AS active_1d,
  count(DISTINCT customer_id) FILTER (a.day > d.day - 7) AS active_7d, count(DISTINCT customer_id) AS active_30d
FROM d LEFT JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""
