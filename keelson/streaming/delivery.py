"""Streaming delivery jobs: the keyed order table and per-hour order totals.

Both read ``delivery_orders`` as arriving files. Records without an order id go
to a quarantine folder per batch; the rest are upserted into a keyed table in
which the record with the greatest ``ingested_at`` wins, so late arrivals with
an older ingestion time never replace a newer record.

The per-hour table is refreshed for the hours a batch touches: the hours of
its records and the hours its orders were in before (a correction can move an
order to another hour). Those hours are recomputed from the keyed table and
written as that batch's change set; an hour left with no orders is written as
a zero row that readers drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from keelson.functions import strip_space, whole_hour
from keelson.plans.sqltext import strip_sql
from keelson.session import run_dir
from keelson.sources.schemas import DELIVERY_ORDERS
from keelson.streaming.keyed import KeyedTable
from keelson.streaming.source import run_until_caught_up, table_stream

HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("orders", LongType()),
        StructField("revenue", LongType()),
        StructField("delayed", LongType()),
    ]
)


def order_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/orders", ["order_id"], [F.col("ingested_at").desc_nulls_last()], DELIVERY_ORDERS)


def hourly_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/hourly", ["hour_start"], [], HOURLY_SCHEMA)


def _quarantine(batch: DataFrame, out: str, epoch: int) -> None:
    bad = batch.where(F.col("order_id").isNull()).withColumn("reason", F.lit("order_id is null"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")


COMPACT_EVERY = 50


def upsert_batch(out: str, batch: DataFrame, epoch: int) -> None:
    _quarantine(batch, out, epoch)
    table = order_table(out)
    table.append(batch.where(F.col("order_id").isNotNull()), epoch)
    table.maybe_compact(batch.sparkSession, epoch, COMPACT_EVERY)


def hour_totals(orders: DataFrame) -> DataFrame:
    """Per hour of order time: orders, summed value and orders whose delay flag is yes."""
    flag = F.lower(strip_space("delivery_delay")) == "yes"
    return orders.groupBy(whole_hour("ordered_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_if(flag).alias("delayed"),
    )


def _hour(ts: Column) -> Column:
    return whole_hour(ts)


def hourly_batch(out: str, batch: DataFrame, epoch: int) -> None:
    # Reads inside a micro-batch use the batch's own session.
    spark = batch.sparkSession
    valid = batch.where(F.col("order_id").isNotNull())
    hour = _hour(F.col("ordered_at")).alias("hour_start")
    old_hours = order_table(out).read_keys(spark, valid.select("order_id"), up_to=epoch - 1).select(hour)
    touched = valid.select(hour).union(old_hours).distinct().persist()
    upsert_batch(out, batch, epoch)

    def in_touched_hours(rows: DataFrame) -> DataFrame:
        return rows.join(touched, _hour(rows["ordered_at"]) == touched["hour_start"], "left_semi")

    in_touched = order_table(out).read_matching(spark, in_touched_hours, up_to=epoch)
    totals = touched.join(hour_totals(in_touched), "hour_start", "left").select(
        "hour_start",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.col("delayed"), F.lit(0)).cast("bigint").alias("delayed"),
    )
    hourly = hourly_table(out)
    hourly.append(totals, epoch)
    hourly.maybe_compact(spark, epoch, COMPACT_EVERY)
    touched.unpersist()


def run_upsert(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Stream the files under ``root`` into the keyed order table at ``out``; return the table."""
    stream = table_stream(spark, root, "delivery_orders", max_files)
    run_until_caught_up(stream, lambda df, e: upsert_batch(out, df, e), f"{out}/_checkpoint")
    return order_table(out).read(spark)


def run_hourly(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "delivery_orders", max_files)
    run_until_caught_up(stream, lambda df, e: hourly_batch(out, df, e), f"{out}/_checkpoint")
    return hourly_table(out).read(spark).where(F.col("orders") > 0)


def run_upsert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_upsert(spark, root, out or run_dir(spark, "delivery_upsert_stream"))


def run_hourly_orders_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_hourly(spark, root, out or run_dir(spark, "delivery_hourly_orders_stream"))


# Reference SQL (DuckDB): the keep-newest rule over the whole table.
UPSERT_STREAM_SQL = """
SELECT * FROM delivery_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""

HOURLY_ORDERS_STREAM_SQL = f"""
SELECT date_trunc('hour', ordered_at) AS hour_start, count(*)::BIGINT AS orders,
  coalesce(sum(order_value), 0)::BIGINT AS revenue,
  count(*) FILTER (WHERE lower({strip_sql('delivery_delay')}) = 'yes')::BIGINT AS delayed
FROM ({UPSERT_STREAM_SQL}) GROUP BY 1
"""
