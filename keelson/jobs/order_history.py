"""Delivery history job: every version of an order, when it was valid and what it changed.

The history is a keyed table on (order_id, version). A load works out anew only
the orders that it brings records of and upserts their versions, so a late
record moves the versions after it and other orders are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from keelson.operators.dedupe import keep_first
from keelson.session import run_dir
from keelson.sources import read_table
from keelson.sources.schemas import DELIVERY_ORDERS
from keelson.streaming.keyed import KeyedTable

DETAILS = [c for c in DELIVERY_ORDERS.names if c not in ("order_id", "ingested_at")]
HISTORY = StructType(
    [
        StructField("order_id", StringType()),
        StructField("version", LongType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("is_current", BooleanType()),
        StructField("changed_columns", StringType()),
        *[DELIVERY_ORDERS[c] for c in DETAILS],
    ]
)


def history_table(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/history", ["order_id", "version"], [], HISTORY)


def versions(records: DataFrame) -> DataFrame:
    """The distinct records of each order as numbered versions, oldest first."""
    # Repeats are dropped in the partitions and order that numbering needs anyway, so records are shuffled and sorted once.
    records = records.select("order_id", "ingested_at", *DETAILS).repartition("order_id")
    distinct = keep_first(records, records.columns, [F.col("ingested_at")])
    # Records that arrived together are ordered by their values, so reruns number them alike.
    by_time = Window.partitionBy("order_id").orderBy("ingested_at", *DETAILS)
    number, later = F.row_number().over(by_time), F.lead("ingested_at").over(by_time)
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_time)), F.lit(c)) for c in DETAILS]
    return distinct.select(
        "order_id",
        number.cast("bigint").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        later.alias("valid_to"),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"),
        F.when(number > 1, F.concat_ws(",", *changed)).alias("changed_columns"),
        *DETAILS,
    )


def add_records(records: DataFrame, out: str, load: int | None = None) -> DataFrame:
    """Add newly arrived records to the history under ``out`` and return the whole history.

    Records that the history already has change nothing, so a load can be
    repeated. ``load`` numbers the loads from 0, by default after the last one
    stored; giving the number of an earlier load replaces what it wrote.
    """
    spark, table = records.sparkSession, history_table(out)
    load = table.next_epoch(spark) if load is None else load
    touched = records.select("order_id").distinct()
    known = table.read_matching(spark, lambda rows: rows.join(touched, "order_id", "left_semi"), up_to=load - 1)
    before = known.withColumnRenamed("valid_from", "ingested_at").select(*DELIVERY_ORDERS.names)
    table.append(versions(before.unionByName(records.select(*DELIVERY_ORDERS.names))), load)
    table.maybe_compact(spark, load, every=50)
    return table.read(spark)


def run_order_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history after adding the records under ``root`` to the one under ``out``, by default a new one."""
    return add_records(read_table(spark, root, "delivery_orders"), out or run_dir(spark, "delivery_order_history"))


# Reference SQL (DuckDB)
ORDER_HISTORY_SQL = f"""
SELECT order_id, row_number() OVER v AS version, ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to,
  lead(ingested_at) OVER v IS NULL AS is_current,
  CASE WHEN row_number() OVER v > 1 THEN concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER v THEN '{c}' END" for c in DETAILS)}) END AS changed_columns,
  {", ".join(DETAILS)}
FROM (SELECT DISTINCT * FROM delivery_orders) WINDOW v AS (PARTITION BY order_id ORDER BY ingested_at)
"""
