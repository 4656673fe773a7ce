"""Restartable incremental load of store order lines into the dated table.

Each batch of arriving files is parsed day-first; lines whose dates do not
parse, or whose quantity is not positive, go to the quarantine folder, the
rest are appended to the dated table. Both writes go to a folder per epoch,
replaced if the batch is replayed, and the file source's checkpoint records
which files are done, so every line is loaded exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keelson.jobs.store import validate
from keelson.session import run_dir
from keelson.sources.schemas import STORE_ORDERS
from keelson.streaming.source import run_until_caught_up, table_stream

DATED_COLUMNS = ["row_id", "order_id", "order_day", "ship_day", "delivery_days", "sales", "profit"]


def load_batch(out: str, batch: DataFrame, epoch: int) -> None:
    tagged = validate(batch).persist()
    tagged.where(F.col("reason").isNotNull()).select(*STORE_ORDERS.fieldNames(), "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine/epoch={epoch}")
    tagged.where(F.col("reason").isNull()).select(*DATED_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/dated/epoch={epoch}"
    )
    tagged.unpersist()


def read_dated(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out}/dated").select(*DATED_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], "row_id bigint, order_id string, order_day date, ship_day date, "
                                         "delivery_days bigint, sales double, profit double")


def run_load(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "store_orders", max_files)
    run_until_caught_up(stream, lambda df, e: load_batch(out, df, e), f"{out}/_checkpoint")
    return read_dated(spark, out)


def run_incremental_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_load(spark, root, out or run_dir(spark, "store_incremental_load"))


# Reference SQL (DuckDB): the same rule as one batch.
INCREMENTAL_LOAD_SQL = """
SELECT row_id, order_id, od AS order_day, sd AS ship_day, (sd - od)::BIGINT AS delivery_days, sales, profit
FROM (SELECT *, try_strptime(order_date, '%d/%m/%Y')::DATE AS od, try_strptime(ship_date, '%d/%m/%Y')::DATE AS sd
      FROM store_orders)
WHERE od IS NOT NULL AND sd IS NOT NULL AND quantity > 0
"""
