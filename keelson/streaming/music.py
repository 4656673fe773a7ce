"""Streaming job: the latest valid stored reply per request, upserted as replies arrive.

Error replies and bodies that are not valid JSON go to a quarantine folder per
batch. Valid replies are upserted into a keyed table on the request
(endpoint, request_key, album_type, market, page_offset; nulls equal) in which
the latest fetch wins, ties to the larger response id, so a reply arriving
after a newer one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.jobs.music import validate
from keelson.plans.music import REQUEST
from keelson.session import run_dir
from keelson.sources.schemas import CATALOG_RESPONSES
from keelson.streaming.keyed import KeyedTable
from keelson.streaming.source import run_until_caught_up, table_stream

REPLY_SCHEMA = StructType(
    [CATALOG_RESPONSES[c] for c in [*REQUEST, "response_id", "fetched_at", "body"]]
)


COMPACT_EVERY = 50


def reply_table(out: str) -> KeyedTable:
    return KeyedTable(
        f"{out}/replies", REQUEST, [F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc()], REPLY_SCHEMA
    )


def reply_batch(out: str, batch: DataFrame, epoch: int) -> None:
    tagged = validate(batch).persist()
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
    table = reply_table(out)
    table.append(tagged.where(F.col("reason").isNull()), epoch)
    table.maybe_compact(batch.sparkSession, epoch, COMPACT_EVERY)
    tagged.unpersist()


def run_latest_replies(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "catalog_responses", max_files)
    run_until_caught_up(stream, lambda df, e: reply_batch(out, df, e), f"{out}/_checkpoint")
    return reply_table(out).read(spark)


def run_latest_reply_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_latest_replies(spark, root, out or run_dir(spark, "music_latest_reply_stream"))


# Reference SQL (DuckDB): the latest valid reply per request over the whole table.
LATEST_REPLY_STREAM_SQL = """
SELECT endpoint, request_key, album_type, market, page_offset, response_id, fetched_at, body
FROM catalog_responses WHERE status_code = 200 AND json_valid(body)
QUALIFY row_number() OVER (PARTITION BY endpoint, request_key, album_type, market, page_offset
                           ORDER BY fetched_at DESC, response_id DESC) = 1
"""
