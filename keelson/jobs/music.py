"""Music load job: quarantine bad replies, keep the latest valid reply per request,
write flattened album, album-page, top-track, search-result and artist tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import first_failure, write_table
from keelson.plans import music
from keelson.session import run_dir
from keelson.sources import read_table


def validate(responses: DataFrame) -> DataFrame:
    return responses.withColumn(
        "reason",
        first_failure(
            [
                (F.col("status_code") != 200, "status is not 200"),
                (~music.is_json(F.col("body")), "body is not valid JSON"),
            ]
        ),
    )


def endpoint_summary(responses: DataFrame) -> DataFrame:
    """Per endpoint: replies, errors, broken bodies, requests, refetches and kept requests."""
    tagged = validate(responses)
    per_request = tagged.groupBy(*music.REQUEST).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status_code") != 200).alias("_errors"),
        F.count_if((F.col("status_code") == 200) & F.col("reason").isNotNull()).alias("_broken"),
        F.count_if(F.col("reason").isNull()).alias("_valid"),
    )
    return per_request.groupBy("endpoint").agg(
        F.sum("_rows").cast("bigint").alias("replies"),
        F.sum("_errors").cast("bigint").alias("errors"),
        F.sum("_broken").cast("bigint").alias("broken"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("refetched"),
        F.count_if(F.col("_valid") > 0).alias("kept"),
    )


def load(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    responses = read_table(spark, root, "catalog_responses")
    write_table(validate(responses).where(F.col("reason").isNotNull()), f"{out}/quarantine")
    # The latest valid reply per request is a shuffle of every body; it is
    # staged once and the five flattened tables read the staged copy.
    staged = f"{out}/latest_replies"
    write_table(music.latest_replies(responses), staged)
    latest = spark.read.parquet(staged)
    tables = {
        "albums": music.album_catalogue(latest),
        "album_pages": music.album_listing(latest),
        "top_tracks": music.top_tracks_items(latest),
        "search_results": music.search_items(latest),
        "artists": music.artists(latest),
        "summary": endpoint_summary(responses),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name}"
        write_table(df, paths[name])
    return paths


def run_load_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = load(spark, root, out or run_dir(spark, "music_load_responses"))
    return spark.read.parquet(paths["summary"])


# Reference SQL (DuckDB)
LOAD_RESPONSES_SQL = """
SELECT endpoint, sum(n)::BIGINT AS replies, sum(e)::BIGINT AS errors, sum(b)::BIGINT AS broken,
  count(*)::BIGINT AS requests, sum(n - 1)::BIGINT AS refetched, count(*) FILTER (WHERE v > 0)::BIGINT AS kept
FROM (SELECT endpoint, request_key, album_type, market, page_offset, count(*) AS n,
        count(*) FILTER (WHERE status_code <> 200) AS e,
        count(*) FILTER (WHERE status_code = 200 AND NOT json_valid(body)) AS b,
        count(*) FILTER (WHERE status_code = 200 AND json_valid(body)) AS v
      FROM catalog_responses GROUP BY ALL)
GROUP BY endpoint
"""
