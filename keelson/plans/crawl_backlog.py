"""Requests that a crawl of the music catalogue still has to make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.music import REQUEST, is_valid_reply, read_responses
from keelson.sources.catalog_json import BODY_SCHEMAS


def fetch_backlog(responses: DataFrame) -> DataFrame:
    """Wanted requests without a valid reply, and how often each was tried.

    Wanted are all requests made so far, every page of a listing of which one
    page is known, and the details of every album in such a listing.
    """
    made = responses.select(*REQUEST, F.lit(1).alias("tries"), is_valid_reply().alias("answered"))
    listings = responses.where((F.col("endpoint") == "artist_albums") & is_valid_reply()).withColumn(
        "doc", F.from_json("body", BODY_SCHEMAS["artist_albums"])
    )
    # All stored pages of a listing name the same other pages, so these are worked out once.
    sizes = listings.select(*REQUEST[:4], "doc.limit", "doc.total").where("limit > 0 and total > 0").distinct()
    last_page = F.floor((F.col("total") - 1) / F.col("limit")).cast("bigint")
    pages = sizes.withColumn("page", F.explode(F.sequence(F.lit(0).cast("bigint"), last_page))).select(
        *REQUEST[:4], (F.col("page") * F.col("limit")).alias("page_offset")
    )
    album = F.explode("doc.items.id").alias("request_key")
    albums = listings.select(album).where("request_key is not null").distinct().withColumn("endpoint", F.lit("album"))
    return (
        made.unionByName(pages, allowMissingColumns=True)
        .unionByName(albums, allowMissingColumns=True)
        .groupBy(*REQUEST)
        .agg(F.count("tries").alias("attempts"), F.max(F.coalesce("answered", F.lit(False))).alias("answered"))
        .where(~F.col("answered"))
        .drop("answered")
    )


def run_fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    return fetch_backlog(read_responses(spark, root))


# Reference SQL (DuckDB)
FETCH_BACKLOG_SQL = """
WITH r AS (SELECT *, status_code = 200 AND coalesce(json_valid(body), false) AS ok FROM catalog_responses),
l AS (SELECT *, CASE WHEN ok THEN (body->>'limit')::BIGINT END AS size, CASE WHEN ok THEN (body->>'total')::BIGINT END AS total
      FROM r WHERE endpoint = 'artist_albums' AND ok),
w AS (SELECT endpoint, request_key, album_type, market, page_offset, 1 AS n, ok FROM r
      UNION ALL SELECT DISTINCT endpoint, request_key, album_type, market, unnest(range(0, total, size)), 0, false FROM l WHERE size > 0
      UNION ALL SELECT DISTINCT 'album', id, NULL, NULL, NULL::BIGINT, 0, false
        FROM (SELECT unnest(body->>'$.items[*].id') AS id FROM l) WHERE id IS NOT NULL)
SELECT endpoint, request_key, album_type, market, page_offset, sum(n)::BIGINT AS attempts
FROM w GROUP BY endpoint, request_key, album_type, market, page_offset HAVING NOT bool_or(ok)
"""
