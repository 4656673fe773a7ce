"""Championship standings from the official results of races and sprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.sources import read_table


def championship(results: DataFrame) -> DataFrame:
    """Points, wins and standing of every driver after each round of each season.

    A driver stays in the table from their first round of the season on. Drivers
    level on points share a standing.
    """
    scored = results.where(F.col("session").isin("R", "S")).groupBy("season", "round_number", "driver").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.count_if((F.col("session") == "R") & (F.col("position") == 1)).alias("won"),
    )
    first = scored.groupBy("season", "driver").agg(F.min("round_number").alias("first"))
    rounds = scored.select("season", "round_number").distinct()
    to_date = Window.partitionBy("season", "driver").orderBy("round_number")
    by_points = Window.partitionBy("season", "round_number").orderBy(F.desc("total_points"))
    return (
        rounds.join(first, "season")
        .where("round_number >= first")
        .join(scored, ["season", "round_number", "driver"], "left")
        .select(
            "season",
            "round_number",
            "driver",
            F.coalesce("points", F.lit(0.0)).alias("round_points"),
            F.coalesce(F.sum("points").over(to_date), F.lit(0.0)).alias("total_points"),
            F.coalesce(F.sum("won").over(to_date), F.lit(0)).cast("bigint").alias("wins"),
        )
        .withColumn("standing", F.rank().over(by_points))
    )


def run_championship(spark: SparkSession, root: str) -> DataFrame:
    return championship(read_table(spark, root, "race_results"))


# Reference SQL (DuckDB)
CHAMPIONSHIP_SQL = """
WITH r AS (SELECT * FROM race_results WHERE session IN ('R', 'S')),
k AS (SELECT DISTINCT a.season, a.round_number, b.driver FROM r a JOIN r b ON a.season = b.season AND b.round_number <= a.round_number),
t AS (SELECT k.season, k.round_number, k.driver,
  coalesce(sum(r.points) FILTER (r.round_number = k.round_number), 0)::DOUBLE AS round_points,
  coalesce(sum(r.points), 0)::DOUBLE AS total_points,
  count(*) FILTER (r.session = 'R' AND r.position = 1)::BIGINT AS wins
  FROM k JOIN r ON r.season = k.season AND r.driver = k.driver AND r.round_number <= k.round_number GROUP BY ALL)
SELECT *, (1 + (SELECT count(*) FROM t o WHERE o.season = t.season AND o.round_number = t.round_number
  AND o.total_points > t.total_points))::INTEGER AS standing FROM t
"""
