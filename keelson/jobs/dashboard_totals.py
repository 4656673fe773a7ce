"""Dashboard job: the store's figures for every mix of year, region, segment and category."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import exact_sum, parse_date
from keelson.jobs.common import write_table
from keelson.session import run_dir
from keelson.sources import read_table

BREAKDOWN = ["order_year", "region", "segment", "category"]


def dashboard_totals(lines: DataFrame) -> DataFrame:
    """Sums, distinct orders and distinct customers for each of the 16 subsets of ``BREAKDOWN``.

    level names the columns a row is broken down by, in their order; the others
    are null. A null inside the breakdown, as the year of a date that does not
    parse, is a value like any other. An order or customer is first brought down
    to the few groups it has lines in, and then counts once in each total of these.
    """
    lines = lines.withColumn("order_year", F.year(parse_date("order_date")))
    group = F.struct(*BREAKDOWN)
    sums = lines.groupBy(*BREAKDOWN).agg(
        *[F.sum(F.col(c).cast("decimal(28,6)")).alias(c) for c in ("sales", "profit")], F.sum("quantity").alias("quantity")
    )
    ids = lines.unpivot(BREAKDOWN, ["order_id", "customer_id"], "kind", "id").where(F.col("id").isNotNull())
    counted = ids.groupBy("kind", "id").agg(F.collect_set(group).alias("groups"))
    parts = sums.withColumn("groups", F.array(group)).drop(*BREAKDOWN).unionByName(counted.drop("id"), allowMissingColumns=True)
    subsets = [used for size in range(len(BREAKDOWN) + 1) for used in combinations(BREAKDOWN, size)]
    totals = F.flatten(F.array(*[_totals(lines, used) for used in subsets]))
    return (
        parts.select("kind", "sales", "profit", "quantity", F.inline(totals))
        .groupBy("level", *BREAKDOWN)
        .agg(
            exact_sum("sales").alias("sales"),
            exact_sum("profit").alias("profit"),
            F.sum("quantity").alias("quantity"),
            F.count_if(F.col("kind") == "order_id").alias("orders"),
            F.count_if(F.col("kind") == "customer_id").alias("customers"),
        )
    )


def _totals(lines: DataFrame, used: Sequence[str]) -> Column:
    """The totals over the columns ``used`` that the column ``groups`` adds to, each once."""

    def total(group: Column) -> Column:
        values = [group[c] if c in used else F.lit(None).cast(lines.schema[c].dataType) for c in BREAKDOWN]
        return F.struct(F.lit(",".join(used)).alias("level"), *[value.alias(c) for c, value in zip(BREAKDOWN, values)])

    return F.array_distinct(F.transform("groups", total))


def run_dashboard_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the totals as a table under ``out`` for a dashboard to read, and return it."""
    totals = dashboard_totals(read_table(spark, root, "store_orders"))
    path = f"{out or run_dir(spark, 'store_dashboard_totals')}/totals"
    write_table(totals.repartition(1), path)
    return spark.read.schema(totals.schema).parquet(path)


# Reference SQL (DuckDB)
DASHBOARD_TOTALS_SQL = """
WITH s AS (SELECT *, CASE WHEN regexp_full_match(order_date, '\\d{1,2}/\\d{1,2}/\\d{4}')
             THEN year(try_strptime(order_date, '%d/%m/%Y')) END::INTEGER AS order_year FROM store_orders)
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
  order_year, region, segment, category, sum(sales::DECIMAL(28,6))::DOUBLE AS sales, sum(profit::DECIMAL(28,6))::DOUBLE AS profit,
  sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (order_year, region, segment, category)
"""
