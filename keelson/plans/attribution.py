"""Attribution: how much of all purchases each kind of step on a user's way earns.

A user's events up to a purchase are a path through a chain of states. The worth
of a kind of step is the share of purchases that would be lost if every path
through it ended there (its removal effect).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import exact_sum
from keelson.sources import read_table

PURCHASE = "purchase"
ORDER = ["ts", "event_id", "event_type"]
RESULT = "event_type string, paths bigint, removal_effect double, share double, purchases double, purchase_value double"


def daily_steps(events: DataFrame) -> DataFrame:
    """Distinct usable events with the step before on the same day and the day's purchases before.

    Events are dealt out once, by user and day, for all that is counted from them.
    """
    day = Window.partitionBy("user_id", "day").orderBy(*ORDER)
    bought = F.count_if(F.col("event_type") == PURCHASE).over(day.rowsBetween(Window.unboundedPreceding, -1))
    return (
        events.where("user_id is not null and ts is not null and event_type is not null")
        .withColumn("day", F.to_date("ts"))
        .repartition("user_id", "day")
        .distinct()
        .withColumns({"before": F.lag("event_type").over(day), "bought": bought})
    )


def moves(steps: DataFrame) -> DataFrame:
    """How often each state follows another: rows (state, next_state, moves).

    A null state is the start of a path, the purchase its good end and a null
    next state the end of a path without purchase. Moves within a day are
    counted apart from those between a user's days, for which one row a day is
    enough, so a user with very many events is spread over tasks.
    """
    days = steps.groupBy("user_id", "day").agg(
        F.min_by("event_type", F.struct(*ORDER)).alias("first"), F.max_by("event_type", F.struct(*ORDER)).alias("last")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumns({"before": F.lag("last").over(by_day), "is_last": F.lead("day").over(by_day).isNull()})
    found = [
        steps.where("before is not null").select(F.col("before").alias("state"), F.col("event_type").alias("next_state")),
        days.select(F.col("before").alias("state"), F.col("first").alias("next_state")),
        days.where(F.col("is_last") & (F.col("last") != PURCHASE)).select(F.col("last").alias("state"), F.lit(None).alias("next_state")),
    ]
    every = found[0].union(found[1]).union(found[2]).withColumn("state", F.nullif("state", F.lit(PURCHASE)))
    return every.groupBy("state", "next_state").agg(F.count(F.lit(1)).alias("moves"))


def paths_with(steps: DataFrame) -> DataFrame:
    """Number of paths that contain each kind of step: rows (event_type, paths)."""
    by_day = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        steps.groupBy("user_id", "day")
        .agg(F.count_if(F.col("event_type") == PURCHASE).alias("n"))
        .select("user_id", "day", F.coalesce(F.sum("n").over(by_day), F.lit(0)).alias("earlier"))
    )
    kinds = steps.where(F.col("event_type") != PURCHASE).select("user_id", "day", "bought", "event_type").distinct()
    path = kinds.join(earlier, ["user_id", "day"]).select("user_id", (F.col("earlier") + F.col("bought")).alias("path"), "event_type")
    return path.distinct().groupBy("event_type").agg(F.count(F.lit(1)).alias("paths"))


def removal_effects(counts: dict[tuple[str | None, str | None], int]) -> dict[str, float | None]:
    """Share of purchases lost if each kind of step ended every path it is on; None without purchases.

    With N[i, j] the expected visits to j from i, the chance of ever reaching j
    from the start is N[start, j] / N[j, j]; times the chance of a purchase from
    j it is the chance of the purchases that pass through j.
    """
    states = [None, *sorted({state for state, _ in counts} - {None})]
    place = {state: i for i, state in enumerate(states)}
    moved, bought = np.zeros((len(states), len(states))), np.zeros(len(states))
    leaving = np.zeros(len(states))
    for (state, following), count in counts.items():
        leaving[place[state]] += count
        if following == PURCHASE:
            bought[place[state]] += count
        elif following is not None:
            moved[place[state], place[following]] += count
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(states)) - moved / leaving[:, None])
    chance = visits @ (bought / leaving)
    through = visits[0] / np.diag(visits) * chance
    return {state: float(through[i] / chance[0]) if chance[0] else None for state, i in place.items() if state is not None}


def attribution(events: DataFrame) -> DataFrame:
    """Per kind of step except the purchase: paths with it, removal effect, and its share of all purchases.

    Events without user, time or kind are left out and exact repeats count
    once. Only counts by kind of step reach the driver, which solves the chain.
    """
    steps = daily_steps(events)
    value = F.coalesce(exact_sum(F.nanvl("value", F.lit(0.0))), F.lit(0.0))
    parts = [
        moves(steps).withColumn("part", F.lit("moves")),
        paths_with(steps).select(F.col("event_type").alias("state"), "paths", F.lit("paths").alias("part")),
        steps.where(F.col("event_type") == PURCHASE).agg(F.count(F.lit(1)).alias("n"), value.alias("value")).withColumn("part", F.lit("total")),
    ]
    found = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True).collect()
    counts = {(r.state, r.next_state): r.moves for r in found if r.part == "moves"}
    paths = {r.state: r.paths for r in found if r.part == "paths"}
    total = next(r for r in found if r.part == "total")
    effects = removal_effects(counts)
    summed = sum(effect or 0.0 for effect in effects.values())
    rows = []
    for kind, effect in effects.items():
        share = effect / summed if summed else None
        rows.append((kind, paths[kind], effect, share, *(None if share is None else share * x for x in (total.n, total.value))))
    return events.sparkSession.createDataFrame(rows, RESULT)


def run_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution(read_table(spark, root, "events"))
