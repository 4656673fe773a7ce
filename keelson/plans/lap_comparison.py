"""Where on the track a driver's fastest lap loses time to the session's best lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.timeseries import deal, interval_join
from keelson.plans.racing import DRIVER, LAP, SESSION, driver_fastest_laps
from keelson.sources import read_table

BOUNDS = ["lap_time_us", "lap_start_time_us", "time_us"]


def travelled(fast: DataFrame, car: DataFrame) -> DataFrame:
    """Stretches of constant speed of each lap, with the distance driven before and after each.

    A sample's speed holds until the next sample, the first one's also before
    it. Exact repeats count once, other samples of the same moment by their mean.
    """
    inside = interval_join(car, fast, DRIVER, "session_time_us", "lap_start_time_us", "time_us", distinct=True)
    # A sample lies in one fastest lap at most, so there are no more of these than of all samples.
    moments = deal(inside, LAP, part_of=car).groupBy(*LAP, *BOUNDS, "session_time_us").agg(F.avg("speed").alias("speed"))
    lap = Window.partitionBy(*LAP).orderBy("session_time_us")
    start = F.when(F.row_number().over(lap) == 1, F.col("lap_start_time_us")).otherwise(F.col("session_time_us"))
    later = F.lead("session_time_us").over(lap)
    legs = {"start": start, "end": F.coalesce(later, F.col("time_us")), "is_last": later.isNull()}
    driven = moments.withColumns(legs).withColumn(
        "after", F.sum(F.col("speed") * (F.col("end") - F.col("start"))).over(lap)
    )
    whole = Window.partitionBy(*LAP)
    return driven.withColumns({"before": F.lag("after", 1, 0.0).over(lap), "distance": F.max("after").over(whole)})


def stretch_times(fast: DataFrame, car: DataFrame, stretches: int) -> DataFrame:
    """Per lap and stretch of equal distance, the seconds from the lap's start to its end and those spent in it.

    Time at a standstill where two stretches meet belongs to the first. Laps
    without any distance are left out.
    """
    driven = travelled(fast, car).where("distance > 0").withColumn("part", F.col("distance") / stretches)
    near = F.sequence(
        F.greatest(F.floor(F.col("before") / F.col("part")), F.lit(1)),
        F.least(F.ceil(F.col("after") / F.col("part")), F.lit(stretches - 1)),
    )
    ends = F.when(F.col("is_last"), F.array(F.lit(stretches).cast("bigint"))).otherwise(F.array())
    target = F.col("distance") * F.col("stretch")
    here = (F.col("before") * stretches <= target) & (target < F.col("after") * stretches)
    inner = F.col("stretch") < stretches
    at = F.col("start") + (target / stretches - F.col("before")) / F.nullif("speed", F.lit(0.0))
    elapsed = (F.when(inner, at).otherwise(F.col("time_us")) - F.col("lap_start_time_us")) / 1e6
    lap = Window.partitionBy(*LAP).orderBy("stretch")
    return (
        driven.withColumn("stretch", F.explode(F.concat(F.filter(near, lambda k: k.between(1, stretches - 1)), ends)))
        .where(~inner | here)
        .select(*LAP, "lap_time_us", F.col("stretch").cast("int").alias("stretch"), elapsed.alias("elapsed"))
        .withColumn("time_s", F.col("elapsed") - F.lag("elapsed", 1, 0.0).over(lap))
    )


def lap_comparison(laps: DataFrame, car: DataFrame, stretches: int = 20) -> DataFrame:
    """Each driver's fastest lap against the session's best, stretch by stretch of equal distance."""
    times = stretch_times(driver_fastest_laps(laps), car, stretches)
    session = Window.partitionBy(*SESSION)
    best = F.min(F.struct("lap_time_us", "driver")).over(session)["driver"]
    stretch = Window.partitionBy(*SESSION, "stretch")
    of_best = lambda c: F.max(F.when(F.col("driver") == F.col("benchmark_driver"), F.col(c))).over(stretch)
    return times.withColumn("benchmark_driver", best).select(
        *LAP, "stretch", "benchmark_driver", "time_s",
        (F.col("time_s") - of_best("time_s")).alias("time_lost_s"),
        (F.col("elapsed") - of_best("elapsed")).alias("total_lost_s"),
    )


def run_lap_comparison(spark: SparkSession, root: str) -> DataFrame:
    return lap_comparison(read_table(spark, root, "race_laps"), read_table(spark, root, "car_samples"))
