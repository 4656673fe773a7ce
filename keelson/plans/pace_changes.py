"""Laps at which a driver's pace changes for good within a stint."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keelson.plans.racing import DRIVER
from keelson.sources import read_table

STINT = [*DRIVER, "stint"]
RESULT = (
    "season bigint, round_number bigint, session string, driver string, stint bigint, run int, "
    "first_lap bigint, last_lap bigint, laps bigint, mean_lap_time_s double, change_s double"
)


def even_runs(times_us: list[int], penalty: float) -> list[int]:
    """Lengths of the runs into which lap times are split at least cost.

    A run costs the squared differences from its mean, in seconds, plus
    ``penalty``. Equal costs go to fewer runs, then to longer early ones; costs
    are exact fractions, so ties are real ties. The best split from every lap
    on is worked out from the last lap backwards.
    """
    each = Fraction(penalty) * 10**12
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(Fraction(0), 0, ())]
    for start in range(len(times_us) - 1, -1, -1):
        total = squares = 0
        options = []
        for laps, (time, (cost, runs, lengths)) in enumerate(zip(times_us[start:], reversed(best)), 1):
            total, squares = total + time, squares + time * time
            options.append((cost + each + Fraction(laps * squares - total * total, laps), runs + 1, (-laps, *lengths)))
        best.append(min(options))
    return [-length for length in best[-1][2]]


def pace_changes(laps: DataFrame, penalty: float = 2.0) -> DataFrame:
    """One row per run of even pace in each stint, with the change from the run before.

    Laps without a time are left out; a stint without timed laps gives no rows.
    A stint is a few dozen laps, which one task splits by itself.
    """

    def split(stint: pd.DataFrame) -> pd.DataFrame:
        stint = stint.sort_values(["lap_number", "lap_time_us"])
        rows, start, before = [], 0, None
        for number, length in enumerate(even_runs([int(t) for t in stint["lap_time_us"]], penalty), 1):
            run = stint.iloc[start : start + length]
            mean = int(run["lap_time_us"].sum()) / length / 1e6
            change = None if before is None else mean - before
            keys = [stint[c].iloc[0] for c in STINT]
            rows.append([*keys, number, run["lap_number"].min(), run["lap_number"].max(), length, mean, change])
            start, before = start + length, mean
        return pd.DataFrame(rows, columns=[column.split()[0] for column in RESULT.split(", ")])

    timed = laps.where("lap_time_us is not null").select(*STINT, "lap_number", "lap_time_us")
    return timed.groupBy(*STINT).applyInPandas(split, RESULT)


def run_pace_changes(spark: SparkSession, root: str) -> DataFrame:
    return pace_changes(read_table(spark, root, "race_laps"))
