"""Shared steps of the batch load jobs.

A load job tags every input row with the first validation rule it breaks
(``reason``, null when valid), writes the failing rows with their reason to a
quarantine table and the rest, transformed, to the output table. Both writes
replace earlier output, so a rerun over the same input gives the same tables.
Counts are read back from the written Parquet footers, so reporting does not
rescan the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class LoadReport:
    read: int
    quarantined: int
    written: int
    output: str
    quarantine: str
    schema: StructType


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """Text of the first rule whose condition holds; null when none does."""
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False
) -> None:
    """Write Parquet, replacing ``path`` (or only the partitions present when ``dynamic``)."""
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def count_rows(spark: SparkSession, path: str, schema: StructType | None = None) -> int:
    """Rows of a table; give ``schema`` if it may hold no file, as after a partitioned write of no rows."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path).count()


def read_output(spark: SparkSession, report: LoadReport) -> DataFrame:
    """The written table with the columns and types it was written with, also if it has no rows."""
    return spark.read.schema(report.schema).parquet(report.output).select(report.schema.names)


def quarantine(tagged: DataFrame, path: str, reason_col: str = "reason") -> None:
    """Write rows with a non-null reason, with their reason, replacing ``path``."""
    write_table(tagged.where(F.col(reason_col).isNotNull()), path)
