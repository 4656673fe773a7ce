"""Film load job: profile the raw catalogue, build the final stage and write it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keelson.jobs.common import count_rows, write_table
from keelson.operators.profiling import column_profile
from keelson.plans.movies import clean, final, priced, read_films
from keelson.session import run_dir


@dataclass(frozen=True)
class CatalogueReport:
    raw_rows: int
    kept_rows: int
    percent_kept: float | None
    output: str
    profile: str


def load(spark: SparkSession, root: str, out: str) -> CatalogueReport:
    raw = read_films(spark, root)
    table, profile = f"{out}/final", f"{out}/profile"
    write_table(column_profile(raw), profile)
    write_table(final(priced(clean(raw))), table)
    raw_rows = spark.read.parquet(profile).select("rows").first()["rows"]
    kept = count_rows(spark, table)
    pct = kept / raw_rows * 100 if raw_rows else None
    return CatalogueReport(raw_rows, kept, pct, table, profile)


def run_load_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = load(spark, root, out or run_dir(spark, "movies_load_catalogue"))
    return spark.read.parquet(report.output)
