"""Readers for the source tables.

Each table is one Parquet file (or folder of files) named ``<table>.parquet``
under a root folder. Reading with the declared schema keeps column pruning
and filter pushdown: later ``select``/``where`` calls reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into SQL NULL in every double or float column.

    Spark counts NaN as a value that sorts above every number and spoils
    means; the analyses treat it as missing.
    """
    exprs = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if f.dataType.typeName() in ("double", "float")
    }
    return df.withColumns(exprs) if exprs else df
