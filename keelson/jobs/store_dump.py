"""Store load job for order lines that come as a headed CSV dump in ISO-8859-1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.jobs.common import write_table
from keelson.sources.csv import read_headed_csv
from keelson.sources.schemas import STORE_ORDERS


def load_dump(spark: SparkSession, dump: str, out: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Write the dump under ``dump`` as a table at ``out``, replacing it, and return the table.

    Columns have their declared types, so postal codes keep leading zeros and
    dates stay text. An empty field is null. A line that does not fit the types,
    or a header that does not name the columns, fails the load. Where lines end
    in CR LF, a line break inside a field is read as a plain LF.
    """
    strict = {"mode": "FAILFAST", "enforceSchema": "false", "nullValue": "", "emptyValue": ""}
    write_table(read_headed_csv(spark, dump, STORE_ORDERS, encoding, options=strict), out)
    return spark.read.schema(STORE_ORDERS).parquet(out)
