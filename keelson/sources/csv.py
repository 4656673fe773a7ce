"""Headed CSV folders that read back exactly what was written.

Spark's CSV writer trims leading and trailing white space and escapes quotes
with a backslash by default. Here quotes are doubled inside quoted fields, no
white space is trimmed, null is an empty field and the empty string is a
quoted empty field, so text such as titles ending in a no-break space, commas
and quotes survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The parser reports an unquoted empty field as the null marker; with a marker
# that never occurs in text, only unquoted empty fields become null and a
# quoted "" stays the empty string.
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV parts, replacing ``path``."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def read_headed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "UTF-8",
    null_tokens: dict[str, list[str]] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan headed CSV text files, such as exports of a spreadsheet.

    Quotes are doubled inside quoted fields. With ``schema`` the columns are
    read as declared; without it the types are inferred (one extra pass over
    the files, so declare a schema for large inputs). ``encoding`` reads, for
    example, Latin-1 files ('ISO-8859-1'). ``null_tokens`` maps a column to
    texts that mean missing there, such as 'NULL'; a token is applied only to
    the columns named, since the same text can be a value elsewhere. ``options``
    are further options of Spark's CSV reader.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", encoding)
        .options(**(options or {}))
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    for column, tokens in (null_tokens or {}).items():
        c = F.col(column)
        df = df.withColumn(column, F.when(c.isin(tokens), F.lit(None).cast(df.schema[column].dataType)).otherwise(c))
    return df
