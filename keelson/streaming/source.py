"""File-stream sources and the run loop shared by the streaming jobs.

A source folder (or a single Parquet file) is read as a stream of arriving
files with a declared schema. Progress lives in the checkpoint folder: after a
stop, the next run resumes with the files not yet committed, and a batch that
was cut off is replayed with the same epoch id, which the sinks use to
replace, not repeat, what that batch wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelson.sources.schemas import TABLES


def stream_path(path: str) -> str:
    """A path the file source accepts for a folder or a single file.

    The file source lists a folder; a single file is given as a one-file glob.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, f"{root.rstrip('/')}/{name}.parquet", TABLES[name], max_files)


def run_until_caught_up(
    stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
