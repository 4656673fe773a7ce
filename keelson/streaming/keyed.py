"""A keyed table that streaming jobs upsert into, batch by batch.

Each micro-batch writes its change set to ``<path>/changes/epoch=<id>``,
replacing that folder if the batch is replayed after a failure, so a restart
never writes a batch twice. Readers keep, per key, the row that wins under the
table's order (for example the greatest ingestion time), taking the latest
epoch on ties. Because the winner is chosen by a total order and not by
arrival, the table equals the keep-newest rule over the whole input, whatever
the batch sizes, arrival order or number of restarts.

``compact`` folds the change sets up to an epoch into a snapshot, so reads touch
one snapshot plus the changes after it. Snapshots take turns in two folders, so
the newest one stays readable while the next is written and storage holds two at
most. A marker row per snapshot, written after it, names its epoch and folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from keelson.operators.dedupe import keep_first

MARKER = StructType([StructField("folder", IntegerType())])


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], order: Sequence[Column], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema

    # -- writing ---------------------------------------------------------

    def append(self, changes: DataFrame, epoch: int) -> None:
        """Write one batch's rows; replaying the same epoch replaces them.

        For a table without an order, ``changes`` must hold each key once.
        """
        rows = changes.select(*self.schema.fieldNames())
        winners = keep_first(rows, self.keys, self.order) if self.order else rows
        winners.write.mode("overwrite").parquet(f"{self.path}/changes/epoch={epoch}")

    def maybe_compact(self, spark: SparkSession, epoch: int, every: int) -> None:
        """Compact after every ``every``-th epoch, so reads see at most ``every`` change sets."""
        if every > 0 and epoch > 0 and epoch % every == 0:
            self.compact(spark, epoch)

    def compact(self, spark: SparkSession, epoch: int) -> None:
        """Write the table as of ``epoch`` as a new base snapshot."""
        before = self._snapshot(spark, epoch - 1)
        folder = 1 - before.folder if before else 0
        current = self.read(spark, up_to=epoch, base_below=epoch)
        current.write.mode("overwrite").parquet(f"{self.path}/base/{folder}")
        marker = spark.range(1).select(F.lit(folder).alias("folder"))
        marker.write.mode("overwrite").parquet(f"{self.path}/markers/epoch={epoch}")

    def _snapshot(self, spark: SparkSession, up_to: int | None) -> Row | None:
        """Epoch and folder of the newest snapshot, from the markers alone."""
        markers = _read_partitioned(spark, f"{self.path}/markers", MARKER, "epoch")
        if markers is None:
            return None
        if up_to is not None:
            markers = markers.where(F.col("epoch") <= up_to)
        return markers.orderBy(F.col("epoch").desc()).first()

    def next_epoch(self, spark: SparkSession) -> int:
        """The number after every change set and snapshot written so far; 0 for a new table."""
        stored = [(f"{self.path}/changes", self.schema), (f"{self.path}/markers", MARKER)]
        found = [_read_partitioned(spark, path, schema, "epoch") for path, schema in stored]
        last = [df.agg(F.max("epoch")).first()[0] for df in found if df is not None]
        return max((n for n in last if n is not None), default=-1) + 1

    # -- reading ---------------------------------------------------------

    def read(
        self, spark: SparkSession, up_to: int | None = None, base_below: int | None = None
    ) -> DataFrame:
        """The table: per key the winning row over base snapshot and later changes.

        ``up_to`` ignores change sets after that epoch; ``base_below`` ignores
        snapshots at or after it (a snapshot being rewritten).
        """
        rows = self._versions(spark, up_to, base_below)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        # Each snapshot or change set is a folder that holds a key once, so rows of a single one need no comparing.
        if len({posixpath.dirname(file) for file in rows.inputFiles()}) < 2:
            return rows.select(*self.schema.fieldNames())
        return self._winners(rows)

    def read_keys(self, spark: SparkSession, keys: DataFrame, up_to: int | None = None) -> DataFrame:
        """The winning rows of the keys in ``keys`` only.

        The keys are applied to the stored versions before winners are picked;
        Spark does not move a semi-join below the keep-newest window, so
        filtering ``read()`` would resolve every key of the table first.
        """
        rows = self._versions(spark, up_to, None)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return self._winners(rows.join(keys.select(*self.keys).distinct(), self.keys, "left_semi"))

    def read_matching(
        self, spark: SparkSession, keep: Callable[[DataFrame], DataFrame], up_to: int | None = None
    ) -> DataFrame:
        """The winning rows that ``keep`` retains, without resolving every key.

        ``keep`` filters rows on non-key columns (such as a semi-join on the
        hours a batch touched). A winner that ``keep`` retains is one of its
        key's versions, so only keys with some retained version are resolved:
        a narrow scan finds them, and the keep-newest shuffle sees those keys'
        versions alone instead of the whole table.
        """
        rows = self._versions(spark, up_to, None)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        candidates = keep(rows).select(*self.keys).distinct()
        return keep(self._winners(rows.join(candidates, self.keys, "left_semi")))

    def _winners(self, rows: DataFrame) -> DataFrame:
        winners = keep_first(rows, self.keys, [*self.order, F.col("epoch").desc()])
        return winners.select(*self.schema.fieldNames())

    def _versions(
        self, spark: SparkSession, up_to: int | None, base_below: int | None
    ) -> DataFrame | None:
        """All stored versions (with their ``epoch``) the table is made of, or None."""
        changes = _read_partitioned(spark, f"{self.path}/changes", self.schema, "epoch")
        limits = [n for n in (up_to, None if base_below is None else base_below - 1) if n is not None]
        snapshot = self._snapshot(spark, min(limits, default=None))
        parts = []
        if snapshot:
            base = spark.read.schema(self.schema).parquet(f"{self.path}/base/{snapshot.folder}")
            parts.append(base.withColumn("epoch", F.lit(snapshot.epoch)))
        if changes is not None:
            if snapshot:
                changes = changes.where(F.col("epoch") > snapshot.epoch)
            if up_to is not None:
                changes = changes.where(F.col("epoch") <= up_to)
            parts.append(changes)
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows


def _read_partitioned(spark: SparkSession, path: str, schema: StructType, col: str) -> DataFrame | None:
    """Read a folder of ``<col>=<n>`` sub-folders, or None when nothing is written yet."""
    try:
        full = StructType([*schema.fields, StructField(col, LongType())])
        return spark.read.schema(full).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
