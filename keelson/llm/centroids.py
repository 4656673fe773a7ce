"""Exact k-means over integer vectors, with most distances ruled out by a PCA projection.

Every vector is stored once with its leading principal coordinates and the norm
of what they leave out. The distance of two vectors is at least the distance of
their leading coordinates plus the squared difference of those norms, so a
centroid whose bound exceeds the best distance found cannot be the nearest. The
others are compared in whole numbers, which makes every result exact: the
rotation decides how much work is saved, never which cluster a vector gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import run_dir

DIMENSIONS = 64
SCALE = 1024
#: Principal coordinates kept for the bound.
LEADING = 16
#: Scaled components stay below this, so that a squared distance always fits 64 bits.
LARGEST = 2**27
#: Share of the squared norms by which stored 32-bit coordinates may be off, with room to spare.
SLACK = 1e-5


@dataclass(frozen=True)
class Rotation:
    """Centre and leading principal axes (one per row) of a set of vectors."""

    centre: np.ndarray
    axes: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of every vector and the norm of the rest."""
        moved = vectors - self.centre
        lead = moved @ self.axes.T
        rest = np.sqrt(np.maximum((moved**2).sum(1) - (lead**2).sum(1), 0))
        return lead, rest


def nearest(
    vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector (ties: the smaller number) and its squared distance."""
    own_lead, own_rest = rotation.project(centroids.astype(float))
    norms, own_norms = (lead**2).sum(1) + rest**2, (own_lead**2).sum(1) + own_rest**2
    bound = norms[:, None] + own_norms - 2 * (lead @ own_lead.T + np.outer(rest, own_rest))
    bound -= SLACK * (norms[:, None] + own_norms) + 1
    cluster = bound.argmin(1)
    best = ((vectors - centroids[cluster]) ** 2).sum(1)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= best) & (first != number))
        found = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = found[closer], number
    return cluster, best


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, the components of ``embedding`` times ``scale`` rounded down.

    Left out are rows without a vector, of another length, or with a component
    that is null, not a number, infinite or too large for exact distances
    (``LARGEST`` after scaling). Repeated rows stay repeated.
    """
    inside = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return vectors.where((F.size("embedding") == dimensions) & inside).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
    )


def _sums(rows: DataFrame, width: int) -> dict[int, list]:
    """Componentwise sums of the arrays ``part`` of every ``key``; few keys, summed by Spark."""
    totals = rows.groupBy("key").agg(F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("part"))
    return {row.key: row.part for row in totals.collect()}


def fit_rotation(whole: DataFrame, dimensions: int, leading: int) -> Rotation:
    """Principal axes of all vectors, from sums of components and of their products."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            vectors = _matrix(batch.column(0), dimensions, float)
            wide = np.hstack([vectors, np.ones((len(vectors), 1))])
            total += wide.T @ wide
        yield pa.RecordBatch.from_pydict({"key": np.arange(dimensions + 1, dtype="i4"), "part": list(total)})

    rows = whole.select("vector").mapInArrow(moments, "key int, part array<double>")
    found = _sums(rows, dimensions + 1)
    total = np.array([found[key] for key in range(dimensions + 1)])
    centre = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(centre, centre)
    return Rotation(centre, np.linalg.eigh(spread)[1][:, ::-1][:, :leading].T.copy())


def _projected(whole: DataFrame, rotation: Rotation) -> DataFrame:
    dimensions = len(rotation.centre)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.project(_matrix(batch.column(1), dimensions, float))
            coordinates = pa.array(list(np.column_stack([lead, rest]).astype("f4")), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, coordinates], ["vec_id", "vector", "coordinates"])

    return whole.mapInArrow(project, "vec_id bigint, vector array<int>, coordinates array<float>")


def _nearest_of(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, ...]:
    """Vectors of a stored batch, their clusters and squared distances."""
    vectors = _matrix(batch.column(1), centroids.shape[1], np.int64)
    coordinates = _matrix(batch.column(2), len(rotation.axes) + 1, float)
    return vectors, *nearest(vectors, coordinates[:, :-1], coordinates[:, -1], centroids, rotation)


def assign(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> DataFrame:
    """vec_id, cluster and squared distance of every stored vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _nearest_of(batch, centroids, rotation)
            columns = [batch.column(0), pa.array(cluster.astype("i4")), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def _moved(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            vectors, cluster, _ = _nearest_of(batch, centroids, rotation)
            for number in np.unique(cluster):
                rows = vectors[cluster == number]
                total[number] += [*rows.sum(0), len(rows)]
        yield pa.RecordBatch.from_pydict({"key": np.arange(count, dtype="i4"), "part": list(total)})

    moved = centroids.copy()
    for number, (*sums, size) in _sums(stored.mapInArrow(run, "key int, part array<bigint>"), width + 1).items():
        if size:
            moved[number] = [total // size for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    leading: int = LEADING,
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every usable vector, and the final centroids.

    See ``whole_vectors`` for the vectors left out. The first centroids are the
    vectors whose id has the smallest SHA-256 under ``seed``; with fewer
    vectors than ``clusters`` there are fewer centroids, and none give an empty
    result. Other columns are ignored. Only sums of a cluster ever leave the
    tasks; the vectors are stored in the shared folder, so a lost executor
    repeats part of one round.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), np.zeros((0, dimensions), np.int64)
    centroids = np.array([row.vector for row in first], np.int64)
    rotation = fit_rotation(whole, dimensions, min(leading, dimensions))
    folder = run_dir(spark, "centroids")
    _projected(whole, rotation).write.parquet(folder)
    stored = spark.read.parquet(folder)
    for _ in range(rounds):
        moved = _moved(stored, centroids, rotation)
        if (moved == centroids).all():
            break
        centroids = moved
    return assign(stored, centroids, rotation), centroids


def cluster_report(vectors: DataFrame, **settings: int) -> DataFrame:
    """Cluster of every vector with the summed distances of its cluster and of all, and its centroid's digest.

    Settings and odd rows are those of ``cluster_vectors``.
    """
    assigned, centroids = cluster_vectors(vectors, **settings)
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [
        (number, sums.get(number, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    facts = F.broadcast(vectors.sparkSession.createDataFrame(rows, columns))
    return assigned.join(facts, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the vectors of the embeddings table under ``root``."""
    return cluster_report(spark.read.parquet(f"{root}/embeddings.parquet"))
