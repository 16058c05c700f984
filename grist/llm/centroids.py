"""Group vectors around centroids, with integer distances from lookup tables.

Vectors are rounded to integers once. In every round each task tabulates the squared difference
of every dimension's occurring values to every centroid. The distances of a batch of vectors
are then rows of these tables, gathered and added up: no multiplication is left, and results are
exact, whatever the order of the rows. Tasks send on one sum per cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.session import materialize
from grist.sources.tables import read_table

LARGEST = 1 << 27  # squared distances of 64 dimensions still fit 64 bits
SLICE_ROWS = 1024
TABLE_ROWS = 1 << 17
DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 256, 40, 5


def integer_vectors(table: DataFrame, dimensions: int, scale: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns ``id`` and ``v``: floor(scale * x) of each component x, at most ``LARGEST`` from 0.
    Vectors of another length, null ones and those with null or non-finite components are left out."""

    def run(batches):
        for batch in batches:
            right = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False)
            ids, vectors = batch.column(0).filter(right), batch.column(1).filter(right)
            x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
            finite = np.isfinite(x).all(axis=1)
            values = np.clip(np.floor(x[finite] * scale), -LARGEST, LARGEST).astype(np.int32)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * dimensions
            yield pa.record_batch([ids.filter(pa.array(finite)), pa.ListArray.from_arrays(offsets, values.ravel())], ["id", "v"])

    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.mapInArrow(run, "id long, v array<int>")


class SquareTables:
    """Squared differences to all centroids, one table row per dimension and value."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.low, self.high = centroids.max(axis=0), centroids.min(axis=0)  # nothing tabulated yet
        self.first = self.table = None

    def _rows(self, dimension: np.ndarray, value: np.ndarray) -> np.ndarray:
        return (value[:, None] - self.centroids.T[dimension]) ** 2

    def _sum(self, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.zeros((len(at), len(self.centroids)), np.int64)
        for column in at.T:
            total += table[column]
        return total

    def distances(self, values: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every centroid."""
        low, high = values.min(axis=0), values.max(axis=0)
        if self.table is None or (low < self.low).any() or (high > self.high).any():
            low, high = np.minimum(low, self.low), np.maximum(high, self.high)
            width = high - low + 1
            if width.sum() > TABLE_ROWS:
                return self._scattered(values)
            self.low, self.high, self.first = low, high, np.cumsum(width) - width
            dimension = np.repeat(np.arange(len(width)), width)
            self.table = self._rows(dimension, np.arange(width.sum()) + (low - self.first)[dimension])
        return self._sum(self.table, values + (self.first - self.low))

    def _scattered(self, values: np.ndarray) -> np.ndarray:
        """The same where values lie far apart: tables of just those that these vectors have."""
        found = [np.unique(column, return_inverse=True) for column in values.T]
        sizes = np.array([len(value) for value, _ in found])
        table = self._rows(np.repeat(np.arange(len(sizes)), sizes), np.concatenate([value for value, _ in found]))
        return self._sum(table, np.stack([at for _, at in found], axis=1) + np.cumsum(sizes) - sizes)


def _nearest(batches, centroids: np.ndarray):
    """Ids, values, nearest centroids (the first of equally near ones) and squared distances."""
    tables = SquareTables(centroids)
    for batch in batches:
        ids = batch.column(0)
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1]).astype(np.int64)
        for at in range(0, len(values), SLICE_ROWS):
            part = values[at : at + SLICE_ROWS]
            distance = tables.distances(part)
            cluster = distance.argmin(axis=1)
            yield ids.slice(at, len(part)), part, cluster, distance[np.arange(len(part)), cluster]


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Nearest centroid of every vector: columns ``id``, ``cluster`` and ``distance`` (squared)."""

    def run(batches):
        for ids, _, cluster, distance in _nearest(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(run, "id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors; those without any stay."""
    k, dimensions = centroids.shape

    def run(batches):
        n, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, values, cluster, _ in _nearest(batches, centroids):
            order = np.argsort(cluster)
            used, first = np.unique(cluster[order], return_index=True)
            sums[used] += np.add.reduceat(values[order], first)
            n += np.bincount(cluster, minlength=k)
        offsets = np.arange(k + 1, dtype=np.int32) * dimensions
        found = pa.record_batch([pa.array(np.arange(k)), pa.array(n), pa.ListArray.from_arrays(offsets, sums.ravel())], ["cluster", "n", "sums"])
        yield found.filter(pa.array(n > 0))

    parts = vectors.mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(dimensions))).alias("sums"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row per cluster
        centroids[row.cluster] = [total // row.n for total in row.sums]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroids of all vectors (see :func:`assign`) after ``rounds`` rounds, stored, and
    the centroids.

    ``vectors`` comes from :func:`integer_vectors` and should be stored, as each round reads it.
    The first centroids are the vectors whose ids, with the seed, have the smallest SHA-256
    digests; of rows with the same id the smaller vectors come first. With fewer vectors than
    ``clusters`` each is a centroid, and without any the result is empty. Tables of 40
    centroids and 500 values take 10 MB in each task.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([row.v for row in first], np.int64)
    if not len(first):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return materialize(assign(vectors, centroids), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-dimensional embedding, of 40 after five rounds, with its squared
    distance, their sum by cluster and over all, and a digest of the cluster's centroid."""
    vectors = materialize(integer_vectors(read_table(spark, data_dir, "embeddings"), DIMENSIONS, SCALE), "vectors")
    found, centroids = cluster_vectors(vectors, CLUSTERS, ROUNDS)
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
