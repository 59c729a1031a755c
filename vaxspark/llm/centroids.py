"""Clustering around centroids by a tournament of bisectors.

Components become integers, floor(scale * x), so every distance, centroid and sum
is exact and the result doesn't depend on how the rows are spread.

Between two centroids a and b lies a bisecting plane: a vector x is nearer to b
exactly if 2 * x . (b - a) > b . b - a . a. Normals and thresholds of all pairs
are computed once a round. A vector then needs k - 1 such sign tests, in each of
which the centroid so far meets the next one; on the plane the smaller number
stays. Only the distance to the winner is computed.

Each round sums the vectors of every cluster inside the tasks and sends k sums of
each to Spark. Centroids start as the vectors with the smallest SHA-256 of
``seed:id``. A cluster without vectors keeps its centroid. With fewer than k
vectors, each is a centroid.

Vectors take no part if they are null, have another number of components than
``width``, hold null or non-finite components or one beyond 2**25 after scaling.
Rows that share an id are separate vectors; a row without id is clustered, but
starts no centroid unless too few others do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.top_products import scaled, usable
from vaxspark.llm.work import stored

ROWS = 4096


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        lengths = np.square(centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of every vector."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        return np.square(vectors - self.centroids[winner]).sum(axis=1)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _scale(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scaled(batch.column("vector"), scale)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))], ["id", "vector"])

    return run


def _sums(bisectors: Bisectors):
    """(cluster, dim, total) over a partition; dim -1 has the number of vectors."""
    k, width = bisectors.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                vectors = _vectors(batch.column("vector").slice(at, ROWS), width)
                winner = bisectors.nearest(vectors)
                totals[:, 0] += np.bincount(winner, minlength=k)
                # Exact in floating point, as both factors and sums are small.
                totals[:, 1:] += (np.eye(k)[winner].T @ vectors).astype(np.int64)
        cluster, dim = np.indices(totals.shape).reshape(2, -1)
        some = totals.ravel() != 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (cluster, dim - 1, totals.ravel())], ["cluster", "dim", "total"])

    return run


def _assigned(bisectors: Bisectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                vectors = _vectors(part.column("vector"), bisectors.centroids.shape[1])
                winner = bisectors.nearest(vectors)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(winner.astype(np.int32)), pa.array(bisectors.distances(vectors, winner))], ["id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (id, vector): one row for each that takes part, with
    id, cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (the distances' sums over its cluster and over all), and centroid, its
    components joined by commas."""
    spark = vectors.sparkSession
    vector = F.col("vector").cast("array<double>")
    rows = vectors.where(usable(vector, scale) & (F.size("vector") == width)).select(F.col("id").cast("long").alias("id"), vector.alias("vector"))
    whole = stored(rows.mapInArrow(_scale(scale), "id long, vector array<int>"), "scaled-vectors")

    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = whole.select(mark.alias("mark"), "vector").orderBy(F.asc_nulls_last("mark"), "vector").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid string")
    centroids = np.array([r["vector"] for r in starts], np.int64).reshape(len(starts), width)
    for _ in range(rounds):
        sums = whole.mapInArrow(_sums(Bisectors(centroids)), "cluster long, dim long, total long")
        # k * (width + 1) rows at most, each beyond 64 bits only in Python.
        totals = {(r["cluster"], r["dim"]): int(r["total"]) for r in sums.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        moved = [[totals.get((c, d), 0) // totals[c, -1] for d in range(width)] if (c, -1) in totals else centroids[c] for c in range(len(centroids))]
        centroids = np.array(moved, np.int64).reshape(centroids.shape)

    assigned = stored(whole.mapInArrow(_assigned(Bisectors(centroids)), "id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, total, sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c, total in inertia.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
