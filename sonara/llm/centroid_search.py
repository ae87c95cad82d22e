"""K-means over integer vectors, with Orchard's search for the nearest centroid.

Every centroid has a list of the other centroids, nearest first.  A vector starts at some
centroid and walks along that centroid's list; as soon as it meets a closer centroid it goes
on with that one's list.  By the triangle inequality no centroid further from the current one
than twice the vector's distance can be closer, so the walk stops there.  Centroids at exactly
twice the distance are still looked at: they may tie, and then the smaller number wins.

Distances, sums and means are whole numbers, so results do not depend on how the rows are
split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch

#: Vectors that walk at the same time.
BLOCK = 4_096
#: Largest component after scaling; squared distances then fit into 64 bits.
LARGEST = 2 ** 27


class Centroids(NamedTuple):
    """Centroids, and for each one the numbers and squared distances of all, nearest first."""

    points: np.ndarray
    near: np.ndarray
    apart: np.ndarray


def neighbour_lists(points: np.ndarray) -> Centroids:
    """Sorted neighbour lists of the centroids; the centroid itself is left out."""
    apart = ((points[:, None] - points[None]) ** 2).sum(2)
    np.fill_diagonal(apart, -1)
    near = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return Centroids(points, near, np.take_along_axis(apart, near, 1))


def search(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the squared distance to it."""
    points, near, apart = centroids
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - points[0]) ** 2).sum(1)
    place = np.zeros(len(vectors), np.int64)
    visited = np.zeros((len(vectors), len(points)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while True:
        walking = walking[place[walking] < near.shape[1]]
        at, here = best[walking], place[walking]
        go_on = apart[at, here] <= 4 * distance[walking]
        walking, at, here = walking[go_on], at[go_on], here[go_on]
        if not len(walking):
            return best, distance
        place[walking] += 1
        other = near[at, here]
        new = ~visited[walking, other]
        rows, other, at = walking[new], other[new], at[new]
        visited[rows, other] = True
        found = ((vectors[rows] - points[other]) ** 2).sum(1)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (other < at))
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = other[closer], found[closer], 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, part["point"].flatten().to_numpy().reshape(len(part), -1)


def whole_numbers(embedding: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all ``dimensions`` are finite numbers."""
    numbers = embedding.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.forall(numbers, lambda x: F.abs(x * scale) < LARGEST)
    scaled = F.when(small, F.transform(numbers, lambda x: F.floor(x * scale))).otherwise(
        F.raise_error(F.lit(f"a component is too large: {scale} times it must stay below {LARGEST}")))
    return F.when((F.size(numbers) == dimensions) & finite, scaled)


def _moved(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; without vectors they stay."""
    count, dimensions = centroids.points.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, vectors in _blocks(batches):
            cluster, _ = search(vectors, centroids)
            np.add.at(total, cluster, vectors)
            members += np.bincount(cluster, minlength=count)
        for c in np.flatnonzero(members):  # one row per task and centroid
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array([c], pa.int32()), "members": pa.array([members[c]]), "total": pa.array([total[c]])})

    parts = points.select("point").mapInArrow(sums, "cluster int, members long, total array<long>")
    rows = parts.groupBy("cluster").agg(
        F.sum("members"), F.array(*(F.sum(F.col("total")[i]) for i in range(dimensions)))).collect()
    moved = centroids.points.copy()
    for cluster, members, total in rows:
        moved[cluster] = np.array(total) // members
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    dimensions: int = 64, scale: int = 256) -> DataFrame:
    """K-means clusters of ``vec_id, embedding``; other columns are ignored.

    Components count as ``floor(scale * x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``.  Each round assigns all vectors and moves each
    centroid to the mean of its vectors, rounded down; a last assignment follows.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per
    vector: its squared distance, the sums of distances in the cluster and overall, and the
    digest of the centroid's comma-separated components.  Vectors that are null, hold null or
    non-finite components or have another number of components are left out.  Repeated rows
    count as vectors of their own; with fewer than ``clusters`` vectors each one starts a
    centroid; an empty table gives an empty result.  Numbers too large for 64-bit distances
    are an error.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    points = scratch.keep(vectors.select("vec_id", whole_numbers(F.col("embedding"), dimensions, scale).alias("point"))
                          .where("point is not null"), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    start = np.array([row.point for row in first], np.int64).reshape(-1, dimensions)
    centroids = neighbour_lists(start)
    for _ in range(rounds if len(start) else 0):
        centroids = neighbour_lists(_moved(points, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers in _blocks(batches):
            cluster, distance = search(numbers, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = scratch.keep(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    digests = vectors.sparkSession.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, point)).encode()).hexdigest())
         for i, point in enumerate(centroids.points.tolist())], "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(assigned.agg(F.sum("distance").alias("inertia")))  # one row
    return assigned.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(  # a row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
