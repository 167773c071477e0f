"""Cluster vectors around centroids, with few distances computed per vector.

Every centroid keeps a list of the others, nearest first. A vector walks along the list
of the best centroid so far; as soon as a closer one is found, it goes on with that
one's list. By the triangle inequality no centroid further than twice the current
distance from the current one can be closer, so the walk ends there. The result is the
exact nearest centroid.

Vectors are whole numbers, so sums, means and distances are exact and do not depend on
how Spark spreads the rows. A task adds up its own vectors per cluster; only those sums
are shuffled, so a cluster that holds most vectors costs no more than others.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.llm.tables import read_embeddings
from brewscope.session import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Components up to this size keep squared distances within 64 bits.
MAX_COMPONENT = 1 << 26


def _squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


class Centroids:
    """Numbered points with their neighbour lists; memory grows with the square of their number."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.array([_squares(points - p) for p in points]).reshape(len(points), len(points))
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        if len(vectors) and np.abs(vectors).max() > MAX_COMPONENT:
            raise ValueError(f"vector components must lie within {MAX_COMPONENT}")
        best = np.zeros(len(vectors), dtype=np.int64)
        distance = _squares(vectors - self.points[0])
        visited = np.zeros((len(vectors), len(self.points)), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), dtype=np.int64)
        walking = np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < len(self.points)]
            # Twice the distance is four times its square.
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            met = self.neighbours[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = _squares(vectors[rows] - self.points[met])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows, met = rows[closer], met[closer]
            best[rows], distance[rows], place[rows] = met, found[closer], 0


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.int64) if len(column) else np.zeros((0, size), dtype=np.int64)


def _next_points(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    count, size = centroids.points.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for pdf in batches:
            x = _matrix(pdf["vector"], size)
            cluster, _ = centroids.nearest(x)
            np.add.at(sums, cluster, x)
            members += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(members)
        yield pd.DataFrame({"cluster": used, "members": members[used], "sums": list(sums[used])})

    totals = (
        vectors.select("vector")
        .mapInPandas(add_up, "cluster int, members long, sums array<long>")
        .groupBy("cluster")
        .agg(F.sum("members").alias("members"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums"))
        .collect()
    )
    points = centroids.points.copy()
    for row in totals:
        points[row["cluster"]] = [s // row["members"] for s in row["sums"]]
    return points


@dataclass(frozen=True)
class Clusters:
    """`vectors` (vec_id, cluster, distance) and the final centroids' points."""

    vectors: DataFrame
    points: np.ndarray


def cluster_vectors(vectors: DataFrame, start: Column, clusters: int, rounds: int) -> Clusters:
    """Cluster the rows of `vectors` (vec_id, vector array<long> of one length).

    The first centroids are the `clusters` vectors with the smallest value of `start`,
    nulls last and equal values by vector; fewer vectors give fewer clusters. Each of
    `rounds` rounds assigns all vectors and moves the centroids to their means, then
    all are assigned once more. Every row comes back, repeated ones too, with squared
    distances; vec_id may be null. No rows give no clusters.
    """
    first = vectors.select("vector").orderBy(start.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        nothing = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(nothing, np.zeros((0, 0), dtype=np.int64))
    centroids = Centroids(np.array([r["vector"] for r in first], dtype=np.int64))
    for _ in range(rounds):
        centroids = Centroids(_next_points(vectors, centroids))

    @F.pandas_udf("cluster int, distance long")
    def assign(column: pd.Series) -> pd.DataFrame:
        cluster, distance = centroids.nearest(_matrix(column, centroids.points.shape[1]))
        return pd.DataFrame({"cluster": cluster.astype(np.int32), "distance": distance})

    found = materialise(vectors.select("vec_id", assign("vector").alias("found")))
    return Clusters(found.select("vec_id", "found.cluster", "found.distance"), centroids.points)


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) with each component times `scale`, rounded down. Rows whose
    embedding is null, has another length or holds a null, NaN or infinity are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where((F.size("embedding") == size) & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every 64-component embedding in 40 clusters, with how tight the clusters are."""
    vectors = materialise(whole_vectors(read_embeddings(spark, folder), size=64, scale=256))
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(vectors, start, clusters=40, rounds=5)
    inertia = {r["cluster"]: r["inertia"] for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [
            (n, inertia.get(n, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, p)).encode()).hexdigest())
            for n, p in enumerate(found.points.tolist())
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.vectors.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
