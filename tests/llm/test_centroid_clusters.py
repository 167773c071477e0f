"""Clusters against a plain version that computes every distance."""

import hashlib
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from brewscope.llm import centroid_clusters


def _plain(vectors, start, clusters, rounds):
    """{row: (cluster, distance)} and the centroids."""
    points = [v for _, v in sorted(zip(start, vectors))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, p)), n) for n, p in enumerate(points))
    for _ in range(rounds):
        held = {}
        for v in vectors:
            held.setdefault(near(v)[1], []).append(v)
        points = [[sum(c) // len(held[n]) for c in zip(*held[n])] if n in held else p for n, p in enumerate(points)]
    return [near(v)[::-1] for v in vectors], points


def test_walk_finds_the_nearest_centroid():
    rng = np.random.default_rng(5)
    points = rng.integers(-9, 9, (30, 3))
    points[7] = points[3]
    vectors = np.concatenate([rng.integers(-12, 12, (2000, 3)), points])
    number, distance = centroid_clusters.Centroids(points).nearest(vectors)
    every = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all()
    assert (distance == every.min(axis=1)).all()


def test_clusters_match_plain_version(spark):
    rng = random.Random(2)
    vectors = [[rng.randint(-20, 20) for _ in range(4)] for _ in range(300)] + [[1, 2, 3, 4]] * 40
    rows = [(None if i == 9 else 2**60 + i, v, i * 31 % 997, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, start int, cluster string")
    found = centroid_clusters.cluster_vectors(df, F.col("start"), clusters=8, rounds=3)
    expected, points = _plain(vectors, [r[2] for r in rows], 8, 3)
    assert found.points.tolist() == points
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found.vectors.collect()), key=key) == sorted(
        ((r[0], *e) for r, e in zip(rows, expected)), key=key
    )


def test_only_full_finite_vectors_are_kept(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0]), (3, None), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [None, 1.0]), (7, [])]
    kept = centroid_clusters.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2, 256)
    assert [tuple(r) for r in kept.collect()] == [(1, [128, -1])]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert centroid_clusters.cluster_vectors(empty, F.col("vec_id"), 4, 2).vectors.count() == 0


def test_stored_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = centroid_clusters.embedding_clusters(spark, folder).collect()
    held = [
        (r.vec_id, [math.floor(256 * x) for x in r.embedding])
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    start = [hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in held]
    expected, points = _plain([v for _, v in held], start, 40, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == {i: e for (i, _), e in zip(held, expected)}
    assert {r.inertia for r in got} == {sum(d for _, d in expected)}
    sha = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    assert all(r.centroid_sha256 == sha[r.cluster] for r in got)
    assert all(r.cluster_inertia == sum(d for c, d in expected if c == r.cluster) for r in got)
