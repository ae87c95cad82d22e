import hashlib

import numpy as np

from sonara.llm.centroid_search import cluster_vectors, neighbour_lists, search, vector_clusters


def plain_kmeans(rows, clusters, rounds, dimensions, scale=256):
    """Brute force over (vec_id, embedding) rows, with Python's whole numbers."""
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    return sorted((i, k, d, sum(e for _, j, e in found if j == k), total,
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found)


def test_search_equals_brute_force_with_ties():
    rng = np.random.default_rng(5)
    for spread in (2, 40):  # few values give many equal distances
        points = rng.integers(-spread, spread, (12, 3))
        points[7] = points[2]
        vectors = rng.integers(-spread, spread, (800, 3))
        best, distance = search(vectors, neighbour_lists(points))
        apart = ((vectors[:, None] - points[None]) ** 2).sum(2)
        assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert search(vectors, neighbour_lists(points[:1]))[0].max() == 0


def test_odd_rows_and_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(300)]
    rows += [(5, rows[5][1]), (5, [0.0] * 4), (900, None), (901, []), (902, [1.0, None, 0.0, 0.0]),
             (903, [float("nan"), 0.0, 0.0, 0.0]), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for clusters in (1, 7):
        found = cluster_vectors(table, clusters=clusters, dimensions=4)
        assert sorted(map(tuple, found.collect())) == plain_kmeans(rows, clusters, 5, 4)
    few = table.where("vec_id < 3")
    assert sorted(map(tuple, cluster_vectors(few, dimensions=4).collect())) == plain_kmeans(rows[:3], 40, 5, 4)
    assert cluster_vectors(table.where("vec_id < 0"), dimensions=4).count() == 0


def test_given_table(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = sorted(map(tuple, vector_clusters(spark, sf_small).collect()))
    assert found == plain_kmeans([tuple(r) for r in rows], 40, 5, 64)
