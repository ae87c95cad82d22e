import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sonara.operators import describe, hierarchy, kmeans, seeding


def _vec_df(spark, X, ids=None):
    ids = np.arange(len(X)) if ids is None else ids
    return spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in zip(ids, X)],
                                 "row_id long, features array<double>")


def _numpy_lloyd(X, C, updates, decimals=6):
    for _ in range(updates):
        d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
        lab = d2.argmin(1)
        for c in range(len(C)):
            if (lab == c).any():
                C[c] = np.round(X[lab == c].mean(0), decimals)
    d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
    return d2.argmin(1), C


def test_lloyd_matches_numpy_and_recovers_blobs(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    X = np.vstack([c + rng.normal(scale=0.5, size=(60, 2)) for c in centers])
    df = _vec_df(spark, X).repartition(5)
    fits = kmeans.seeded_fits(df, "row_id", "features", [(0, 3, 42)])
    start = fits[0].centroids.copy()
    kmeans.run_lloyd(df, fits, max_updates=5, decimals=6, stop_when_stable=False)
    labels = {r.row_id: r.cluster for r in kmeans.label_rows(df, fits, id_col="row_id").collect()}
    want, C = _numpy_lloyd(X, start.copy(), 5)
    assert np.allclose(fits[0].centroids, C)
    assert all(labels[i] == want[i] for i in range(len(X)))
    # Each planted blob ends up in one cluster.
    for b in range(3):
        assert len({labels[i] for i in range(60 * b, 60 * (b + 1))}) == 1


def test_restarts_pick_least_inertia(spark):
    rng = np.random.default_rng(5)
    X = np.vstack([c + rng.normal(scale=0.3, size=(40, 2)) for c in ([0, 0], [5, 5], [0, 5], [5, 0])])
    df = _vec_df(spark, X)
    labels, best, inertia = kmeans.kmeans(df, k=4, id_col="row_id", restarts=4, decimals=None)
    assert inertia[best.fit_id] == min(inertia.values())
    # Converged: every row is nearest its own cluster's mean.
    lab = {r.row_id: r.cluster for r in labels.collect()}
    L = np.array([lab[i] for i in range(len(X))])
    means = np.array([X[L == c].mean(0) for c in range(4)])
    d2 = ((X[:, None, :] - means[None]) ** 2).sum(2)
    assert np.all(d2[np.arange(len(X)), L] <= d2.min(1) + 1e-9)


def _greedy_ward(X):
    clusters = {i: (1, X[i].astype(float)) for i in range(len(X))}
    heights = []
    nxt = len(X)
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for a in keys:
            for b in keys:
                if a < b:
                    na, ca = clusters[a]
                    nb, cb = clusters[b]
                    h = np.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                    if best is None or h < best[0]:
                        best = (h, a, b)
        h, a, b = best
        na, ca = clusters.pop(a)
        nb, cb = clusters.pop(b)
        clusters[nxt] = (na + nb, (na * ca + nb * cb) / (na + nb))
        nxt += 1
        heights.append(h)
    return sorted(heights)


def test_ward_small_case(spark):
    leaves = spark.createDataFrame([(i, [x]) for i, x in enumerate([0.0, 1.0, 4.0, 6.0])],
                                   "leaf long, features array<double>")
    tree = hierarchy.ward(spark, leaves).orderBy("step").collect()
    assert [r.height for r in tree] == pytest.approx([1.0, 2.0, 6.363961], abs=1e-6)
    assert [(r.left_id, r.right_id, r.size) for r in tree] == [(0, 1, 2), (2, 3, 2), (4, 5, 4)]
    groups, height = hierarchy.cut(spark, spark.createDataFrame([tuple(r) for r in tree], hierarchy.MERGE_SCHEMA), 4, 2)
    assert height == pytest.approx(2.0)
    assert sorted((r.leaf, r.grp) for r in groups.collect()) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_ward_equals_greedy(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(60, 3))
    leaves = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "leaf long, features array<double>")
    tree = hierarchy.ward(spark, leaves, chunk_rows=16)
    rows = tree.orderBy("step").collect()
    assert [r.height for r in rows] == pytest.approx(_greedy_ward(X), rel=1e-9)
    assert rows[-1].size == 60 and all(r.left_id < r.right_id for r in rows)
    top = hierarchy.truncate(tree, 60, p=10).collect()
    assert len(top) == 9
    children = {c for r in top for c in (r.left_id, r.right_id)}
    formed = {60 + r.step for r in top}
    assert len(children - formed) == 10


NAMING = [(0, 0.40, 0.45, 0.30, 77.0, 0.05, 0.25, "Mid-Tempo Balanced", "Slow & Reflective"),
          (1, 0.70, 0.55, 0.45, 144.0, 0.07, 0.15, "Fast & Intense", "Energetic & Fast"),
          (2, 0.60, 0.60, 0.50, 100.0, 0.06, 0.10, "Groovy Mid-Tempo", "Upbeat & Positive"),
          (3, 0.65, 0.65, 0.48, 122.0, 0.11, 0.20, "Instrumental", "Groovy Mid-Tempo"),
          (4, 0.75, 0.50, 0.46, 174.0, 0.10, 0.12, "Vocal / Rap", "Fast & Intense")]


@pytest.mark.parametrize("rank_base,col", [(1, 7), (0, 8)])
def test_cluster_names(spark, rank_base, col):
    means = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], -8.0 + r[0]) for r in NAMING],
        "cluster int, energy double, danceability double, valence double, tempo double, "
        "speechiness double, instrumentalness double, loudness double")
    got = {r.cluster: r.cluster_name for r in describe.name_clusters(means, rank_base=rank_base).collect()}
    assert got == {r[0]: r[col] for r in NAMING}


def test_crosstab_shares(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (0, None), (1, "b")], "cluster int, genre string")
    out = {(r.cluster, r.genre): (r.tracks, r.share) for r in describe.crosstab(df).collect()}
    assert out[(0, "a")] == (2, pytest.approx(2 / 3)) and out[(0, None)][0] == 1 and out[(1, "b")] == (1, 1.0)
    assert df.where(F.col("genre").isNull()).count() == 1


def test_fit_stops_when_no_row_changes_its_cluster(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0.0, 0.0], [9.0, 1.0], [4.0, 8.0]])
    X = np.concatenate([c + rng.normal(size=(60, 2)) for c in centres])
    X = np.concatenate([X, X[:5], [[0.0, -0.0]]])  # repeated rows and a negative zero
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "row_id long, features array<double>")
    fits = kmeans.seeded_fits(df, "row_id", "features", [(0, 3, 42), (1, 2, 43)])
    kmeans.run_lloyd(df.repartition(5), fits, max_updates=100, decimals=2)
    inertia = kmeans.inertia_by_fit(df, fits, id_col="row_id")
    for fit in fits:
        assert fit.converged and fit.updates < 100
        d2 = ((X[:, None] - fit.centroids) ** 2).sum(2)
        label = d2.argmin(1)
        means = np.array([X[label == c].mean(0) for c in range(len(fit.centroids))])
        assert fit.centroids == pytest.approx(means, abs=0.00501)
        assert inertia[fit.fit_id] == pytest.approx(d2.min(1).sum())


def test_spread_seeds_equal_a_plain_loop(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(c, 0.1, (40, 2)) for c in ((0, 0), (9, 0), (0, 9))] + [np.zeros((2, 2))])
    want = []
    for restart in range(4):
        weight = np.ones(len(x))
        for position in range(3):
            u = [(int(hashlib.md5(f"42:{restart}:{position}:{i}".encode()).hexdigest()[:12], 16) + 0.5) / 2**48 for i in range(len(x))]
            seed = min((-np.log(u[i]) / weight[i], i) for i in range(len(x)) if weight[i] > 0)[1]
            apart = ((x - x[seed]) ** 2).sum(1)
            weight = np.minimum(weight, apart) if position else apart
            want.append((restart, position, seed, pytest.approx(weight.sum())))
    got = seeding.spread_seeds(_vec_df(spark, x).repartition(3), 3, 4)
    assert sorted(got, key=lambda r: r[:2]) == want
    equal = _vec_df(spark, np.ones((5, 2)))  # after the first seed no row has a weight
    assert [r[1] for r in seeding.spread_seeds(equal, 3, 2)] == [0, 0]
    assert seeding.spread_seeds(equal.limit(0), 3, 2) == []


def test_only_blocks_between_clusters_are_looked_into(monkeypatch):
    rng = np.random.default_rng(3)
    points = np.r_[rng.normal(0, 1, (20_000, 3)), rng.normal(6, 1, (20_000, 3))]
    centroids = np.array([[0.0, 0, 0], [6, 6, 6], [6, 6, 6], [50, 50, 50]])
    packed = [pa.array([part.tobytes()], pa.binary()) for part in kmeans._cut_blocks(points)]
    looked_at, nearest = [], kmeans._nearest
    monkeypatch.setattr(kmeans, "_nearest", lambda X, *rest: looked_at.append(len(X)) or nearest(X, *rest))
    for used, most in ((centroids[[0, 1, 3]], 4000), (centroids, 40_000)):
        del looked_at[:]
        batch = pa.RecordBatch.from_arrays(packed, ["points", "blocks"])
        (got,) = kmeans._partial_sums({7: used}, 3)(iter([batch]))
        assert sum(looked_at) <= most
        labels = kmeans.squared_distances(points, used).argmin(1)
        for row in got.to_pylist():
            own = points[labels == row["cluster"]]
            assert row["fit"] == 7 and row["cnt"] == len(own)
            assert row["mark"] == int(kmeans._row_marks(own).sum()) % kmeans.MARKS
            assert np.allclose([row[f"s{j}"] for j in range(3)], own.sum(0))
        assert sum(got["cnt"].to_pylist()) == len(points)


def test_seed_weights_are_distances_to_the_nearest_seed(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], "row_id long, features array<double>")
    seeds = [[], [np.array([0.0, 0.0])], [np.array([0.0, 0.0]), np.array([3.0, 3.0])]]
    got = seeding._with_weights(df, "row_id", "features", seeds).select("row_id", "weights").collect()
    assert {r.row_id: r.weights for r in got} == {1: [1.0, 0.0, 0.0], 2: [1.0, 25.0, 1.0]}


def test_fit_with_settled_rows_apart_equals_full_passes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    X = np.c_[rng.uniform(0, 100, 30_000), rng.normal(size=(30_000, 2))]
    X[:50] = X[50:100]
    df = _vec_df(spark, X).repartition(3).persist()
    looked_at, split = [], kmeans._split
    monkeypatch.setattr(kmeans, "_split", lambda fits, *rest: looked_at.append(set(fits)) or split(fits, *rest))

    def fit(first_split):
        monkeypatch.setattr(kmeans, "FIRST_SPLIT", first_split)
        return kmeans.run_lloyd(df, kmeans.seeded_fits(df, "row_id", "features", [(0, 4, 42), (1, 6, 43)]), max_updates=60)

    plain = fit(1000)
    assert not looked_at
    for one, other in zip(fit(2), plain):
        assert (one.updates, one.converged) == (other.updates, other.converged)
        assert one.centroids == pytest.approx(other.centroids, abs=2e-6)
    assert {0, 1} == set().union(*looked_at)


def test_few_rows_can_change_their_cluster():
    rng = np.random.default_rng(8)
    X, C = np.c_[rng.uniform(0, 100, 50_000), rng.normal(size=(50_000, 2))], np.array([[20.0, 0, 0], [50, 0, 0], [85, 0, 0]])
    batch = pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in kmeans._cut_blocks(X)], ["points", "blocks"])
    (apart,) = kmeans._split({4: C}, {4: 1.0}, 3)(iter([batch]))
    assert len(apart["rows"][0].as_py()) < 0.05 * X.nbytes
    moved = C + [[0.5, 0, 0], [-0.5, 0, 0], [0.4, 0, 0]]
    (got,), (want,) = (f({4: moved}, 3)(iter([b])) for f, b in ((kmeans._split_sums, apart), (kmeans._partial_sums, batch)))
    assert got.select(["fit", "cluster", "cnt", "mark"]).equals(want.select(["fit", "cluster", "cnt", "mark"]))
    assert np.allclose(got["s0"], want["s0"])


def test_nearest_centroid_gives_the_labels_of_the_fit(spark):
    rng = np.random.default_rng(4)
    df, C = _vec_df(spark, np.r_[rng.normal(size=(200, 2)), [[0.5, 0.0]]]), np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    got = df.select("row_id", kmeans.nearest_centroid([F.col("features")[i] for i in range(2)], C).alias("b")).select("row_id", "b.*")
    want = kmeans.label_rows(df, [kmeans.Fit(0, C)], id_col="row_id")
    assert {r.row_id: (r.cluster, r.d2) for r in got.collect()} == {r.row_id: (r.cluster, r.d2) for r in want.collect()}
