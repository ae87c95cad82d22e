"""Cluster, scaling and result reports, recomputed with pandas and numpy from the tables they describe."""

import hashlib

import numpy as np
import pytest

from sonara.jobs import clusters, profile
from sonara.plans import music
from sonara.plans.catalog import Workspace, cluster_vectors


@pytest.fixture(scope="module")
def members(spark, sf_small):
    """Catalogue rows with their cluster and, as ``z_...``, their scaled features."""
    ws = Workspace(spark, sf_small)
    labels = clusters.kmeans_lloyd(spark, sf_small).toPandas()
    scaled = ws.scaled().toPandas()[["row_id", *music.DISTANCE]].rename(columns={c: f"z_{c}" for c in music.DISTANCE})
    return ws.clean().toPandas().merge(labels, on="row_id").merge(scaled, on="row_id")


def test_scaling_check(spark, sf_small):
    clean = Workspace(spark, sf_small).clean().toPandas()
    got = {r.feature: (r["mean"], r.stddev) for r in profile.scaling_check(spark, sf_small).collect()}
    assert set(got) == set(music.SCALED)
    for feature, found in got.items():
        x = clean[feature].dropna().astype(float)
        z = (x - x.mean()) / (x.std(ddof=0) or 1)
        assert found == pytest.approx((0, z.std()), abs=6e-5) and str(found[0]) == "0.0"


def test_cluster_sizes_and_summary(spark, sf_small, members):
    sizes = members.groupby("cluster").size().to_dict()
    assert {r.cluster: r.rows for r in clusters.cluster_sizes(spark, sf_small).collect()} == sizes
    names = {r.cluster: r.cluster_name for r in clusters.cluster_names(spark, sf_small).collect()}
    summary = {r.cluster: r[1:] for r in clusters.cluster_summary(spark, sf_small).collect()}
    assert summary == {c: (names[c], n, members[members.cluster == c].genre.mode().min()) for c, n in sizes.items()}


def test_cluster_profile_scaled(spark, sf_small, members):
    names = {r.cluster: r.cluster_name for r in clusters.cluster_names(spark, sf_small).collect()}
    means = members.groupby("cluster")[[f"z_{c}" for c in music.DISTANCE]].mean()
    rows = clusters.cluster_profile_scaled(spark, sf_small).collect()
    assert [r.cluster for r in rows] == list(means.index)
    for r in rows:
        assert r.label == f"{r.cluster}: {names[r.cluster]}"
        assert [r[c] for c in music.DISTANCE] == pytest.approx(means.loc[r.cluster].tolist(), abs=1e-9)


def test_chosen_k(spark):
    table = spark.createDataFrame([(2, 0, 9.0, 0.4), (3, 1, 7.0, 0.6), (4, 0, 5.0, 0.6), (5, 2, 4.0, 0.5), (6, 0, 3.0, None)],
                                  "k int, restart int, inertia double, silhouette double")
    assert [tuple(r) for r in clusters.choose_k(table).collect()] == [(3, 0.6, 5, 0.5)]
    assert [tuple(r) for r in clusters.choose_k(table, override=2).collect()] == [(3, 0.6, 2, 0.4)]


def plain_fit(ids, x, k, seed):
    """Lloyd's algorithm from hash-ordered seeds until no row moves: labels and inertia."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"{seed}:{ids[i]}".encode()).hexdigest(), ids[i]))
    centroids, labels = x[order[:k]].copy(), None
    for _ in range(301):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(2)
        if labels is not None and (apart.argmin(1) == labels).all():
            break
        labels = apart.argmin(1)
        for c in set(labels.tolist()):
            centroids[c] = x[labels == c].mean(0).round(6)
    return labels, apart.min(1).sum()
