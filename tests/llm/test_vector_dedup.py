"""Links found against a comparison of all pairs."""

import numpy as np
import pytest

from sonara.llm import vector_dedup


def made_up_vectors(n=4000, groups=150, dimensions=48):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(groups, dimensions))
    noise = rng.choice([0.0, 0.12, 0.2], size=(n, 1)) * rng.normal(size=(n, dimensions))
    near = centres[np.minimum(rng.integers(0, groups * 2, n), groups - 1)] + noise  # the last group is large
    return np.where(rng.random((n, 1)) < 0.3, near, rng.normal(size=(n, dimensions))).astype(np.float32)


@pytest.mark.parametrize("task, leaf", [(8000, 1000), (300, 60)])
def test_recall_and_exactness(spark, monkeypatch, task, leaf):
    monkeypatch.setattr(vector_dedup, "TASK", task)
    monkeypatch.setattr(vector_dedup, "LEAF", leaf)
    vectors = made_up_vectors()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<float>, id int")
    rows = {r.vec_id: r for r in vector_dedup.link_vectors(df.repartition(4)).collect()}
    found = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(1)).all()
    assert found.sum() >= 0.97 * linked.sum() > 0
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in rows.values())
    assert all(rows[r.component_id].component_id == r.component_id for r in rows.values())


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0], [1.0, 2.0], [2.0, 4.0],
               [1.0, 2.0, 0.0], [-1.0, -2.0], [1e30, 2e30], [2.0, -1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r[0]: (r[1], r[2]) for r in vector_dedup.link_vectors(df).collect()}
    assert got == {i: (3, 6) if i in (6, 7, 8, 11) else (0, i) for i in range(len(vectors))}
    assert vector_dedup.link_vectors(df.limit(0)).collect() == []


def test_large_dense_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TASK", 200)
    monkeypatch.setattr(vector_dedup, "LEAF", 200)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    vectors[:1500] = vectors[0] + 0.05 * rng.normal(size=(1500, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r[0]: tuple(r)[1:] for r in vector_dedup.link_vectors(df).collect()}
    assert got == {i: (1499, 0, i == 0) if i < 1500 else (0, i, True) for i in range(3000)}
    classes = df.selectExpr("vec_id as id", "1L as copies", "embedding")
    assert vector_dedup._links(classes, 0.95).count() < 1500 * 1499 / 4
