import numpy as np
import pytest
from pyspark.sql import functions as F

from sonara.operators.neighbors import clean_hits, knn_join, nearest
from sonara.plans import similarity


def _brute(X, ids, q, k, exclude=None):
    d = np.sqrt(((X - q) ** 2).sum(1))
    if exclude is not None:
        d = np.where(ids == exclude, np.inf, d)
    order = np.lexsort((ids, d))
    order = [i for i in order if np.isfinite(d[i])][:k]
    return [int(ids[i]) for i in order], [float(d[i]) for i in order]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 1500
    X = rng.normal(size=(n, 5))
    X[:, 0] = rng.normal(120, 30, size=n)
    X[: n // 3, 0] = 0.0          # a third of the rows share one value on the widest axis
    X[100:110] = X[50]            # exact duplicates: ties broken by id
    ids = np.arange(n, dtype=np.int64) * 7 + 3
    df = spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in zip(ids, X)],
                               "row_id long, features array<double>")
    return df, X, ids


def test_knn_join_equals_brute_force(spark, skewed):
    df, X, ids = skewed
    got = knn_join(df, df, 12, block_rows=200, query_rows=150).toPandas()
    for pos in list(range(0, len(ids), 37)) + [50, 100, 105]:
        qid = ids[pos]
        h = got[got.qid == qid].sort_values("rank")
        want_ids, want_d = _brute(X, ids, X[pos], 12)
        assert list(h.cid) == want_ids
        assert list(h.distance) == pytest.approx(want_d, rel=1e-12, abs=1e-12)
        assert list(h["rank"]) == list(range(1, 13))


def test_knn_join_exclude_self_and_per_query_k(spark, skewed):
    df, X, ids = skewed
    q = df.limit(40).withColumn("k", (F.col("row_id") % 5 + 1).cast("int"))
    got = knn_join(q, df, 5, k_col="k", exclude_self=True, block_rows=300).toPandas()
    for r in q.collect():
        pos = int(np.where(ids == r.row_id)[0][0])
        want, _ = _brute(X, ids, X[pos], r.k, exclude=r.row_id)
        assert list(got[got.qid == r.row_id].sort_values("rank").cid) == want


def test_nearest_single_query(spark, skewed):
    df, X, ids = skewed
    got = nearest(df, X[10].tolist(), 7).collect()
    want, _ = _brute(X, ids, X[10], 7)
    assert [r.row_id for r in got] == want and [r["rank"] for r in got] == list(range(1, 8))


def test_clean_hits_drops_query_track_and_duplicates(spark):
    meta = spark.createDataFrame(
        [(1, "A", "x", "p"), (2, "A", "x2", "p"), (3, "B", "y", "q"), (4, "C", "y", "q"),
         (5, "D", None, None), (6, "E", None, None), (7, "F", "z", "r")],
        "row_id long, track_id string, track_name string, artist string")
    hits = spark.createDataFrame([(1, 1, 0.0), (1, 2, 0.1), (1, 3, 0.2), (1, 4, 0.3), (1, 5, 0.4),
                                  (1, 6, 0.5), (1, 7, 0.6)], "qid long, row_id long, distance double")
    out = clean_hits(hits, meta, n=10).orderBy("rank").collect()
    assert [(r["rank"], r.row_id) for r in out] == [(1, 3), (2, 5), (3, 7)]
    out = clean_hits(hits, meta, n=2).collect()
    assert sorted(r.row_id for r in out) == [3, 5]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(0, "Red Widget Blues"), (1, None), (2, "red widget"), (3, "RED WIDGET"),
                                  (4, "a.b (live)")], "row_id long, track_name string")


def test_resolve_one_matches_batch(spark, titles):
    assert similarity.resolve_one(titles, "Red widget") == (2, "exact", 2)
    assert similarity.resolve_one(titles, "widget") == (0, "substring", 3)
    with pytest.raises(similarity.TitleNotFound):
        similarity.resolve_one(titles, "zzz")


def test_copies_of_queries_are_not_kept(spark, skewed, monkeypatch):
    df = skewed[0] if isinstance(skewed, tuple) else skewed
    kept, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *level: kept.append(set(self.columns)) or persist(self, *level))
    knn_join(df, df, 3, block_rows=200)
    assert kept and not [columns for columns in kept if {"leaf", "qv"} <= columns]


def test_queries_travel_once_to_a_region_of_many_leaves(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(3000, 3)), 2)
    x[:400] = x[0]  # more equal rows than a region holds
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "row_id long, features array<double>")
    sent, routed = [], type(df).mapInArrow

    def watch(self, run, schema):
        out = routed(self, run, schema)
        if "qv" in str(schema):
            sent.append(out)
        return out

    monkeypatch.setattr(type(df), "mapInArrow", watch)
    got = knn_join(df, df, 9, block_rows=4).toPandas().sort_values(["qid", "rank"])
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    assert len(got) == 3000 * 9
    for qid, hits in got.groupby("qid"):
        assert list(hits.cid) == list(np.lexsort((np.arange(3000), distance[qid]))[:9])
    # A query enters more than ten leaves of four rows, but few regions.
    assert sent[-1].count() < 4 * 3000


def test_keys_are_only_compared_where_they_repeat(spark):
    meta = spark.createDataFrame([(1, "A", "x", "p"), (2, "B", "x", "q"), (3, "C", None, "p"), (4, None, "x", None)],
                                 "row_id long, track_id string, track_name string, artist string")
    hits = spark.createDataFrame([(1, 1, 0.0), (1, 4, 0.2), (1, 2, 0.1), (1, 3, 0.1)], "qid long, row_id long, distance double")
    out = clean_hits(hits, meta, n=2)
    assert "track_name" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["rank"], r.row_id) for r in out.orderBy("rank").collect()] == [(1, 2), (2, 3)]


def test_each_copy_of_a_query_gets_its_answer(spark, skewed):
    df, X, ids = skewed
    one = df.where(F.col("row_id") == int(ids[10]))
    got = sorted((r["rank"], r.cid) for r in knn_join(one.union(one), df, 4).collect())
    assert got == sorted(2 * list(enumerate(_brute(X, ids, X[10], 4)[0], 1)))


def test_only_the_neighbours_that_can_be_shown_are_fetched(spark, monkeypatch):
    fetched, search = [], similarity.neighbours
    monkeypatch.setattr(similarity, "neighbours", lambda rows, queries, k, **more: fetched.append(k) or search(rows, queries, k, **more))
    rows = spark.range(40).selectExpr("id as row_id", "cast(id as string) track_id", "cast(id as string) track_name", "'a' artist",
                                      "array(double(id), double(0)) features")
    asked = spark.createDataFrame([(0,), (20,)], "row_id long")
    found = {(r.qid, r["rank"]): r.row_id for r in similarity.recommend_rows(rows, asked, 3).collect()}
    assert found == {(0, 1): 1, (0, 2): 2, (0, 3): 3, (20, 1): 19, (20, 2): 21, (20, 3): 18}
    # Every song is there twice, and one of each pair is shown.
    twice = rows.withColumn("track_name", F.expr("cast(row_id div 2 as string)"))
    found = {(r.qid, r["rank"]): r.row_id for r in similarity.recommend_rows(twice, asked, 3).collect()}
    assert found[0, 2] == 2 and found[0, 3] == 4 and fetched == [4, 10]
