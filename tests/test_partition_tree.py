import numpy as np
from pyspark.sql import functions as F

from sonara.jobs import similarity as jobs
from sonara.operators.neighbors import knn_join
from sonara.operators.partition_tree import build_index, leaves_within
from sonara.plans.catalog import Workspace


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "row_id long, features array<double>")


def test_search_of_a_skewed_table(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(900, 3)), 1)
    x[:300] = x[0]  # more equal rows than a leaf holds
    df = frame(spark, x.tolist())
    index = build_index(df, "row_id", "features", 3, leaf_rows=40)
    got = knn_join(df, index, 7, block_rows=40, query_rows=100).toPandas().sort_values(["qid", "rank"])
    assert len(got) == 900 * 7
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    for qid, hits in got.groupby("qid"):
        assert list(hits.cid) == list(np.lexsort((np.arange(900), distance[qid]))[:7])


def test_missing_values_and_huge_k(spark):
    nan = float("nan")
    df = frame(spark, [[0.0, 0.0], [3.0, 4.0], None, [1.0, nan], [1.0, None], [0.0, 1.0]])
    asked = df.withColumn("k", F.lit(2_147_483_647 * 3 + 1))
    got = {(r.qid, r["rank"]): (r.cid, r.distance) for r in knn_join(asked, df, 1, k_col="k", dims=2).collect()}
    assert len(got) == 9 and got[0, 2] == (5, 1.0) and got[0, 3] == (1, 5.0)
    assert knn_join(df, df.limit(0), 3, dims=2).collect() == []
    assert knn_join(df.limit(0), df, 3, dims=2).collect() == []


def test_work_per_query_does_not_grow_with_the_table(spark):
    rng = np.random.default_rng(5)
    entered = []
    for n in (4_000, 40_000):
        x = rng.normal(size=(n, 2))
        tree = build_index(frame(spark, x.tolist()), "row_id", "features", 2, leaf_rows=100).tree()
        tenth = np.sort(((x[:200, None] - x[None]) ** 2).sum(2), axis=1)[:, 10] ** 0.5
        rows, leaves = leaves_within(tree, x[:200], tenth)
        assert set(range(200)) == set(rows.tolist())
        entered.append(tree.rows[leaves].sum() / 200)
    assert entered[1] < 1.5 * entered[0] < 600


def test_approximate_search_finds_nearly_all(spark, sf_small):
    key = ["query_row_id", "row_id"]
    exact = jobs.all_tracks_top10(spark, sf_small).select(key)
    assert exact.join(jobs.approx_similar_tracks(spark, sf_small), key).count() >= 0.9 * exact.count()
