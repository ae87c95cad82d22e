"""Held-out accuracy of the quality ranking, and defined scores for odd rows."""

import numpy as np
import pyarrow as pa

from sonara.llm import quality_ranking


def test_held_out_accuracy(spark, data_root):
    got = quality_ranking.ranked_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    hits = {(r[0], r[1]): r[2] for r in got.join(labels, "doc_id").where("held_out")
            .groupBy("quality", "predicted").count().collect()}
    assert hits.get((1, 0), 0) <= 0.01 * hits[1, 1]
    assert hits[0, 0] >= 0.95 * (hits[0, 0] + hits.get((0, 1), 0))


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two two", "", None, " \n", "x", "a b c " * 500, "Ünï çödé | |", "y"]
    together = quality_ranking.text_features(pa.array(texts))
    for text, row in zip(texts, together):
        assert np.allclose(quality_ranking.text_features(pa.array([text], pa.string()))[0], row)
    assert not together[1:4].any() and np.isfinite(together).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (2, "word " * 50_000, 5)], "doc_id long, text string, score int")
    assert {r.score for r in quality_ranking.score_quality(docs, None).collect()} == {0.5}
    labels = spark.createDataFrame([(2, 1)], "doc_id long, quality int")
    texts = quality_ranking.training_texts(docs, labels, "quality", 3, 1, 10)
    assert quality_ranking.learn(texts, 0.0) is None
    assert quality_ranking.score_quality(docs.limit(0), None).collect() == []


def test_every_labelled_document_counts(spark):
    # Made-up features: one bad document in 30,000 differs in the last feature only.
    n = 30_000
    good, bad = np.zeros((n, 3)), np.zeros((n, 3))
    good[:, 0], bad[:, 0] = 1, -1
    bad[-1, 2] = 1000
    assert quality_ranking.fit_pairs(good, bad, 0.5, pairs=100).weights[2] < 0
    texts = spark.createDataFrame([("fine words here", 1), ("## ** ##", 0)] * 50, "text string, label int")
    ranking = quality_ranking.learn(texts, 0.5, groups=3)
    scores = ranking.scores(quality_ranking.text_features(pa.array(["fine words here", "## ** ##"])))
    assert scores[0] > 0.5 > scores[1]
