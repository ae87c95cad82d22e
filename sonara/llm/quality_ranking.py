"""Quality scores learned from preference pairs (Bradley-Terry).

The chance that document a is preferred to b is a logistic function of the difference of
their scores, and a score is linear in a document's features.  Pairs of one good and one
bad labelled document fit the weights; every labelled document is in a pair.  Groups of documents are
fitted side by side and their weights averaged.  The quantile of all labelled documents' scores that
matches the share of bad ones becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.labelled import fold, training_texts
from sonara.llm.shingles import SPACES, text_blocks, word_hashes

#: Labelled documents that are fitted together, and the least number of pairs made of them.
GROUP_ROWS = 20_000
PAIRS = 100_000
#: Words in a passage; the worst passage of a text counts beside the whole.
PASSAGE = 64

_KINDS = np.zeros((256, 6), bool)  # by byte: symbol, exclamation, bar, capital, digit, any but a space
for _kind, _bytes in enumerate((b"#*$%&<>=_~^\\", b"!?", b"|", bytes(range(65, 91)), bytes(range(48, 58)))):
    _KINDS[list(_bytes), _kind] = True
_KINDS[:, 5] = True
_KINDS[list(SPACES)] = False
FEATURES = 2 * 8 + 3


def _passage_features(kinds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per passage: shares of character kinds, of repeated and new words, word length."""
    n = np.maximum(words[:, 0], 1)
    chars = np.maximum(kinds[:, 5], 1)
    return np.c_[np.sqrt(kinds[:, :5] / chars[:, None]), words[:, 1] / n, words[:, 2] / n,
                 np.log1p(chars / n)]


def text_features(texts: pa.Array) -> np.ndarray:
    """``FEATURES`` numbers for each text: passage averages, worst passages, lengths."""
    out = np.zeros((len(texts), FEATURES))
    for first, data, bounds in text_blocks(texts):
        hashes, counts = word_hashes(data, bounds)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(~space & (np.r_[True, space[:-1]] | edge[:-1])) if len(data) else np.zeros(0, int)
        if not len(starts):
            continue
        kinds = np.add.reduceat(_KINDS[data].astype(np.int32), starts)
        doc = np.repeat(np.arange(len(counts)), counts)
        at = np.r_[0, np.cumsum(counts)][:-1]
        place = np.arange(len(hashes)) - at[doc]
        again = np.r_[False, (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])]
        order = np.lexsort((place, hashes, doc))
        new = np.ones(len(hashes), bool)
        new[order[1:]] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        cuts = np.flatnonzero(place % PASSAGE == 0)
        owner = doc[cuts]
        words = np.add.reduceat(np.c_[np.ones(len(hashes), np.int32), again, new].astype(np.int32), cuts)
        passages = _passage_features(np.add.reduceat(kinds, cuts), words)
        full = np.flatnonzero(counts)
        cut = np.searchsorted(owner, full)
        weight = words[:, :1]
        mean = np.add.reduceat(passages * weight, cut) / np.add.reduceat(weight, cut)
        worst = np.maximum.reduceat(np.c_[passages[:, :6], -passages[:, 6], passages[:, 7:]], cut)
        out[first + full] = np.c_[mean, worst, np.log1p(counts[full]), counts[full] < 20, np.ones(len(full))]
    return out


class Ranking(NamedTuple):
    """Weights of standardised features, and how scores become probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        raw = (features - self.mean) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw - self.threshold), -30, 30)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, bad_share: float, pairs: int = PAIRS, ridge: float = 1.0) -> Ranking:
    """Fit the weights to (good, bad) pairs by Newton steps on the logistic loss; each row is in one at least."""
    both = np.r_[good, bad]
    mean, scale = both.mean(0), both.std(0) + 1e-6
    good, bad = (good - mean) / scale, (bad - mean) / scale
    rng = np.random.default_rng(1)
    pairs = max(pairs, len(good), len(bad))
    x = good[rng.permutation(np.arange(pairs) % len(good))] - bad[rng.permutation(np.arange(pairs) % len(bad))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        gradient = ridge * w - x.T @ p
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w - step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    raw = np.r_[good @ w, bad @ w]
    share = np.r_[np.full(len(good), (1 - bad_share) / len(good)), np.full(len(bad), bad_share / len(bad))]
    order = np.argsort(raw)
    at = min(int(np.searchsorted(np.cumsum(share[order]), bad_share)), len(raw) - 2)
    return Ranking(mean, scale, w, float(raw[order][at:at + 2].mean()), 1.0)


def with_features(texts: DataFrame, key: str) -> DataFrame:
    """``key, features`` of each row; ``key`` is a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(text_features(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[key].cast(pa.int64()), features], [key, "features"])

    return texts.select(key, "text").mapInArrow(run, f"{key} long, features array<double>")


def fit_ranking(rows: DataFrame, bad_share: float) -> Ranking | None:
    """Fit to all ``rows``: ``features``, ``label`` (1 is good) and ``part``, the group to fit them in.

    None unless both labels occur.
    """

    def fit(table: pa.Table) -> pa.Table:
        features, labels = np.array(table["features"].to_pylist()), table["label"].to_numpy()
        good, bad = features[labels == 1], features[labels == 0]
        found = []
        if len(good) and len(bad):
            model = fit_pairs(good, bad, bad_share)
            found = [(len(features), (model.weights / model.scale).tolist())]
        return pa.table({"rows": pa.array([n for n, _ in found], pa.int64()),
                         "weights": pa.array([w for _, w in found], pa.list_(pa.float64()))})

    rows = rows.select("features", "label", "part").persist()
    models = rows.groupBy("part").applyInArrow(fit, "rows long, weights array<double>").orderBy("rows", "weights").toPandas()
    ranking = None
    if len(models):
        weights = np.average(np.array(models.weights.tolist()), axis=0, weights=models.rows)
        raw = F.lit(0.0)
        for i, w in enumerate(weights):
            raw = raw + F.col("features")[i] * F.lit(float(w))
        # Between the worst good and the best bad documents, where a gap parts them.
        around = [bad_share * 0.999, bad_share + (1 - bad_share) * 0.001]
        threshold = float(np.mean(rows.agg(F.percentile_approx(raw, around, 10_000)).first()[0]))
        ranking = Ranking(np.zeros(FEATURES), np.ones(FEATURES), weights, threshold, 1.0)
    rows.unpersist()
    return ranking


def learn(texts: DataFrame, bad_share: float, groups: int = 1) -> Ranking | None:
    """Fit to labelled ``texts`` (label 1 is good); None unless both labels occur."""
    numbered = texts.select("text", (F.monotonically_increasing_id() * 2 + F.col("label")).alias("id"))
    return fit_ranking(with_features(numbered, "id").select(
        "features", F.pmod("id", F.lit(2)).alias("label"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")), bad_share)


def score_quality(docs: DataFrame, ranking: Ranking | None) -> DataFrame:
    """``doc_id, score`` of every whole text.

    Null, empty and blank texts have the features of no words and all get one score.
    Without a ranking every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = ranking.scores(text_features(batch["text"])) if ranking else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels.quality`` of two folds in three."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    usable = labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), 3) != 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label"))
    counts = dict(usable.groupBy("label").count().collect())
    good, bad = counts.get(1, 0), counts.get(0, 0)
    # A group needs documents of both labels.
    groups = max(1, min(-(-(good + bad) // GROUP_ROWS), min(good, bad) // 100))
    features = with_features(docs.where(fold(F.col("doc_id"), 3) != 1), "doc_id")
    rows = features.join(usable, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    ranking = fit_ranking(rows, bad / max(1, good + bad))
    return score_quality(docs, ranking).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
