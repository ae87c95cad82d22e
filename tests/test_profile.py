import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonara.functions.expressions import round_half_even, strip_whitespace
from sonara.operators import describe, features, profile


@pytest.fixture
def four(spark):
    return spark.createDataFrame([(0, 0.0, 0), (1, 1.0, 0), (2, 4.0, 1), (3, 6.0, 1)],
                                 "row_id long, x double, cluster int")


def test_scaler_uses_population_deviation(four):
    params = features.scaler_params(features.fit_scaler(four, ["x"]))
    assert params[0][2] == pytest.approx(2.384848, abs=1e-6)
    z = [r.x for r in features.apply_scaler(four, params).orderBy("row_id").collect()]
    assert z == pytest.approx([-1.153113, -0.733799, 0.524142, 1.362770], abs=1e-6)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (None,)], "x double")
    params = features.scaler_params(features.fit_scaler(df, ["x"]))
    out = [r.x for r in features.apply_scaler(df, params).collect()]
    assert sorted(v for v in out if v is not None) == [0.0, 0.0, 0.0] and None in out


def test_histogram_keeps_empty_bins_and_max(four):
    h = profile.histogram(four, ["x"], bins=3).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 2]
    assert [r.density for r in h] == pytest.approx([0.25, 0.0, 0.25])
    assert sum(r.density * (r.upper - r.lower) for r in h) == pytest.approx(1.0)


def test_histogram_constant_feature(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = profile.histogram(df, ["x"], bins=2).orderBy("bin").collect()
    assert [r.lower for r in h] == [2.5, 3.0] and [r["count"] for r in h] == [0, 2]


def test_kde_matches_direct_sum(four):
    k = {r.point: r for r in profile.kde(four, ["x"], points=1000).collect()}
    xs = np.array([0.0, 1.0, 4.0, 6.0])
    h = xs.std(ddof=1) * len(xs) ** (-1 / 5)
    assert h == pytest.approx(2.086979, abs=1e-6)
    for point in (0, 321, 500, 999):
        g = k[point].x
        expected = np.exp(-((g - xs) / h) ** 2 / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert k[point].density == pytest.approx(expected, rel=1e-12, abs=1e-300)
    # f(3) from the same formula.
    f3 = np.exp(-((3 - xs) / h) ** 2 / 2).sum() / (4 * h * math.sqrt(2 * math.pi))
    assert f3 == pytest.approx(0.106814, abs=1e-6)


def test_kde_constant_is_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    rows = profile.kde(df, ["x"], points=10).collect()
    assert len(rows) == 10 and all(r.density is None for r in rows)


def test_correlation_pairwise_nulls_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, None, 1.0), (4.0, 3.0, 1.0), (5.0, 9.0, 1.0),
                                (None, 7.0, 1.0)], "a double, b double, c double")
    r = {(x.feature_a, x.feature_b): x.r for x in profile.correlation(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9
    assert r[("a", "b")] == pytest.approx(0.846154, abs=1e-6) and r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None


def test_correlated_pairs_order(spark):
    corr = spark.createDataFrame([("a", "b", 0.8), ("b", "a", 0.8), ("a", "c", -0.9), ("c", "a", -0.9),
                                  ("b", "c", 0.1), ("c", "b", 0.1)], "feature_a string, feature_b string, r double")
    out = [(r.rank, r.feature_a, r.feature_b, r.direction) for r in
           profile.correlated_pairs(corr, ["a", "b", "c"], 0.7).orderBy("rank").collect()]
    assert out == [(1, "a", "c", "negative"), (2, "a", "b", "positive")]


def test_feature_stats_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (4.0, None)], "a double, b double")
    s = {r.feature: r for r in profile.feature_stats(df, ["a", "b"]).collect()}
    assert s["a"].n == 3 and s["a"].stddev == pytest.approx(np.std([1, 2, 4], ddof=1))
    assert s["b"].n == 1 and s["b"].stddev is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.5015,), (-0.0001,)], "x double")
    out = [r.y for r in df.select(round_half_even("x", 3).alias("y")).collect()]
    assert out == [0.062, 0.501, 0.0]
    assert math.copysign(1.0, out[2]) == 1.0


def test_average_rank_and_mode_tie(spark):
    means = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 2.0), (3, 5.0)], "cluster int, v double")
    ranks = {r.cluster: r["rank"] for r in describe.feature_ranks(means, ["v"]).collect()}
    assert ranks == {0: 1.0, 1: 2.5, 2: 2.5, 3: 4.0}
    # Tie between b and a (two each): the smaller value wins.
    df = spark.createDataFrame([(0, "b"), (0, "a"), (0, "a"), (0, "b"), (1, None)], "cluster int, genre string")
    dom = {r.cluster: (r.genre, r.tracks) for r in describe.dominant(df).collect()}
    assert dom == {0: ("a", 2), 1: (None, 0)}


def test_quantiles_rank_bound(spark):
    vals = list(range(1000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = {r.p: r.value for r in profile.quantiles(df, ["x"], [0.01, 0.5, 0.99]).collect()}
    for p, v in q.items():
        assert abs(vals.index(int(v)) + 1 - math.ceil(p * 1000)) <= 10


def test_strip_whitespace_matches_python(spark):
    # Made-up search texts with assorted Unicode white space around them.
    texts = ["  a b ", "\t\ntitle ", "　x ", "", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_whitespace("t").alias("s")).collect()]
    assert got == [t.strip() for t in texts]
    assert df.select(F.lit(1)).count() == 5
