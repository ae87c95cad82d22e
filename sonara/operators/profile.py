"""Feature profiling: counts, distributions, densities and correlations.

Every operator is a global or grouped aggregate with partial aggregation on
the map side; the only tables that reach the driver are per-feature
statistics (one row per feature).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summary(df: DataFrame, category: str, data_columns: int) -> DataFrame:
    """Row count, column count and exact number of distinct non-null categories."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("tracks"),
                  F.lit(int(data_columns)).cast("int").alias("columns"),
                  F.count_distinct(F.col(category)).cast("bigint").alias("genres"))


def top_values(df: DataFrame, col: str, limit: int = 20, count_name: str = "tracks") -> DataFrame:
    """The ``limit`` most frequent non-null values, ties by value; ranked 1.."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(col)).limit(limit)
    w = Window.orderBy(F.desc(count_name), F.asc(col))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), col, count_name)


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value)`` for every non-null value of the listed columns."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], list(cols), "feature", "value").where(F.col("value").isNotNull())


def feature_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per feature: non-null count, mean and sample standard deviation (null below 2 values)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("feature"), F.col(f"n_{c}").cast("bigint").alias("n"),
                      F.col(f"m_{c}").alias("mean"),
                      F.when(F.col(f"n_{c}") >= 2, F.col(f"s_{c}")).alias("stddev"))
             for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*items)).alias("s")).select("s.feature", "s.n", "s.mean", "s.stddev")


def _ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"),
                 F.stddev_samp(x).alias(f"s_{c}")]
    r = df.agg(*aggs).collect()[0]
    return {c: (r[f"n_{c}"], r[f"lo_{c}"], r[f"hi_{c}"], r[f"s_{c}"]) for c in cols}


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins per feature, empty bins included, with counts and densities.

    Bins span [min, max] (a constant feature spans its value +/- 0.5) and the
    maximum falls in the last bin.  Density is ``count / (n * width)``.
    """
    spark = df.sparkSession
    ranges = _ranges(df, cols)
    stats = []
    for c in cols:
        n, lo, hi, _ = ranges[c]
        if not n:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        stats.append((c, int(n), float(lo), (float(hi) - float(lo)) / bins))
    if not stats:
        return spark.createDataFrame([], "feature string, bin int, lower double, upper double, "
                                         "count bigint, density double")
    st = spark.createDataFrame(stats, "feature string, n long, lo double, width double")
    v = long_values(df, [s[0] for s in stats]).join(F.broadcast(st), "feature")
    b = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("int")
    counts = v.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.select("feature", "n", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                    (lower + F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("width"))).alias("density")))


# Beyond this many bandwidths exp(-z^2 / 2) is exactly 0.0 in double precision,
# so leaving those grid points out of a value's sum changes nothing.
KDE_CUTOFF = 40.0


def kde(df: DataFrame, cols: Sequence[str], points: int = 1000) -> DataFrame:
    """Gaussian kernel density per feature on ``points`` grid points (Scott's bandwidth).

    The grid runs from ``min - r/2`` to ``max + r/2`` with ``r = max - min``;
    ``h = s * n^(-1/5)``.  Each distinct value is joined only to the grid
    points within ``KDE_CUTOFF`` bandwidths, where its kernel is non-zero,
    so the work is linear in the number of distinct values and the result is
    the exact sum.  Constant features and those with fewer than two values
    give null densities.
    """
    spark = df.sparkSession
    ranges = _ranges(df, cols)
    stats = []
    for c in cols:
        n, lo, hi, s = ranges[c]
        valid = bool(n and n >= 2 and s and s > 0 and hi > lo)
        if not n or lo is None:
            # No values: the grid is undefined, so x and density are null.
            stats.append((c, 0, None, None, None, False))
            continue
        r = float(hi) - float(lo)
        g0 = float(lo) - r / 2
        step = 2 * r / (points - 1)
        h = float(s) * float(n) ** (-1 / 5) if valid else None
        stats.append((c, int(n), g0, step, h, valid))
    schema = "feature string, n long, g0 double, step double, h double, valid boolean"
    st = spark.createDataFrame(stats, schema)
    grid = st.select("feature", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                     "g0", "step", "valid")
    grid = grid.withColumn("x", F.col("g0") + F.col("point") * F.col("step"))
    ok = [s[0] for s in stats if s[5]]
    if ok:
        vals = (long_values(df, ok).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w"))
                .join(F.broadcast(st.where("valid")), "feature"))
        first = F.greatest(F.lit(0), F.ceil((F.col("value") - F.lit(KDE_CUTOFF) * F.col("h") - F.col("g0")) / F.col("step")))
        last = F.least(F.lit(points - 1), F.floor((F.col("value") + F.lit(KDE_CUTOFF) * F.col("h") - F.col("g0")) / F.col("step")))
        pts = vals.where(first <= last).select(
            "feature", "value", "w", "h", "n", "g0", "step",
            F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
        x = F.col("g0") + F.col("point") * F.col("step")
        z = (x - F.col("value")) / F.col("h")
        contrib = pts.select("feature", "point",
                             (F.col("w") * F.exp(-(z * z) / 2)).alias("k"),
                             (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))).alias("norm"))
        dens = contrib.groupBy("feature", "point").agg((F.sum("k") / F.first("norm")).alias("density"))
    else:
        dens = spark.createDataFrame([], "feature string, point int, density double")
    return (grid.join(dens, ["feature", "point"], "left")
            .select("feature", F.col("point").cast("int"), "x",
                    F.when(F.col("valid"), F.coalesce(F.col("density"), F.lit(0.0))).alias("density")))


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values are present.

    Null when fewer than two such rows or either side is constant there;
    never an error.  Two passes: the global mean of each column (14 plain
    averages), then, in one aggregate, plain masked sums per unordered pair
    of the mean-shifted values (count, two sums, two sums of squares, sum of
    products).  Shifting by the mean keeps the co-moments
    ``S_ab - S_a S_b / n`` free of cancellation, and plain sums are far
    cheaper per row than the central-moment aggregates.  The matrix is then
    mirrored.
    """
    spark = df.sparkSession
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    x = [F.col(c).cast("double") - F.lit(float(means[f"m{i}"] or 0.0)) for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        a, b = x[i], x[j]
        both = a.isNotNull() & b.isNotNull()
        aggs += [F.count(F.when(both, F.lit(1))).alias(f"n_{i}_{j}"),
                 F.sum(F.when(both, a)).alias(f"a_{i}_{j}"), F.sum(F.when(both, b)).alias(f"b_{i}_{j}"),
                 F.sum(F.when(both, a * a)).alias(f"aa_{i}_{j}"), F.sum(F.when(both, b * b)).alias(f"bb_{i}_{j}"),
                 F.sum(F.when(both, a * b)).alias(f"ab_{i}_{j}")]
    row = df.agg(*aggs).collect()[0]
    moments = []
    for i, j in pairs:
        n = row[f"n_{i}_{j}"]
        if not n:
            moments.append((i, j, 0, None, None, None))
            continue
        sa, sb, saa, sbb = row[f"a_{i}_{j}"], row[f"b_{i}_{j}"], row[f"aa_{i}_{j}"], row[f"bb_{i}_{j}"]
        xx, yy = saa - sa * sa / n, sbb - sb * sb / n
        # A column constant over the pair's rows leaves only rounding noise.
        xx = xx if xx > 1e-12 * saa else 0.0
        yy = yy if yy > 1e-12 * sbb else 0.0
        moments.append((i, j, int(n), xx, yy, row[f"ab_{i}_{j}"] - sa * sb / n))
    agg = spark.createDataFrame(moments, "i int, j int, n long, xx double, yy double, xy double")
    valid = (F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0)
    r = F.when(valid, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))))))
    names = F.array(*[F.lit(c) for c in cols])
    one = agg.select("i", "j", r.alias("r"))
    mirrored = one.unionByName(one.where(F.col("i") != F.col("j"))
                               .select(F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    return mirrored.select(F.element_at(names, F.col("i") + 1).alias("feature_a"),
                           F.element_at(names, F.col("j") + 1).alias("feature_b"), "r")


def correlated_pairs(corr: DataFrame, cols: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Unordered pairs (in column order) with ``|r| >= threshold``, strongest first."""
    spark = corr.sparkSession
    pos = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "f string, i int")
    t = (corr.join(F.broadcast(pos.withColumnRenamed("f", "feature_a").withColumnRenamed("i", "ia")), "feature_a")
         .join(F.broadcast(pos.withColumnRenamed("f", "feature_b").withColumnRenamed("i", "ib")), "feature_b")
         .where((F.col("ia") < F.col("ib")) & F.col("r").isNotNull() & (F.abs("r") >= threshold)))
    w = Window.orderBy(F.desc(F.abs("r")), "ia", "ib")
    return t.select(F.row_number().over(w).cast("bigint").alias("rank"), "feature_a", "feature_b", "r",
                    F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"))


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per feature (Greenwald-Khanna summaries merged across partitions)."""
    spark = df.sparkSession
    v = long_values(df, cols)
    q = v.groupBy("feature").agg(F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("q"))
    grid = spark.createDataFrame([(c, i, float(p)) for c in cols for i, p in enumerate(probs)],
                                 "feature string, i int, p double")
    return (grid.join(q, "feature", "left")
            .select("feature", "p", F.element_at(F.col("q"), F.col("i") + 1).alias("value")))


def grouped_means(df: DataFrame, group: str, cols: Sequence[str], count_name: str = "tracks") -> DataFrame:
    """Rows and mean of each column per group value (null group included)."""
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias(count_name),
                                 *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])
