"""Cluster profiling: sizes, mean profiles, dominant category, ranks and names.

Inputs are a labelled table (one row per member with a ``cluster`` column);
every output has one row per cluster (or per cluster and feature), so the
windows below run over k-row tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonara.functions.expressions import round_half_even
from sonara.plans import music


def sizes(df: DataFrame, label: str = "cluster") -> DataFrame:
    return (df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).orderBy(label))


def profile(df: DataFrame, label: str, cols: Sequence[str], decimals: int | None = None) -> DataFrame:
    """Mean of each column per cluster; rounded half to even when ``decimals`` is set."""
    aggs = []
    for c in cols:
        m = F.avg(F.col(c).cast("double"))
        aggs.append((round_half_even(m, decimals) if decimals is not None else m).alias(c))
    return df.groupBy(label).agg(*aggs)


def dominant(df: DataFrame, label: str = "cluster", category: str = "genre") -> DataFrame:
    """Most frequent non-null category per cluster, ties to the smallest value.

    Counts are pre-aggregated per (cluster, category) before the per-cluster
    pick, so a large cluster is reduced on the map side.  A cluster with no
    non-null category gets null and 0.
    """
    counts = (df.where(F.col(category).isNotNull()).groupBy(label, category)
              .agg(F.count(F.lit(1)).alias("tracks")))
    best = (counts.groupBy(label)
            .agg(F.min(F.struct((-F.col("tracks")).alias("neg"), F.col(category).alias("v"))).alias("m"))
            .select(label, F.col("m.v").alias(category), (-F.col("m.neg")).cast("bigint").alias("tracks")))
    clusters = df.select(label).distinct()
    return (clusters.join(best, label, "left")
            .select(label, category, F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks")))


def long_means(means: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    return means.unpivot(label, list(cols), "feature", "mean")


def feature_ranks(means: DataFrame, cols: Sequence[str], label: str = "cluster") -> DataFrame:
    """Rank clusters per feature, ascending, 1-based, ties sharing the average rank."""
    m = long_means(means.select(label, *cols), label, cols)
    w = Window.partitionBy("feature").orderBy("mean")
    peers = Window.partitionBy("feature", "mean")
    return m.select(label, "feature", "mean",
                    (F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2.0).cast("double").alias("rank"))


def name_clusters(means: DataFrame, rank_base: int = 1, label: str = "cluster",
                  rules=music.NAMING_RULES, default: str = music.DEFAULT_NAME) -> DataFrame:
    """Name each cluster by the first matching rule (see :mod:`sonara.plans.music`).

    ``means`` holds the rounded mean profile.  Ranks are 1-based average ranks;
    ``high = n - 1`` and ``low = 0`` as written in the rules, so with
    ``rank_base=1`` "high" is the second-highest cluster and "low" never
    matches.  ``rank_base=0`` subtracts 1 from every rank first, which makes
    "high" the highest cluster and "low" the lowest.
    """
    ranks = feature_ranks(means, music.RANKED, label)
    wide = (ranks.groupBy(label).pivot("feature", list(music.RANKED))
            .agg(F.first(F.col("rank") - F.lit(1 - rank_base))))
    for f in music.RANKED:
        wide = wide.withColumnRenamed(f, f"r_{f}")
    whole = means.agg(F.count(F.lit(1)).alias("n"),
                      F.avg("instrumentalness").alias("avg_instrumentalness"))
    t = (wide.join(means.select(label, F.col("instrumentalness").alias("m_instrumentalness")), label)
         .crossJoin(whole)
         .withColumn("high", F.col("n") - 1).withColumn("low", F.lit(0))
         .withColumn("h", F.floor(F.col("n") / 2)))
    name = F.lit(default)
    for rule_name, cond in reversed(rules):
        name = F.when(F.expr(cond), F.lit(rule_name)).otherwise(name)
    return t.select(F.col(label), name.alias("cluster_name"))


def crosstab(df: DataFrame, label: str = "cluster", category: str = "genre") -> DataFrame:
    """Members per (cluster, category), null category included, and its share of the cluster."""
    w = Window.partitionBy(label)
    return (df.groupBy(label, category).agg(F.count(F.lit(1)).cast("bigint").alias("tracks"))
            .withColumn("share", F.col("tracks") / F.sum("tracks").over(w)))
