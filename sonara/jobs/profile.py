"""Profile reports over the clean catalogue (and the scaled table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.functions.expressions import round_half_even
from sonara.operators import profile
from sonara.plans import catalog, music
from sonara.plans.catalog import Workspace

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track count, data column count (without row_id) and distinct genres."""
    clean = Workspace(spark, data_dir).clean()
    return profile.summary(clean, music.CATEGORY, len(clean.columns) - 1)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent genres with their track counts."""
    return profile.top_values(Workspace(spark, data_dir).clean(), music.CATEGORY, 20, "tracks")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of the fourteen profiled features."""
    return profile.feature_stats(Workspace(spark, data_dir).clean(), music.PROFILED)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins per profiled feature with counts and densities."""
    return profile.histogram(Workspace(spark, data_dir).clean(), music.PROFILED, 50)


def feature_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each profiled feature on a 1,000-point grid."""
    return profile.kde(Workspace(spark, data_dir).clean(), music.PROFILED, 1000)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation for all ordered pairs of profiled features."""
    return profile.correlation(Workspace(spark, data_dir).clean(), music.PROFILED)


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered feature pairs with ``|r| >= 0.70``, strongest first."""
    corr = correlation_matrix(spark, data_dir)
    return profile.correlated_pairs(corr, music.PROFILED, 0.7)


def similarity_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of the eleven z-scored distance features over the model rows."""
    clean = Workspace(spark, data_dir).clean()
    rows = catalog.model_rows(clean)
    return catalog.similarity_scaler(rows).select(F.col("position").cast("int"), "feature", "mean", "scale")


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each scaled column, rounded to 4 places."""
    stats = profile.feature_stats(Workspace(spark, data_dir).scaled(), music.SCALED)
    return stats.select("feature", round_half_even(F.coalesce("mean", F.lit(0.0)), 4).alias("mean"),
                        round_half_even(F.coalesce("stddev", F.lit(0.0)), 4).alias("stddev"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each profiled feature."""
    return profile.quantiles(Workspace(spark, data_dir).clean(), music.PROFILED, QUANTILE_PROBS)


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track count and mean of each profiled feature per genre."""
    return profile.grouped_means(Workspace(spark, data_dir).clean(), music.CATEGORY, music.PROFILED)
