"""Catalogue build jobs: clean, scale, cluster, model, and their audits.

Every job takes a session and the folder holding the input tables and returns
a DataFrame; jobs that produce a stage table also write it (see
:class:`sonara.plans.catalog.Workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import clean
from sonara.plans import catalog, music
from sonara.sources.schemas import CATALOG, TRACK_LISTINGS
from sonara.sources.tables import NA_VALUES, TableStore, read_csv


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and recode the raw listings, dedup by track id then by (title, artist)."""
    return catalog.Workspace(spark, data_dir).clean()


def scale_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the twelve scaled features of the clean catalogue; write the scaled table.

    The profile reports (feature statistics and correlations) are written
    beside it.
    """
    from sonara.operators import profile
    ws = catalog.Workspace(spark, data_dir)
    scaled = ws.scaled()
    if not ws.store.exists("feature_stats"):
        ws.store.write("feature_stats", profile.feature_stats(ws.clean(), music.PROFILED).coalesce(1))
    if not ws.store.exists("correlation_matrix"):
        ws.store.write("correlation_matrix", profile.correlation(ws.clean(), music.PROFILED).coalesce(1))
    return scaled


def cluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-cluster k-means (best of 15 restarts) with names; raw values kept.

    Rows missing a distance feature are left out and listed in the
    ``excluded`` part of the workspace table ``clustered``.
    """
    return catalog.Workspace(spark, data_dir).clustered()


def build_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or reuse) the saved similarity model and return its feature table."""
    return catalog.Workspace(spark, data_dir).model().features


def full_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run clean -> scaled -> clustered -> model, resuming; one row count per stage."""
    return catalog.Workspace(spark, data_dir).build_all()


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with the catalogue's column names; unmapped columns dropped."""
    return clean.conform(catalog.Workspace(spark, data_dir).listings(), music.CONFORM_MAP, keep=("row_id",))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings with whole-value genre recodes applied (no dedup)."""
    return catalog.conformed_listings(catalog.Workspace(spark, data_dir).listings())


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw listings the model cannot use: ``(row_id, reason)``.

    The workspace table ``validation`` has three parts, written together:
    ``reasons``, the ``quarantined`` listings with their reasons, and the
    ``passed`` listings, raw and unchanged.
    """
    ws = catalog.Workspace(spark, data_dir)
    if not ws.store.exists("validation"):
        raw = ws.listings()
        bad = clean.validate(catalog.conformed_listings(raw), "row_id", music.PROFILED, music.UNIT_RANGE, music.KEY_RANGE)
        reasons = bad.groupBy("row_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
        ws.store.write_many("validation", {"reasons": bad, "quarantined": raw.join(reasons, "row_id"),
                                           "passed": raw.join(reasons, "row_id", "left_anti")})
    return ws.store.read("validation", part="reasons")


def clean_from_csv(ws: catalog.Workspace, path: str) -> DataFrame:
    """Build the clean catalogue from a headed CSV export and write it as ``clean_from_csv``.

    Columns are matched by name, the unnamed one being ``row_id``; texts such as
    ``NA`` or ``null`` are missing values.
    """
    listings = read_csv(ws.spark, path, TRACK_LISTINGS, na_values=NA_VALUES)
    ws.store.write("clean_from_csv", catalog.clean_catalog(listings))
    return ws.store.read("clean_from_csv", CATALOG)


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per track id: the first in file order (its first genre)."""
    listings = catalog.conformed_listings(catalog.Workspace(spark, data_dir).listings())
    return clean.dedup_cascade(listings, [["track_id"]], "row_id")


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by each step of the two-step dedup."""
    listings = catalog.conformed_listings(catalog.Workspace(spark, data_dir).listings())
    return clean.dedup_audit(listings, music.DEDUP_KEYS, "row_id", ["raw", "by_track_id", "by_name_artist"])


def multi_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks listed under two or more genres, their genres and the genre kept."""
    listings = catalog.conformed_listings(catalog.Workspace(spark, data_dir).listings())
    g = (listings.groupBy("track_id")
         .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
              F.array_sort(F.collect_set("genre")).alias("genres"),
              F.min(F.struct("row_id", "genre")).getField("genre").alias("kept_genre")))
    return g.where(F.size("genres") >= 2).select("track_id", "listings", "genres", "kept_genre")


def rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track ids sharing one non-null (title, artist), with the row kept."""
    listings = catalog.conformed_listings(catalog.Workspace(spark, data_dir).listings())
    by_id = clean.dedup_cascade(listings, [["track_id"]], "row_id")
    g = (by_id.where(F.col("track_name").isNotNull() & F.col("artist").isNotNull())
         .groupBy("track_name", "artist")
         .agg(F.count(F.lit(1)).cast("bigint").alias("track_ids"), F.min("row_id").alias("kept_row_id")))
    return (g.where(F.col("track_ids") >= 2)
            .withColumn("removed", (F.col("track_ids") - 1).cast("bigint")))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean catalogue as a headed CSV folder and read it back."""
    ws = catalog.Workspace(spark, data_dir)
    store: TableStore = ws.store
    if not store.exists("clean_csv"):  # the workspace belongs to one state of the input
        store.write("clean_csv", ws.clean(), fmt="csv")
    return store.read_csv("clean_csv", CATALOG)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model to its own folder, load it back in a new session and return its catalogue."""
    from sonara.plans.model import SimilarityModel
    ws = catalog.Workspace(spark, data_dir)
    folder = ws.root + "/model_copy"
    if not SimilarityModel.exists(spark, folder):  # the workspace belongs to one state of the input
        ws.model().save(folder)
    return SimilarityModel.load(spark.newSession(), folder).catalog
