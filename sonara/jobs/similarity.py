"""Similarity jobs over the saved model: resolve, search, clean and recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators.neighbors import clean_hits, knn_join
from sonara.operators.resolve import resolve_titles
from sonara.plans import catalog, refresh, similarity
from sonara.plans.catalog import Workspace
from sonara.sources.tables import read_table


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).model().rows()


def _first_row(rows: DataFrame):
    return rows.orderBy("row_id").select("row_id", "track_name").first()


def recommend(spark: SparkSession, data_dir: str, title: str | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` tracks most like ``title``; by default the first catalogue title."""
    rows = _model_rows(spark, data_dir)
    if title is None:
        first = _first_row(rows)
        title = first["track_name"] if first else None
    return similarity.recommend(rows, title, n)


def recommend_by_id(spark: SparkSession, data_dir: str, row_id: int | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` tracks most like one model row; by default the first row."""
    rows = _model_rows(spark, data_dir)
    if row_id is None:
        row_id = _first_row(rows)["row_id"]
    return similarity.present(similarity.recommend_by_row(rows, row_id, n))


def requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_requests").select("title")


def resolve_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every distinct requested title to one model row (or none)."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    return resolve_titles(requested_titles(spark, data_dir), rows, index=ws.text_index("titles"))


def picked_rows(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Distinct picked row ids of the search log that are model rows."""
    picks = (read_table(spark, data_dir, "label_searches").select(F.col("picked_row_id").alias("row_id"))
             .where(F.col("row_id").isNotNull()).distinct())
    return picks.join(rows.select("row_id"), "row_id", "left_semi")


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 31 nearest model rows of each picked row, the row itself included."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    hits = similarity.neighbours(rows, picked_rows(spark, data_dir, rows), 31, index=ws.neighbour_index())
    return hits.select(F.col("qid").alias("query_row_id"), "rank", "row_id", "distance")


def neighbor_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hits of :func:`knn_search` without the query's track, deduplicated."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    hits = similarity.neighbours(rows, picked_rows(spark, data_dir, rows), 31, index=ws.neighbour_index())
    meta = rows.select("row_id", "track_id", "track_name", "artist")
    cleaned = clean_hits(hits.select("qid", "row_id", "distance"), meta, n=31)
    return cleaned.select(F.col("qid").alias("query_row_id"), "rank", "row_id", "distance")


def pick_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations for every picked model row, with title, artist and genre."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    rec = similarity.recommend_rows(rows, picked_rows(spark, data_dir, rows), 10, ws.neighbour_index())
    return (rec.join(rows.select("row_id", "track_name", "artist", "genre"), "row_id")
            .select(F.col("qid").alias("picked_row_id"), "rank", "row_id", "track_name", "artist", "genre",
                    "distance"))


def session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks for every session, nearest the average profile of the tracks picked in it."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    picks = (read_table(spark, data_dir, "label_searches").where("picked_row_id is not null")
             .select("session_id", F.col("picked_row_id").alias("row_id")).distinct())
    found = similarity.profile_recommendations(rows, picks, "session_id", near=ws.neighbour_index())
    return found.join(rows.select("row_id", "track_name", "artist", "genre"), "row_id").select(
        "session_id", "rank", "row_id", "track_name", "artist", "genre", "distance")


def all_tracks_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations for every model row, computed in one batch."""
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    rec = similarity.recommend_rows(rows, rows.select("row_id"), 10, ws.neighbour_index())
    return rec.select(F.col("qid").alias("query_row_id"), "rank", "row_id", "distance")


def embedding_vectors(spark: SparkSession, data_dir: str, dims: int = 64) -> DataFrame:
    """``(vec_id, features)`` of well-formed embeddings, elements as doubles."""
    e = read_table(spark, data_dir, "embeddings")
    ok = (F.col("embedding").isNotNull() & (F.size("embedding") == dims)
          & ~F.exists("embedding", lambda x: x.isNull()))
    return e.where(ok).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("features"),
                              "label")


def embeddings_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten exact nearest other embeddings of every embedding."""
    vecs = embedding_vectors(spark, data_dir)
    hits = knn_join(vecs, vecs, 10, query_id="vec_id", cand_id="vec_id", exclude_self=True, dims=64)
    return hits.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbor_id"), "distance")


def approx_similar_tracks(spark: SparkSession, data_dir: str, n: int = 10, reach: float = 0.5) -> DataFrame:
    """Approximate ten recommendations for every model row.

    A row searches the part of the index around it, and then only those parts that begin within
    ``reach`` of the distance to its last hit.  Neighbours further off may be missed: that is the
    accuracy traded for speed.
    """
    ws = Workspace(spark, data_dir)
    rows = ws.model().rows()
    rec = similarity.recommend_rows(rows, rows.select("row_id"), n, ws.neighbour_index(), reach)
    return rec.select(F.col("qid").alias("query_row_id"), "rank", "row_id", "distance")


def recommend_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalogue tracks like each track that the update feed adds, before the next build.

    Answers come from the saved model: its means and scales, its rows and its neighbour index.
    """
    ws = Workspace(spark, data_dir)
    model = ws.model()
    added = (refresh.deciding_updates(ws.table("listing_updates")).where("action = 'upsert'")
             .join(ws.clean().select("track_id"), "track_id", "left_anti"))
    new = catalog.with_features(catalog.model_rows(added), model.scaler)
    return similarity.recommend_new(model.rows(), new.select("track_id", "track_name", "artist", "features"),
                                    ws.neighbour_index())
