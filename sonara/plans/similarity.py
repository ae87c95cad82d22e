"""Similarity search over the saved model: "which tracks are most like this one?"

Single queries scan the catalogue once; batches use the kNN join over the
saved neighbour index, where one is given.  The
search always covers the whole catalogue; clusters only decorate the output.
Per query, ``3n + 1`` neighbours are fetched, the query row and its own track
are removed, hits are deduplicated by track id and by (title, artist), and the
first ``n`` are ranked.  Where no track or song repeats in the whole catalogue, only the query row
can be removed, so a batch fetches ``n + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonara.functions.expressions import display_label, round_half_even
from sonara.operators.clean import keys_repeat
from sonara.operators.features import mean_vectors
from sonara.operators.neighbors import clean_hits, knn_join, nearest
from sonara.operators.ordering import with_position
from sonara.operators.partition_tree import NeighbourIndex
from sonara.operators.resolve import TextIndex, resolve_titles, substring_matches

RESULT_COLUMNS = ["rank", "track_name", "artist", "genre", "cluster", "cluster_name", "distance"]
DEFAULT_N = 10


class TitleNotFound(ValueError):
    pass


def resolve_one(catalog: DataFrame, title: str, title_col: str = "track_name") -> tuple[int, str, int]:
    """Resolve one title in a single scan: ``(row_id, tier, matches)``.

    Exact case-insensitive matches win over substring matches; within a tier
    the smallest row id wins.  Raises :class:`TitleNotFound`.
    """
    if title is None:
        raise TitleNotFound("a null title matches nothing")
    lt = F.lit(title).cast("string")
    ct = F.lower(F.col(title_col))
    hit = ct.contains(F.lower(lt))
    exact = ct == F.lower(lt)
    r = (catalog.where(hit)
         .agg(F.min(F.when(exact, F.col("row_id"))).alias("e_id"),
              F.count(F.when(exact, F.lit(1))).alias("e_n"),
              F.min("row_id").alias("s_id"), F.count(F.lit(1)).alias("s_n"))
         .collect()[0])
    if r["e_id"] is not None:
        return int(r["e_id"]), "exact", int(r["e_n"])
    if r["s_id"] is not None:
        return int(r["s_id"]), "substring", int(r["s_n"])
    raise TitleNotFound(f"title {title!r} not found in the catalogue")


def recommend_by_row(rows: DataFrame, row_id: int, n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` similar tracks for one model row; distance unrounded.

    ``rows`` is the model's catalogue joined to its vectors.  Raises
    ``ValueError`` when ``row_id`` is not a model row.
    """
    q = rows.where(F.col("row_id") == F.lit(int(row_id))).select("features").collect()
    if not q:
        raise ValueError(f"row_id {row_id} is not a row of the model")
    hits = nearest(rows.select("row_id", "features"), q[0]["features"], 3 * n + 1)
    hits = hits.select(F.lit(int(row_id)).cast("bigint").alias("qid"), "row_id", "distance")
    meta = rows.select("row_id", "track_id", "track_name", "artist")
    cleaned = clean_hits(hits, meta, group=("qid",), query_row="qid", n=n, bounded=True)
    extra = [c for c in ("track_name", "artist", "genre", "cluster", "cluster_name") if c in rows.columns]
    return (F.broadcast(cleaned.select("rank", "row_id", "distance"))
            .join(rows.select("row_id", *extra), "row_id")
            .select("rank", "row_id", *extra, "distance")
            .orderBy("rank"))


def present(result: DataFrame) -> DataFrame:
    """Result columns with the distance rounded to 4 places after ranking."""
    return result.select(*[round_half_even("distance", 4).alias("distance") if c == "distance" else F.col(c)
                           for c in RESULT_COLUMNS])


def recommend(rows: DataFrame, title: str, n: int = DEFAULT_N) -> DataFrame:
    """Top ``n`` similar tracks for a title (raises :class:`TitleNotFound`)."""
    row_id, _, _ = resolve_one(rows, title)
    return present(recommend_by_row(rows, row_id, n))


def neighbours(rows: DataFrame, queries: DataFrame, k: int, k_col: str | None = None,
               index: NeighbourIndex | None = None, reach: float = 1.0) -> DataFrame:
    """Exact k nearest model rows of each query row: ``(qid, rank, row_id, distance)``.

    ``index`` is a saved index of ``rows``; ``reach`` below 1 makes the search approximate.
    """
    q = queries.join(rows.select("row_id", "features"), "row_id")
    hits = knn_join(q, index or rows.select("row_id", "features"), k, k_col=k_col, reach=reach)
    return hits.withColumnRenamed("cid", "row_id")


def songs_repeat(rows: DataFrame) -> bool:
    """Whether two rows may share a track id or a title and artist."""
    return keys_repeat(rows, [("track_id",), ("track_name", "artist")])


def recommend_rows(rows: DataFrame, query_rows: DataFrame, n: int = DEFAULT_N,
                   index: NeighbourIndex | None = None, reach: float = 1.0) -> DataFrame:
    """``n`` recommendations for each query row id: ``(qid, rank, row_id, distance)``."""
    meta = rows.select("row_id", "track_id", "track_name", "artist")
    repeats = songs_repeat(meta)
    # An approximate search looks as far as its last hit, so it keeps its number of hits.
    k = 3 * n + 1 if repeats or reach < 1 else n + 1
    hits = neighbours(rows, query_rows.select("row_id").distinct(), k, index=index, reach=reach)
    return (clean_hits(hits.select("qid", "row_id", "distance"), meta, n=n, repeats=repeats)
            .select("qid", "rank", "row_id", "distance"))


def labels(rows: DataFrame) -> DataFrame:
    """Distinct 'title — artist' labels with their first row, unordered."""
    return (rows.where(F.col("track_name").isNotNull() & F.col("artist").isNotNull())
            .select(display_label("track_name", "artist").alias("label"), "row_id")
            .groupBy("label").agg(F.min("row_id").alias("row_id")))


def label_targets(rows: DataFrame) -> DataFrame:
    """Labels as search targets: ``tid`` (place in display order), ``ct`` (lower-cased), ``label, row_id``."""
    return with_position(labels(rows), "label").select(
        F.col("position").alias("tid"), F.lower("label").alias("ct"), "label", "row_id")


def answer_lists(rows: DataFrame, requests: DataFrame, index: TextIndex | None = None,
                 near: NeighbourIndex | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve title requests and search once per distinct ``(row, n)``.

    Returns the ``requests`` with ``n`` filled in and ``qrow``, the row that the title means
    (null if none), and the answers ``qrow, n, rank, row_id, distance``.
    """
    req = requests.withColumn("n", F.coalesce(F.col("n"), F.lit(DEFAULT_N)).cast("bigint"))
    resolved = resolve_titles(req.select("title"), rows, index=index)
    rq = req.join(resolved.select("title", F.col("row_id").alias("qrow")), "title", "left").persist()
    pairs = rq.where(F.col("qrow").isNotNull()).select("qrow", "n").distinct()
    meta = rows.select("row_id", "track_id", "track_name", "artist")
    repeats = songs_repeat(meta)
    wanted = F.greatest(F.col("n"), F.lit(0)) * (3 if repeats else 1) + 1
    fetch = (pairs.groupBy("qrow").agg(F.max(wanted).alias("k"))
             .withColumnRenamed("qrow", "row_id"))
    kmax = fetch.agg(F.max("k")).collect()[0][0] or 1
    hits = neighbours(rows, fetch, int(kmax), k_col="k", index=near)
    per_pair = (pairs.join(hits.withColumnRenamed("qid", "qrow"), "qrow")
                .where(F.col("rank") <= wanted)
                .select("qrow", "n", "row_id", "distance"))
    cleaned = clean_hits(per_pair, meta, group=("qrow", "n"), query_row="qrow", n=F.col("n"), repeats=repeats)
    return rq, cleaned.select("qrow", "n", "rank", "row_id", "distance")


def answer_requests(rows: DataFrame, requests: DataFrame, index: TextIndex | None = None,
                    near: NeighbourIndex | None = None) -> DataFrame:
    """Answer deduplicated title requests ``(request_id, title, n)``.

    Unknown or null titles give one ``not_found`` row; the batch never fails.
    Titles are resolved once per distinct text (through ``index`` when
    given) and the neighbour search runs once per distinct (row, n), over ``near`` when given.
    """
    rq, lists = answer_lists(rows, requests.select("request_id", "title", "n"), index, near)
    found = ["track_name", "artist", "genre", "cluster", "cluster_name"]
    detail = lists.join(rows.select("row_id", *found), "row_id")
    status = F.when(F.col("qrow").isNull(), "not_found").otherwise("ok")
    return rq.withColumn("status", status).join(detail, ["qrow", "n"], "left").select(
        "request_id", "status", "rank", "row_id", *found, "distance")


def answer_searches(rows: DataFrame, searches: DataFrame, index: TextIndex, n: int = DEFAULT_N,
                    near: NeighbourIndex | None = None) -> DataFrame:
    """Open the first label that each search matches and recommend ``n`` tracks for it.

    ``searches`` has ``search_id`` and ``text``, trimmed; ``index`` covers :func:`label_targets`.
    ``status`` is ``ok``, ``no_match`` or, for a null or empty text, ``blank``; the last two
    give one row without an answer.  Labels are looked up once per distinct text and
    neighbours once per label.
    """
    lower = searches.select("search_id", F.lower("text").alias("lt")).persist()
    texts = lower.where("lt <> ''").select("lt").distinct()
    first = substring_matches(texts, index).select("lt", F.col("first_id").alias("tid"))
    opened = first.join(index.targets.select("tid", "label", F.col("row_id").alias("qrow")), "tid").drop("tid").persist()
    picked = opened.select(F.col("qrow").alias("row_id")).distinct()
    lists = recommend_rows(rows, picked, n, near).withColumnRenamed("qid", "qrow")
    detail = lists.join(rows.select("row_id", "track_name", "artist", "genre"), "row_id")
    status = (F.when(F.coalesce("lt", F.lit("")) == "", "blank").when(F.col("label").isNull(), "no_match").otherwise("ok"))
    return (lower.join(opened, "lt", "left").withColumn("status", status).join(detail, "qrow", "left")
            .select("search_id", "status", "label", "rank", "row_id", "track_name", "artist", "genre", "distance"))


def profile_recommendations(rows: DataFrame, picks: DataFrame, key: str, n: int = DEFAULT_N,
                            near: NeighbourIndex | None = None) -> DataFrame:
    """``n`` tracks nearest the mean vector of each key's picks, its own picks left out.

    ``picks`` has ``key`` and ``row_id``, without repeats; picks that are no model rows do not
    count.  As many more neighbours are fetched as a key has picks, so enough are left.
    Returns ``key, rank, row_id, distance``; ``near`` is a saved index of ``rows``.
    """
    own = picks.join(rows.select("row_id", "features"), "row_id").persist()
    dims = len((rows.select("features").first() or [[]])[0])
    points = mean_vectors(own, [key], "features", dims).withColumn("k", F.col("rows") + n)
    hits = knn_join(points, near or rows.select("row_id", "features"), n, query_id=key, k_col="k", dims=dims)
    left = hits.select(F.col("qid").alias(key), F.col("cid").alias("row_id"), "distance").join(
        own.select(key, "row_id"), [key, "row_id"], "left_anti")
    order = Window.partitionBy(key).orderBy("distance", "row_id")
    return left.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n).select(
        key, "rank", "row_id", "distance")


def recommend_new(rows: DataFrame, new: DataFrame, index: NeighbourIndex, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` model rows nearest each track that is not in the model yet.

    ``new`` has ``track_id, track_name, artist`` and ``features`` on the model's scale.  A model
    row with the same title and artist is the same song and is left out; the model has at most
    one.  New tracks never recommend each other, so each one's rows stand on their own.
    """
    numbered = with_position(new, "track_id", name="qid").checkpoint()
    hits = knn_join(numbered.select("qid", "features"), index, n + 1, query_id="qid")
    song = numbered.select("qid", "track_id", F.col("track_name").alias("new_name"), F.col("artist").alias("new_artist"))
    found = (hits.select("qid", F.col("cid").alias("row_id"), "distance").join(song, "qid")
             .join(rows.select("row_id", "track_name", "artist", "genre"), "row_id")
             .where(~(F.col("track_name").eqNullSafe(F.col("new_name")) & F.col("artist").eqNullSafe(F.col("new_artist")))))
    order = Window.partitionBy("track_id").orderBy("distance", "row_id")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n).select(
        "track_id", "rank", "row_id", "track_name", "artist", "genre", "distance")


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs found in only one of two sets of lists ``track_id, similar_track_id, rank``."""
    pair = ["track_id", "similar_track_id"]
    both = old.withColumnRenamed("rank", "old_rank").join(new.withColumnRenamed("rank", "new_rank"), pair, "full_outer")
    return both.where("old_rank is null or new_rank is null").select(
        *pair, F.when(F.col("old_rank").isNull(), "add").otherwise("remove").alias("change"),
        F.coalesce("old_rank", "new_rank").alias("rank"))
