"""Exact Euclidean nearest-neighbour search and result cleanup.

Two entry points:

* :func:`nearest` for one query vector: a scan that computes the distance in
  generated code and keeps a top-k per partition (``TakeOrderedAndProject``),
  so only k rows per partition are shuffled.
* :func:`knn_join` for many queries: a block join along a partition tree
  (:mod:`sonara.operators.partition_tree`).  A query first searches the region around it, which
  bounds its k-th distance, and then only the regions whose box lies within that bound; inside a
  region the same holds for its leaves.
  Every group of the join holds a bounded number of queries and candidates, however
  skewed the data, and returns only its per-query top-k, never all pairs.  The
  result is exact: ties are broken by the smaller candidate id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonara.functions.expressions import euclidean
from sonara.operators.clean import keys_repeat
from sonara.operators.partition_tree import (LEAF_ROWS, NeighbourIndex, Tree, build_index, finite, home, leaves_below,
                                             leaves_within, matrix)
from sonara.session import ensure_checkpoint_dir

#: Leaves of a region at most, and the least depth of regions in the tree, so that small tables keep all cores busy.
REGION_LEAVES, LEAST_DEPTH = 64, 5


def nearest(candidates: DataFrame, query: Sequence[float], k: int, id_col: str = "row_id",
            vec_col: str = "features") -> DataFrame:
    """The k candidates nearest one query vector: ``(rank, id, distance)``.

    The query values are literals, so the distance is plain generated code.
    Ties are broken by the smaller id.
    """
    q = [F.lit(float(v)) for v in query]
    items = [F.col(vec_col).getItem(i) for i in range(len(query))]
    top = (candidates.select(F.col(id_col), euclidean(items, q).alias("distance"))
           .orderBy("distance", id_col).limit(k))
    w = Window.orderBy("distance", id_col)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), id_col, "distance")


def _near(own: np.ndarray, q: np.ndarray, k: np.ndarray, bound: np.ndarray, ids: np.ndarray, points: np.ndarray,
          exclude_self: bool) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The points within each query's bound, or at least its top-k: row numbers of the queries, ids and distances.

    One matrix product finds the pairs that may be near enough, and only these are measured by
    squared differences added left to right, as the SQL form does.
    """
    norms, found = (points * points).sum(1), []
    right = np.vstack([points.T, norms, np.ones(len(points))])
    width = max(1, 2 ** 18 // len(points))
    for start in range(0, len(q), width):
        a, most, limit = q[start:start + width], k[start:start + width], bound[start:start + width] ** 2
        squares = (a * a).sum(1)
        left = np.c_[-2 * a, np.ones(len(a)), squares]
        last, unbound = int(min(most.max() + exclude_self, len(ids))), np.isinf(limit)
        if last < len(ids) and unbound.any():
            limit[unbound] = np.partition(left[unbound] @ right, last - 1, axis=1)[:, last - 1]
        left[:, -1] -= limit + 1e-12 * (squares + norms.max()) + 1e-9 * np.where(np.isinf(limit), 0, np.abs(limit))
        rows, cols = np.nonzero(left @ right <= 0)
        d = np.zeros(len(rows))
        for j in range(a.shape[1]):
            step = a[rows, j] - points[cols, j]
            d += step * step
        d, c, rows = np.sqrt(d), ids[cols], rows + start
        near = d <= bound[rows]
        if exclude_self:
            near &= own[rows] != c
        hits = rows[near], c[near], d[near]
        # Many equal points would pile up.
        found.append(_first_hits(*hits, k) if len(hits[0]) > 4 * most.sum() else hits)
    return found


def _first_hits(rows: np.ndarray, c: np.ndarray, d: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest hits of each row, in order."""
    order = np.lexsort((c, d, rows))
    rows, c, d = rows[order], c[order], d[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < k[rows]
    return rows[keep], c[keep], d[keep]


def _region_search(exclude_self: bool, chunk: int = 4096, piece: int = 2 * LEAF_ROWS):
    """Search of one region's queries among its candidates, leaf by leaf.

    A query searches the leaves nearest to it, which bounds its k-th distance, and then only
    the leaves that begin within that bound.  Yields, for some queries at a time, their ids, copies and k, and
    the hits as row numbers of the queries, ids and distances.  With ``rough`` one leaf is enough
    if it holds k hits.
    """

    def run(queries: pa.Table, candidates: pa.Table, rough: bool = False):
        if not len(queries) or not len(candidates):
            return
        leaf = np.sort(candidates["leaf"].to_numpy())
        order = np.argsort(candidates["leaf"].to_numpy(), kind="stable")
        ids, points = candidates["cid"].to_numpy()[order], matrix(candidates["cv"])[order]
        # A leaf of many equal rows is searched in pieces.
        starts = np.flatnonzero((np.arange(len(leaf)) - np.searchsorted(leaf, leaf)) % piece == 0)
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        leaves = [slice(a, b) for a, b in zip(starts, np.r_[starts[1:], len(ids)])]
        columns = queries["qid"].to_numpy(), matrix(queries["qv"]), queries["k"].to_numpy(), queries["bound"].to_numpy()
        copies = np.ones(len(queries), int)
        if len(np.unique(columns[0])) < len(queries):
            # A query that is asked several times is searched once.
            _, at, copies = np.unique(np.c_[columns[0], columns[2], columns[1].view(np.int64)], axis=0, return_index=True,
                                      return_counts=True)
            columns = tuple(c[at] for c in columns)
        for start in range(0, len(copies), chunk):
            own, q, k, bound = (c[start:start + chunk] for c in columns)
            gap = np.zeros((len(q), len(leaves)))
            for j in range(q.shape[1]):
                step = np.maximum(0, np.maximum(low[:, j] - q[:, j, None], q[:, j, None] - high[:, j]))
                gap += step * step
            gap, found = np.sqrt(gap), [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]

            def enter(chosen: np.ndarray) -> None:
                # A little wider, so that rounding cannot hide a tie on the side of a box.
                chosen &= gap <= (bound * (1 + 1e-9) + 1e-12 * np.abs(q).max(1))[:, None]
                for n in np.flatnonzero(chosen.any(0)):
                    rows = np.flatnonzero(chosen[:, n])
                    found.extend((rows[at], c, d) for at, c, d in _near(
                        own[rows], q[rows], k[rows], bound[rows], ids[leaves[n]], points[leaves[n]], exclude_self))

            place = 0 if rough else min(3, len(leaves) - 1)
            early = gap <= np.partition(gap, place, axis=1)[:, place, None]
            enter(early.copy())
            rows, c, d = _first_hits(*map(np.concatenate, zip(*found)), k)
            found = [(rows, c, d)]
            last = np.zeros(len(q))
            np.maximum.at(last, rows, d)
            bound = np.where(np.bincount(rows, minlength=len(q)) >= k, np.minimum(bound, last), bound)
            enter(~early & np.isinf(bound)[:, None] if rough else ~early)
            yield own, copies[start:start + chunk], k, *_first_hits(*map(np.concatenate, zip(*found)), k)

    return run


def knn_join(queries: DataFrame, candidates: DataFrame | NeighbourIndex, k: int, *, query_id: str = "row_id",
             cand_id: str = "row_id", vec_col: str = "features", dims: int | None = None,
             k_col: str | None = None, exclude_self: bool = False, block_rows: int = LEAF_ROWS,
             query_rows: int = 2 ** 15, reach: float = 1.0) -> DataFrame:
    """Exact k nearest candidates of every query: ``(qid, rank, cid, distance)``.

    ``queries`` has ``query_id`` and ``vec_col``; ``candidates`` has
    ``cand_id`` and ``vec_col`` (arrays of equal length), or is a saved index of them.
    Vectors that are null or hold null or non-finite components have no neighbours and are none.
    ``k_col`` names a per-query k, of any size.  With
    ``exclude_self`` a candidate never matches a query of the same id.

    ``reach`` below 1 makes the search approximate: regions further away than this share of the
    distance reached at first are left out.

    The result is computed when it is read; only the queries and their bounds are kept.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    empty = spark.createDataFrame([], "qid long, rank long, cid long, distance double")
    held = []
    if isinstance(candidates, NeighbourIndex):
        index = candidates
    else:
        if dims is None:
            first = candidates.select(vec_col).where(F.col(vec_col).isNotNull()).first()
            if first is None:
                return empty
            dims = len(first[0])
        index = build_index(candidates, cand_id, vec_col, dims, block_rows)
        held.append(index.rows.persist())
    tree = index.tree()
    if tree is None:
        for df in held:
            df.unpersist()
        return empty
    total = int(tree.rows[1])
    wanted = F.least((F.col(k_col) if k_col else F.lit(int(k))).cast("bigint"), F.lit(total))
    q = queries.select(F.col(query_id).cast("bigint").alias("qid"), F.col(vec_col).cast("array<double>").alias("qv"),
                       wanted.alias("k")).where(finite("qv") & (F.col("k") > 0)).persist()
    held.append(q)
    # Queries travel once to each region of many leaves, and only there to its leaves.
    region_rows = REGION_LEAVES * block_rows
    depth = min(tree.depth, max(LEAST_DEPTH, math.ceil(math.log2(total / region_rows))))
    below = tree.depth - depth
    top = Tree(*(values[:2 ** (depth + 1)] for values in tree))
    # Regions that are much fuller than others are searched in several blocks.
    full = [(int(n), math.ceil(int(top.rows[n]) / region_rows)) for n in np.nonzero(top.rows > 2 * region_rows)[0]
            if n >= 2 ** depth]
    blocks = spark.createDataFrame(full, "region int, blocks int")
    run = _region_search(exclude_self)

    def aims(batches):
        """Parts of the queries with the regions to search: around the query, and all others within its bound."""
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                points, need = matrix(part["qv"]), part["k"].to_numpy() + int(exclude_self)
                node, height = home(top, points, need)
                rows, region = leaves_below(top, node, height)
                bound = np.full(len(part), np.inf)
                if "bound" in part.schema.names:
                    bound = part["bound"].to_numpy()
                    # A little wider, so that rounding cannot hide a tie on the side of a box.
                    more, further = leaves_within(top, points, bound * reach * (1 + 1e-9) + 1e-12 * np.abs(points).max(1))
                    other = further >> height[more] != node[more]
                    rows, region = np.r_[rows, more[other]], np.r_[region, further[other]]
                yield part, rows, region, bound

    def route(batches):
        for part, rows, region, bound in aims(batches):
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(region, pa.int32()), *(part[c].take(taken) for c in ("qid", "qv", "k")), pa.array(bound[rows])],
                ["region", "qid", "qv", "k", "bound"])

    def count(batches):
        asked = np.zeros(len(top.rows), int)
        for _, _, region, _ in aims(batches):
            np.add.at(asked, region, 1)
        region = np.flatnonzero(asked)
        yield pa.RecordBatch.from_arrays([pa.array(region, pa.int32()), pa.array(asked[region])], ["region", "queries"])

    def search(asked: DataFrame, answer, schema: str) -> DataFrame:
        """``answer`` for each block of a region; a block has a bounded number of rows on both sides.

        Copies of queries are only shuffled and not kept: the regions are found
        once to count them and once more to send them.
        """
        routed = asked.mapInArrow(route, "region int, qid long, qv array<double>, k long, bound double")
        load = asked.mapInArrow(count, "region int, queries long")
        load = load.groupBy("region").agg(F.ceil(F.sum("queries") / query_rows).cast("int").alias("chunks"))
        plan = F.broadcast(load.join(F.broadcast(blocks), "region", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))))
        left = (routed.join(plan, "region").withColumn("chunk", F.pmod(F.xxhash64("qid"), "chunks").cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        right = (index.rows.withColumn("region", F.shiftright("leaf", below)).join(plan, "region")
                 .withColumn("block", F.pmod(F.xxhash64("cid"), "blocks").cast("int"))
                 .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
        keys = ["region", "block", "chunk"]
        return (left.select(*keys, "qid", "qv", "k", "bound").groupBy(*keys)
                .cogroup(right.select(*keys, "leaf", "cid", "cv").groupBy(*keys))
                .applyInArrow(lambda a, b: answer(a, b), schema))

    def reached(asked: pa.Table, among: pa.Table) -> pa.Table:
        """How many hits each query has near it in a block, up to k, and how far the last one is."""
        parts = [pa.table({"qid": pa.array([], pa.int64()), "hits": pa.array([], pa.int64()), "last": pa.array([], pa.float64())})]
        for own, _, _, rows, _, d in run(asked, among, rough=True):
            last = np.zeros(len(own))
            np.maximum.at(last, rows, d)
            parts.append(pa.table({"qid": own, "hits": np.bincount(rows, minlength=len(own)), "last": last}))
        return pa.concat_tables(parts)

    def lists(asked: pa.Table, among: pa.Table) -> pa.Table:
        """The hits of each query in a block as one row."""
        schema = pa.schema([("qid", pa.int64()), ("copies", pa.int64()), ("k", pa.int64()),
                            ("cid", pa.list_(pa.int64())), ("distance", pa.list_(pa.float64()))])
        parts = [schema.empty_table()]
        for own, copies, k, rows, c, d in run(asked, among):
            some, starts = np.unique(rows, return_index=True)
            ends = pa.array(np.r_[starts, len(rows)].astype(np.int32))
            parts.append(pa.table([*(pa.array(x[some]) for x in (own, copies, k)), pa.ListArray.from_arrays(ends, pa.array(c)),
                                   pa.ListArray.from_arrays(ends, pa.array(d))], schema=schema))
        return pa.concat_tables(parts)

    near = search(q, reached, "qid long, hits long, last double").groupBy("qid").agg(
        F.sum("hits").alias("hits"), F.max("last").alias("last"))
    bound = F.when(F.col("hits") >= F.col("k"), F.col("last")).otherwise(F.lit(float("inf")))
    bounded = q.join(near, "qid", "left").select("qid", "qv", "k", bound.alias("bound")).checkpoint()
    for df in held:
        df.unpersist()
    pair = F.zip_with("distance", "cid", lambda d, c: F.struct(d.alias("distance"), c.alias("cid")))
    found = (search(bounded, lists, "qid long, copies long, k long, cid array<long>, distance array<double>")
             .repartition("qid")
             .groupBy("qid").agg(F.max("k").cast("int").alias("k"), F.max("copies").alias("copies"),
                                F.flatten(F.collect_list(pair)).alias("hits"))
             .select("qid", F.slice(F.sort_array("hits"), F.lit(1), F.col("k")).alias("hits"),
                     F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return (found.select("qid", F.posexplode("hits").alias("place", "hit"))
            .select("qid", (F.col("place") + 1).cast("bigint").alias("rank"), "hit.cid", "hit.distance"))


def clean_hits(hits: DataFrame, meta: DataFrame, *, group: Sequence[str] = ("qid",),
               query_row: str = "qid", id_col: str = "row_id",
               key_sets: Sequence[Sequence[str]] = (("track_id",), ("track_name", "artist")),
               drop_key: str = "track_id", n: int | Column = 10, bounded: bool = False,
               repeats: bool | None = None) -> DataFrame:
    """Remove the query and its own track, dedup hits, keep the first ``n``.

    ``bounded`` marks ``hits`` as small by construction (one query's top-k),
    so it is broadcast to the metadata joins.

    ``hits``: ``group`` columns (which include ``query_row``), ``id_col`` and
    ``distance``; ``meta``: ``id_col`` plus the key columns.  Per group, a hit
    is dropped when it is the query row or shares the query's ``drop_key``;
    then the nearest hit per each key set is kept in turn (nulls equal), and
    ranks are renumbered ``1..n`` by ``(distance, id)``.  A group has each hit once.

    If all rows of ``meta`` differ in every key set, as those of a clean catalogue do, only the query
    itself can be removed, and the keys are not brought to the hits.  ``repeats`` tells whether keys repeat, if
    that is known.
    """
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    nearest_first = Window.partitionBy(*group).orderBy("distance", id_col)
    if repeats is None:
        repeats = bounded or keys_repeat(meta, [*key_sets, (drop_key,)])
    if not repeats:
        return (hits.where(F.col(id_col) != F.col(query_row))
                .withColumn("rank", F.row_number().over(nearest_first).cast("bigint")).where(F.col("rank") <= n_col))
    keys = sorted({k for ks in key_sets for k in ks} | {drop_key})
    m = meta.select(id_col, *keys)
    qm = meta.select(F.col(id_col).alias(query_row), F.col(drop_key).alias("_qkey"))
    if bounded:
        # A single query's hits (at most 3n + 1 rows) are broadcast to the
        # catalogue scan instead of shuffling the catalogue to them.
        h = F.broadcast(F.broadcast(hits).join(m, id_col)).join(qm, query_row)
    else:
        h = hits.join(m, id_col).join(qm, query_row)
    h = (h.where((F.col(id_col) != F.col(query_row))
                & ~F.col(drop_key).eqNullSafe(F.col("_qkey")))
         .drop("_qkey"))
    for ks in key_sets:
        w = Window.partitionBy(*group, *ks).orderBy("distance", id_col)
        h = h.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return (h.withColumn("rank", F.row_number().over(nearest_first).cast("bigint"))
            .where(F.col("rank") <= n_col).select(*hits.columns, "rank"))
