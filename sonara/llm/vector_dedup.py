"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the vectors in two at the median of a random projection, again and again.
Vectors close to a cut go to both sides (spill), so that similar ones are seldom parted, and
several trees make up for what one of them parts.  Only vectors that share a leaf are
compared, with exact cosines; linked vectors are then united into groups.

A vector is sent once to each region that it reaches.  A region is a node some cuts above the
leaves; its task makes these last cuts itself, so that their wide overlap costs no shuffle.

The trees are fitted on a bounded sample.  A group of very many near vectors cannot be cut, so
its leaf is dealt out to tasks in pairs of blocks.  The links of such a group are counted where
they are found, and only as many of them are passed on as hold the group together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.components import connected_components
from sonara.llm.scratch import Scratch

TREES = 2
#: Half-width of the overlap at a cut between regions and at one within them, in standard
#: deviations of the projected difference of two vectors whose cosine is just the threshold.
SPILLS = (0.35, 0.6)
#: Vectors that are compared with each other at once, and usual size of a leaf.
LEAF = 1_000
TASK = 2_000
#: Cuts within a region, and the most numbers that its vectors may hold before cuts are left out.
INNER = 5
REGION_VALUES = 8_000_000
#: Places tried for a cut, as shares of the vectors below it.
CUTS = (0.5, 0.3, 0.7, 0.15, 0.85)
#: Usual size of the sample for fitting the trees; every vector is routed and compared.
SAMPLE = 50_000


class Top(NamedTuple):
    """All trees: node n of a tree has the children 2n + 1 and 2n + 2."""

    depth: int
    inner: int  # how many of the cuts, the last ones, lie within a region
    directions: np.ndarray  # tree, node, dimension
    cuts: np.ndarray  # tree, node


def margins(top: Top, cosine: float) -> np.ndarray:
    """Half-width of the overlap at each level of cuts."""
    spills = np.repeat(SPILLS, (top.depth - top.inner, top.inner))
    return spills * np.sqrt((2 - 2 * cosine) / top.directions.shape[2])


def fit_top(sample: np.ndarray, depth: int, cosine: float, seed: int = 1) -> Top:
    """Random directions and cuts from a sample of unit vectors.

    A cut must not have too many vectors close to it, as these go to both sides.  Where each
    place would tear a dense group, all vectors stay on the low side.
    """
    dimensions = sample.shape[1]
    spill = max(SPILLS) * np.sqrt((2 - 2 * cosine) / dimensions)
    rng = np.random.default_rng(seed)
    nodes = 2 ** depth - 1
    directions = rng.normal(size=(TREES, nodes, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros((TREES, nodes))
    for tree in range(TREES):
        held = {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = held.pop(node)
            place = sample[rows] @ directions[tree, node]
            cuts[tree, node] = np.inf
            for share in CUTS if len(rows) else ():
                cut = np.quantile(place, share)
                if (np.abs(place - cut) <= spill).mean() <= 0.6 * min(share, 1 - share):
                    cuts[tree, node] = cut
                    break
            held[2 * node + 1], held[2 * node + 2] = rows[place <= cuts[tree, node]], rows[place > cuts[tree, node]]
    inner = min(INNER, depth // 2, max(0, int(np.log2(REGION_VALUES / (TASK * dimensions)))))
    return Top(depth, inner, directions, cuts)


def route(units: np.ndarray, top: Top, tree: int, spills: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaves they reach; a row near a cut reaches several."""
    rows, nodes = np.arange(len(units)), np.zeros(len(units), int)
    places = units @ top.directions[tree].T - top.cuts[tree]
    for spill in spills:
        place = places[rows, nodes]
        low, high = place <= spill, place > -spill
        rows, nodes = np.r_[rows[low], rows[high]], np.r_[2 * nodes[low] + 1, 2 * nodes[high] + 2]
    return rows, nodes


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges that connect what the matrix ``linked`` connects: row to row, and column to row."""
    label = np.arange(len(linked))
    while True:
        across = np.where(linked, label[:, None], len(linked)).min(0)
        lower = np.minimum(label, np.where(linked, across, len(linked)).min(1))
        if (lower == label).all():
            return np.arange(len(linked)), label, np.arange(linked.shape[1]), across
        label = lower


def share_leaf(a: np.ndarray, b: np.ndarray, before: int) -> np.ndarray:
    """Whether rows of ``a`` and ``b``, which list leaves, have one in common that is below ``before``."""
    common = np.intersect1d(a, b)
    common = common[(common >= 0) & (common < before)]
    if not len(common):
        return np.zeros((len(a), len(b)), bool)

    def holds(leaves: np.ndarray) -> np.ndarray:
        place = np.searchsorted(common, leaves).clip(max=len(common) - 1)
        out = np.zeros((len(leaves), len(common)), np.float32)
        row, column = np.nonzero(common[place] == leaves)
        out[row, place[row, column]] = 1
        return out
    return holds(a) @ holds(b).T > 0


def _matrix(column: pa.ChunkedArray | pa.Array, fill: float = 0.0) -> np.ndarray:
    """Lists as matrix rows; shorter ones get ``fill`` at the end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), int(sizes.max(initial=1))), fill, values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors as matrix rows; shorter vectors get zeros at the end."""
    out = _matrix(column).astype(float)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``u, v, links`` of ``id, copies, embedding``.

    Rows with ``v`` are edges that connect all linked vectors.  The others add ``links``, copies
    counted, to those of ``u``.  Two vectors may share several leaves; the first one counts.
    """
    count = vectors.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count) / TASK))))
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(count)) < SAMPLE).select("embedding")
    sample = drawn.toArrow()["embedding"] if depth else None
    top = fit_top(_unit_vectors(sample), min(depth, int(np.log2(max(16, len(sample)) / 16))), cosine) if depth else None

    def leaves_of(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, ascending, and the leaves that they reach in all trees."""
        if not top or not len(units):
            return np.arange(len(units)), np.zeros(len(units), int)
        fitted = np.zeros((len(units), top.directions.shape[2]))
        shared = min(fitted.shape[1], units.shape[1])
        fitted[:, :shared] = units[:, :shared]
        rows, leaves = [], []
        for a in range(0, len(units), LEAF):
            for tree in range(TREES):
                reached, nodes = route(fitted[a:a + LEAF], top, tree, margins(top, cosine))
                rows.append(reached + a)
                leaves.append((tree << top.depth + 1) + nodes)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]

    def region_of(leaves: np.ndarray) -> np.ndarray:
        if not top:
            return leaves
        tree, node = leaves >> top.depth + 1, leaves & (2 << top.depth) - 1
        return (tree << top.depth + 1) + (node + 1 >> top.inner) - 1

    def regions_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, ascending, and the regions that they reach, each once."""
        rows, leaves = leaves_of(_unit_vectors(batch["embedding"]))
        both = np.unique(rows.astype(np.int64) << 32 | region_of(leaves))
        return both >> 32, both & 0xFFFFFFFF

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, regions = regions_of(batch)
            keys, n = np.unique(np.c_[regions, batch["size"].to_numpy()[rows]], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0], pa.int32()), pa.array(keys[:, 1], pa.int32()),
                                              pa.array(n, pa.int64())], ["region", "size", "n"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, regions = regions_of(batch)
            for a in range(0, len(rows), 10_000):
                part = pa.array(rows[a:a + 10_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(regions[a:a + 10_000], pa.int32()), *(batch[c].take(part) for c in (
                        "size", "id", "copies", "embedding"))], ["region", "size", "id", "copies", "embedding"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        region, _, low, high = (k.as_py() for k in key)
        units = _unit_vectors(table["embedding"])
        single = units.astype(np.float32)
        surely_below = cosine - 2e-7 * units.shape[1]  # whatever single precision rounds away
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        rows, reached = leaves_of(units)
        sizes = np.bincount(rows, minlength=len(ids))
        leaves = np.full((len(ids), int(sizes.max(initial=1))), -1)
        leaves[np.arange(leaves.shape[1]) < sizes[:, None]] = reached
        links, edges = np.zeros(len(ids), np.int64), [np.zeros((0, 2), np.int64)]
        for leaf in np.unique(reached[region_of(reached) == region]):
            held = rows[reached == leaf]
            left, right = held[block[held] == low], held[block[held] == high]
            for a in range(0, len(left), LEAF):
                for b in range(a if low == high else 0, len(right), LEAF):
                    i, j = left[a:a + LEAF], right[b:b + LEAF]
                    near = single[i] @ single[j].T >= surely_below
                    if low == high and a == b:
                        near = np.triu(near, 1)
                    if not near.any():
                        continue
                    some, others = near.any(1), near.any(0)
                    i, j, near = i[some], j[others], near[some][:, others]
                    linked = near & (units[i] @ units[j].T >= cosine)
                    r, r_to, c, c_to = spanning_links(linked)
                    edges += [np.c_[ids[i[r]], ids[i[r_to]]], np.c_[ids[j[c]], ids[i[c_to]]]]
                    first = linked & ~share_leaf(leaves[i], leaves[j], leaf)
                    links[i] += first @ copies[j]
                    links[j] += copies[i] @ first
                edges = [np.unique(np.concatenate(edges), axis=0)]
        pairs = np.unique(np.concatenate(edges), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        counted = links > 0
        return pa.table({
            "u": np.r_[pairs[:, 0], ids[counted]],
            "v": pa.chunked_array([pa.array(pairs[:, 1], pa.int64()), pa.nulls(int(counted.sum()), pa.int64())]),
            "links": np.r_[np.zeros(len(pairs), np.int64), links[counted]]})

    sized = vectors.select(F.size("embedding").alias("size"), "id", "copies", "embedding")
    room = 2 * TASK << (top.inner if top else 0)
    large = F.broadcast(sized.mapInArrow(measure, "region int, size int, n long").groupBy("region", "size").agg(
        F.ceil(F.sum("n") / room).cast("int").alias("blocks")).where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    numbers = vectors.schema["embedding"].dataType.simpleString()
    dealt = (sized.mapInArrow(deal, f"region int, size int, id long, copies long, embedding {numbers}")
             .join(large, ["region", "size"], "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks"))
    return (dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .groupBy("region", "size", "low", "high").applyInArrow(compare, "u long, v long, links long"))


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Near-duplicate groups of ``vec_id, embedding``; other columns are ignored.

    Returns ``vec_id, n_links, component_id, kept`` per row: how many other vectors are
    linked with it, the smallest ``vec_id`` reachable by links, and whether that is itself.
    All links found have a cosine of at least ``cosine`` in double precision; a few may be
    missed.  Vectors that are null, empty, zero, or hold null or non-finite components link
    with nothing, nor do vectors of different length.  Equal vectors always link.
    """
    scratch = Scratch(vectors.sparkSession, "vector-dedup")
    number = F.col("embedding")
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        number = number.cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", number.alias("embedding"))
    # Equal vectors are compared once; 128 bits name them.
    rows = rows.withColumn("a", F.when(usable, F.xxhash64("embedding"))).withColumn(
        "b", F.when(usable, F.xxhash64(F.reverse("embedding"), F.lit(1))))
    classes = scratch.keep(rows.where("a is not null").groupBy("a", "b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "classes")
    linked = scratch.keep(_links(classes.select("id", "copies", "embedding"), cosine), "links")
    links = linked.where("v is null").groupBy(F.col("u").alias("id")).agg(F.sum("links").alias("links"))
    pairs = linked.where("v is not null").select("u", "v")
    groups = connected_components(pairs, scratch).withColumnRenamed("node", "id")
    found = classes.drop("embedding").join(links, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return rows.select("vec_id", "a", "b").join(found, ["a", "b"], "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, cosine 0.95 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
