"""A saved partition tree for exact nearest-neighbour search.

Rows are cut in two at a median of their widest coordinate, again and again, until a leaf
holds about a block of rows.  Every node knows the box around its rows, so a search enters only
leaves whose box lies within the distance already reached.  The cuts are fitted on a
sample; boxes and row counts come from all rows, and so does the answer.

Node n has the children 2n and 2n + 1; the root is 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a leaf, sampled rows for each leaf, and the most leaves; a larger table gets
#: fuller leaves, which are searched in several blocks.
LEAF_ROWS = 1024
SAMPLE_PER_LEAF = 16
MOST_LEAVES = 2 ** 16

ROWS = "leaf int, cid long, cv array<double>"
NODES = "node int, axis int, cut double, low array<double>, high array<double>, rows long"


class Tree(NamedTuple):
    """All nodes as arrays; place 0 is unused."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    @property
    def depth(self) -> int:
        return int(math.log2(len(self.axis))) - 1


@dataclass
class NeighbourIndex:
    """``rows`` (``leaf, cid, cv``) and ``nodes``, the boxes of the tree."""

    rows: DataFrame
    nodes: DataFrame

    def tree(self) -> Tree | None:
        """The nodes for use in tasks, at most twice ``MOST_LEAVES``; None if there are no rows."""
        table = self.nodes.orderBy("node").toArrow()
        if not len(table):
            return None
        first = [np.zeros(1, int), np.zeros(1), None, None, np.zeros(1, int)]
        out = []
        for name, head in zip(("axis", "cut", "low", "high", "rows"), first):
            values = matrix(table[name]) if head is None else table[name].to_numpy()
            out.append(np.concatenate([np.zeros_like(values[:1]) if head is None else head, values]))
        return Tree(*out)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as matrix rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def finite(vector: str) -> Column:
    """Whether a vector can have neighbours: not null, and all components finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of every inner node; rows above the cut go to the second child."""
    axis, cut = np.zeros(2 ** depth, int), np.zeros(2 ** depth)
    held = {1: np.arange(len(sample))}
    for node in range(1, 2 ** depth):
        rows = held.pop(node)
        if len(rows):
            axis[node] = sample[rows].var(0).argmax()
            values = sample[rows, axis[node]]
            below = values[values < values.max()]
            cut[node] = min(np.median(values), below.max()) if len(below) else values[0]
        above = sample[rows, axis[node]] > cut[node]
        held[2 * node], held[2 * node + 1] = rows[~above], rows[above]
    return axis, cut


def descend(points: np.ndarray, axis: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The leaf of every point."""
    node = np.ones(len(points), int)
    for _ in range(depth):
        node = 2 * node + (points[np.arange(len(points)), axis[node]] > cut[node])
    return node


def build_index(candidates: DataFrame, id_col: str, vec_col: str, dims: int,
                leaf_rows: int = LEAF_ROWS) -> NeighbourIndex:
    """Index of all rows with a finite vector of ``dims`` components."""
    rows = candidates.select(F.col(id_col).cast("bigint").alias("cid"), F.col(vec_col).cast("array<double>").alias("cv")).where(
        finite("cv"))
    count = rows.count()
    depth = min(int(math.log2(MOST_LEAVES)), max(0, math.ceil(math.log2(max(1, count) / leaf_rows))))
    axis, cut = np.zeros(1, int), np.zeros(1)
    if depth:
        # A little more than wanted, as the number of sampled rows varies.
        share = min(1.0, 1.1 * SAMPLE_PER_LEAF * 2 ** depth / count)
        chosen = F.pmod(F.xxhash64("cid", F.lit(17)), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
        axis, cut = fit_cuts(matrix(rows.where(chosen).select("cv").toArrow()["cv"]).reshape(-1, dims), depth)

    def place(batches):
        for batch in batches:
            leaf = descend(matrix(batch["cv"]), axis, cut, depth) if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), batch["cid"], batch["cv"]], ["leaf", "cid", "cv"])

    placed = rows.mapInArrow(place, ROWS)
    return NeighbourIndex(placed, _nodes(candidates.sparkSession, placed, axis, cut, depth, dims))


def _nodes(spark: SparkSession, placed: DataFrame, axis: np.ndarray, cut: np.ndarray, depth: int, dims: int) -> DataFrame:
    """Boxes and row counts: of the leaves by one aggregate, of the others from their children."""
    value = [F.col("cv")[i] for i in range(dims)]
    leaves = placed.groupBy("leaf").agg(F.array(*map(F.min, value)).alias("low"), F.array(*map(F.max, value)).alias("high"),
                                        F.count(F.lit(1)).alias("rows")).toArrow()
    if not len(leaves):
        return spark.createDataFrame([], NODES)
    size = 2 ** (depth + 1)
    low, high, rows = np.full((size, dims), np.inf), np.full((size, dims), -np.inf), np.zeros(size, int)
    at = leaves["leaf"].to_numpy()
    low[at], high[at], rows[at] = matrix(leaves["low"]), matrix(leaves["high"]), leaves["rows"].to_numpy()
    for node in range(size // 2 - 1, 0, -1):
        both = slice(2 * node, 2 * node + 2)
        low[node], high[node], rows[node] = low[both].min(0), high[both].max(0), rows[both].sum()
    none = np.zeros(size - len(axis))
    table = pa.table({"node": pa.array(np.arange(1, size), pa.int32()), "axis": pa.array(np.r_[axis, none][1:].astype(np.int32)),
                      "cut": np.r_[cut, none][1:], "low": pa.array(list(low[1:])), "high": pa.array(list(high[1:])),
                      "rows": rows[1:]})
    return spark.createDataFrame(table, NODES)


def home(tree: Tree, points: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node around each point that has at least ``k`` rows, and its height above the leaves."""
    node, height = descend(points, tree.axis, tree.cut, tree.depth), np.zeros(len(points), int)
    while True:
        small = (tree.rows[node] < k) & (node > 1)
        if not small.any():
            return node, height
        node[small] //= 2
        height[small] += 1


def leaves_below(tree: Tree, node: np.ndarray, height: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the filled leaves below the node of each row."""
    width = 1 << height
    rows = np.repeat(np.arange(len(node)), width)
    leaf = np.repeat(node << height, width) + np.arange(len(rows)) - np.repeat(np.cumsum(width) - width, width)
    filled = tree.rows[leaf] > 0
    return rows[filled], leaf[filled]


def leaves_within(tree: Tree, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaves whose box is at most ``radius`` from each point."""
    rows, nodes = np.arange(len(points)), np.ones(len(points), int)
    for _ in range(tree.depth):
        rows, nodes = np.repeat(rows, 2), np.c_[2 * nodes, 2 * nodes + 1].ravel()
        filled = tree.rows[nodes] > 0
        rows, nodes = rows[filled], nodes[filled]
        gap = np.maximum(0, np.maximum(tree.low[nodes] - points[rows], points[rows] - tree.high[nodes]))
        near = np.sqrt((gap * gap).sum(1)) <= radius[rows]
        rows, nodes = rows[near], nodes[near]
    return rows, nodes
