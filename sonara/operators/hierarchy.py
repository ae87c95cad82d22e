"""Ward hierarchical clustering by rounds of mutual nearest neighbours.

Ward linkage is reducible, so merging every pair of clusters that are each
other's nearest neighbour in one round gives the same tree as merging the
closest pair one at a time.  Each round is a Spark job over the current
clusters: blocks of (cluster chunk, cluster chunk) return each cluster's
nearest neighbour, never all pairs, and the mutual pairs merge.  The
cluster table is small by construction (a sample or micro-clusters, at most
a few thousand rows), so it is rebuilt between rounds, which also keeps the
lineage short.  Merge heights use
``sqrt(2 nA nB / (nA + nB)) * |centroid A - centroid B|``.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("size", T.LongType()),
                            T.StructField("centroid", T.ArrayType(T.DoubleType()))])
MERGE_SCHEMA = "step int, left_id long, right_id long, height double, size long"


def _nearest_fn(dims: int):
    def run(ipdf: pd.DataFrame, jpdf: pd.DataFrame) -> pd.DataFrame:
        cols = {"id": "int64", "nn": "int64", "d": "float64"}
        if ipdf.empty or jpdf.empty:
            return pd.DataFrame({k: pd.Series([], dtype=v) for k, v in cols.items()})
        Ci = np.vstack(ipdf["centroid"].to_numpy())
        Cj = np.vstack(jpdf["centroid_j"].to_numpy())
        ni = ipdf["size"].to_numpy(dtype=np.float64)
        nj = jpdf["size_j"].to_numpy(dtype=np.float64)
        idi = ipdf["id"].to_numpy()
        idj = jpdf["id_j"].to_numpy()
        diff = Ci[:, 0, None] - Cj[None, :, 0]
        d2 = diff * diff
        for d in range(1, dims):
            diff = Ci[:, d, None] - Cj[None, :, d]
            d2 += diff * diff
        w = np.sqrt(2.0 * ni[:, None] * nj[None, :] / (ni[:, None] + nj[None, :]))
        dist = w * np.sqrt(d2)
        dist[idi[:, None] == idj[None, :]] = np.inf
        # Least distance, ties to the smaller id.
        best = np.lexsort((np.broadcast_to(idj, dist.shape), dist), axis=1)[:, 0]
        out = pd.DataFrame({"id": idi, "nn": idj[best], "d": dist[np.arange(len(idi)), best]})
        return out[np.isfinite(out["d"])].astype(cols)
    return run


def _nearest_neighbours(nodes: DataFrame, n: int, dims: int, chunk_rows: int) -> DataFrame:
    chunks = max(1, math.ceil(n / chunk_rows))
    p = nodes.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    left = p.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).withColumnRenamed("chunk", "a")
    right = (p.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
             .withColumnRenamed("chunk", "b"))
    cols = ["a", "b", "id", "size", "centroid"]
    rcols = ["a", "b"] + [F.col(c).alias(c + "_j") for c in ("id", "size", "centroid")]
    cand = (left.select(*cols).groupBy("a", "b").cogroup(right.select(*rcols).groupBy("a", "b"))
            .applyInPandas(_nearest_fn(dims), "id long, nn long, d double"))
    return (cand.groupBy("id").agg(F.min(F.struct("d", "nn")).alias("m"))
            .select("id", F.col("m.nn").alias("nn"), F.col("m.d").alias("d")))


def ward(spark: SparkSession, leaves: DataFrame, *, id_col: str = "leaf", vec_col: str = "features",
         weight_col: str | None = None, chunk_rows: int = 512) -> DataFrame:
    """Ward merge tree of ``leaves`` (ids ``0..m-1``): ``(step, left_id, right_id, height, size)``.

    ``weight_col`` gives each leaf a size (micro-clusters); by default every
    leaf counts once.  Merge ``i`` in ascending height order (ties by the
    smaller left then right id, children always before parents) creates node
    ``m + i``.
    """
    size = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    first = leaves.select(F.col(id_col).cast("bigint").alias("id"), size.alias("size"),
                          F.col(vec_col).alias("centroid"))
    rows = [(r["id"], r["size"], list(r["centroid"])) for r in first.collect()]
    m = len(rows)
    dims = len(rows[0][2]) if rows else 0
    nodes = {i: (s, np.asarray(c, dtype=np.float64)) for i, s, c in rows}
    merges = []  # (temp_id, a, b, height, size)
    next_id = m
    while len(nodes) > 1:
        df = spark.createDataFrame([(i, s, c.tolist()) for i, (s, c) in nodes.items()], NODE_SCHEMA)
        nn = {r["id"]: (r["nn"], r["d"]) for r in _nearest_neighbours(df, len(nodes), dims, chunk_rows).collect()}
        pairs = sorted({(min(i, j), max(i, j)) for i, (j, _) in nn.items() if nn.get(j, (None,))[0] == i})
        for a, b in pairs:
            sa, ca = nodes.pop(a)
            sb, cb = nodes.pop(b)
            height = nn[a][1]
            new_size = sa + sb
            nodes[next_id] = (new_size, (sa * ca + sb * cb) / new_size)
            merges.append((next_id, a, b, height, new_size))
            next_id += 1
    return spark.createDataFrame(_number_merges(m, merges), MERGE_SCHEMA)


def _number_merges(m: int, merges: list[tuple]) -> list[tuple]:
    """Order merges by (height, left, right) with children first; assign final ids."""
    by_child: dict[int, list[int]] = {}
    for k, (_, a, b, _, _) in enumerate(merges):
        by_child.setdefault(a, []).append(k)
        by_child.setdefault(b, []).append(k)
    final: dict[int, int] = {i: i for i in range(m)}
    heap = []

    def push(k):
        tid, a, b, h, s = merges[k]
        fa, fb = sorted((final[a], final[b]))
        heapq.heappush(heap, (h, fa, fb, k))

    for k, (_, a, b, _, _) in enumerate(merges):
        if a < m and b < m:
            push(k)
    out = []
    while heap:
        h, fa, fb, k = heapq.heappop(heap)
        tid, _, _, _, s = merges[k]
        step = len(out)
        final[tid] = m + step
        out.append((step, fa, fb, float(h), int(s)))
        for parent in by_child.get(tid, []):
            _, a, b, _, _ = merges[parent]
            if a in final and b in final:
                push(parent)
    return out


def cut(spark: SparkSession, tree: DataFrame, leaves: int, k: int) -> tuple[DataFrame, float]:
    """Groups after applying all merges up to the k-th largest height.

    Returns ``(leaf, grp)`` rows, groups numbered by their smallest leaf,
    and the cut height.
    """
    merges = sorted((r["step"], r["left_id"], r["right_id"], r["height"]) for r in tree.collect())
    k = max(1, min(k, leaves))
    last = leaves - 1 - k
    parent = list(range(2 * leaves))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for step, a, b, _ in merges[:last + 1]:
        node = leaves + step
        parent[find(a)] = node
        parent[find(b)] = node
    height = merges[last][3] if 0 <= last < len(merges) else 0.0
    roots = {}
    groups = []
    for leaf in range(leaves):
        r = find(leaf)
        if r not in roots:
            roots[r] = len(roots)
        groups.append((leaf, roots[r]))
    return spark.createDataFrame(groups, "leaf long, grp int"), float(height)


def truncate(tree: DataFrame, leaves: int, p: int = 30) -> DataFrame:
    """The last ``p - 1`` merges with the sizes of both children."""
    sizes = tree.select((F.col("step") + F.lit(leaves)).alias("node"), F.col("size").alias("child_size"))
    top = tree.where(F.col("step") >= F.lit(max(0, leaves - p)))
    left = sizes.withColumnRenamed("node", "left_id").withColumnRenamed("child_size", "left_size")
    right = sizes.withColumnRenamed("node", "right_id").withColumnRenamed("child_size", "right_size")
    return (top.join(F.broadcast(left), "left_id", "left").join(F.broadcast(right), "right_id", "left")
            .select("step", "left_id", "right_id", "height", "size",
                    F.coalesce("left_size", F.lit(1)).cast("bigint").alias("left_size"),
                    F.coalesce("right_size", F.lit(1)).cast("bigint").alias("right_size"))
            .orderBy("step"))
