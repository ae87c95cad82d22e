"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Smallest node reachable from each node of ``edges(u long, v long)``.

    Returns ``node, component`` for every node that has an edge to another node.
    Each step links a node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones; the number of steps grows with the logarithm
    of the longest path.  All work is grouped minima and equi-joins, so a node
    with very many neighbours is reduced on the map side and its join partition
    can be split.  No edges give an empty table; loops and repeated edges do no harm.
    """
    current = scratch.keep(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(), f"{name}-0")
    seen, step = _fingerprint(current), 0
    while seen[0]:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))))
        step += 1
        after = scratch.keep(small.distinct(), f"{name}-{step}")
        now = _fingerprint(after)
        scratch.drop(f"{name}-{step - 1}")
        current = after
        if now == seen:
            break
        seen = now
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
