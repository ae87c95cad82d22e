"""Well-spread starting rows for k-means, drawn in proportion to their distance from earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonara.operators.kmeans import squared_distances
from sonara.operators.partition_tree import matrix


def uniform_draw(*parts) -> Column:
    """A repeatable number between 0 and 1, from the MD5 of the parts joined by colons."""
    digits = F.substring(F.md5(F.concat_ws(":", *(F.col(p).cast("string") if isinstance(p, str) else F.lit(str(p)) for p in parts))), 1, 12)
    return (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0 ** 48


def _with_weights(rows: DataFrame, id_col: str, vec_col: str, seeds: list[list[np.ndarray]]) -> DataFrame:
    """Add ``weights``: per restart the squared distance to its nearest seed, 1 without seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch[vec_col]) if len(batch) else np.zeros((0, 1))
            weights = np.ones((len(batch), len(seeds)))
            for restart, chosen in enumerate(seeds if len(batch) else []):
                if chosen:
                    weights[:, restart] = squared_distances(points, np.array(chosen)).min(1)
            lists = pa.ListArray.from_arrays(np.arange(0, weights.size + 1, len(seeds), dtype=np.int32), weights.ravel())
            yield pa.RecordBatch.from_arrays([batch[id_col], batch[vec_col], lists], [id_col, vec_col, "weights"])

    return rows.mapInArrow(run, f"{id_col} long, {vec_col} array<double>, weights array<double>")


def spread_seeds(data: DataFrame, k: int, restarts: int, seed: int = 42, id_col: str = "row_id",
                 vec_col: str = "features") -> list[tuple[int, int, int, float]]:
    """``restart, position, row id, inertia`` of up to ``k`` seed rows for each restart.

    A row's weight is its squared distance to the nearest earlier seed of the restart, or 1 for
    the first position.  The row with the least ``-ln(u) / weight`` is drawn, ``u`` being a
    uniform draw; so rows are drawn in proportion to their weight, whatever the partitioning.
    ``inertia`` is the sum of the weights that the seed leaves.  All restarts advance together:
    a pass over the rows sums the weights that the last seeds left and draws the next ones, one
    row per restart.  It is an aggregate without groups, so no rows are sorted or shuffled.
    """
    rows = data.select(F.col(id_col).cast("bigint"), F.col(vec_col).cast("array<double>")).persist(StorageLevel.MEMORY_AND_DISK)
    seeds: list[list[np.ndarray]] = [[] for _ in range(restarts)]
    out: list[tuple[int, int, int, float]] = []
    drawn: dict[int, int] = {}
    for position in range(k + 1):
        aims = []
        for restart in range(restarts):
            weight = F.col("weights")[restart]
            key = -F.log(uniform_draw(seed, restart, position, id_col)) / weight
            aims += [F.sum(weight), F.min(F.when(weight > 0, F.struct(key.alias("key"), id_col, vec_col)))
                     if position < k else F.lit(None)]
        found = _with_weights(rows, id_col, vec_col, seeds).agg(*(a.alias(f"a{i}") for i, a in enumerate(aims))).first()
        out += [(restart, position - 1, row, found[2 * restart]) for restart, row in drawn.items()]
        drawn = {}
        for restart, best in enumerate(found[1::2]):
            if best is not None:
                drawn[restart] = best[id_col]
                seeds[restart].append(np.array(best[vec_col]))
        if not drawn:
            break
    rows.unpersist()
    return out
