"""Deterministic k-means (Lloyd) for many fits at once.

Each iteration is one pass over the data: every partition assigns its rows to
the nearest centroid of every active fit (numpy over Arrow batches) and emits
per-(fit, cluster) counts and coordinate sums; Spark adds those partial sums
in a small aggregate, and the new centroids (k x d values per fit) return to
the driver.  Rows are kept in small blocks of near ones with their box and sums, so a
block that lies wholly nearest to one centroid is added as one.  Only model-sized state leaves the executors, the row data is
read at most once per pass, and any number of fits (restarts, values of k) advance
together, which is how a whole elbow sweep runs in one pass per iteration.

Centroids soon move little, and only rows about as near to a second centroid can then change
their cluster.  These rows are kept apart for each fit, the others as sums, until the centroids
have moved further than was allowed for.  The result is that of full passes.

Seeding is by hash order (:func:`sonara.functions.expressions.hash_order_key`),
so results do not depend on partitioning.  Assignment ties go to the smaller
cluster id; an empty cluster keeps its centroid.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonara.functions.expressions import hash_order_key
from sonara.operators.partition_tree import descend, fit_cuts, matrix


#: Checksums of a cluster's rows are kept modulo this number.
MARKS = 2**40
#: Rows that are cut into blocks together, and about the rows of a block.
CHUNK_ROWS, BLOCK_ROWS = 2**16, 64
#: The update before which rows that can still change their cluster are first kept apart, and how much later it is done again.
FIRST_SPLIT, NEXT_SPLIT = 5, 1.5


@dataclass
class Fit:
    """One k-means run: its id, seed centroids and (after fitting) results."""

    fit_id: int
    centroids: np.ndarray
    seed_ids: list[int] = field(default_factory=list)
    updates: int = 0
    converged: bool = False


def _spread(df: DataFrame, vec_col: str, dims: int, *keep: str) -> DataFrame:
    """Vector elements as plain double columns, which Arrow hands to numpy without copying per row."""
    return df.select(*keep, *[F.col(vec_col).getItem(i).alias(f"_x{i}") for i in range(dims)])


def _vectors(pdf: pd.DataFrame, vec_col: str) -> np.ndarray:
    dims = sum(1 for c in pdf.columns if c.startswith("_x"))
    if dims:
        return pdf[[f"_x{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
    return np.vstack(pdf[vec_col].to_numpy()).astype(np.float64)


def squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared distances, differences squared and added left to right."""
    diff = X[:, 0, None] - C[None, :, 0]
    d2 = diff * diff
    for j in range(1, X.shape[1]):
        diff = X[:, j, None] - C[None, :, j]
        d2 += diff * diff
    return d2


def _nearest(X: np.ndarray, stacked: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Nearest centroid of every fit (first on ties), for rows ``X``.

    A matrix product screens all fits' centroids at once
    (``|x|^2 + |c|^2 - 2 x.c``); rows where a second centroid of the same fit
    comes within the product's rounding tolerance are recomputed with the
    exact left-to-right sum, so the labels equal those of the exact form.
    """
    xx = np.einsum("ij,ij->i", X, X)[:, None]
    cc = np.einsum("ij,ij->i", stacked, stacked)[None, :]
    approx = xx + cc - 2.0 * (X @ stacked.T)
    tol = 1e-9 * (xx + cc) + 1e-12
    labels = []
    rows = np.arange(len(X))
    for n in range(len(bounds) - 1):
        a, b = bounds[n], bounds[n + 1]
        s = approx[:, a:b]
        lab = np.argmin(s, axis=1)
        close = (s - s[rows, lab][:, None]) <= tol[:, a:b]
        unsure = close.sum(axis=1) > 1
        if unsure.any():
            lab[unsure] = np.argmin(squared_distances(X[unsure], stacked[a:b]), axis=1)
        labels.append(lab)
    return labels


def _stack(fits: dict[int, np.ndarray]):
    order = list(fits)
    stacked = np.vstack([fits[f] for f in order])
    bounds = np.cumsum([0] + [len(fits[f]) for f in order])
    return order, stacked, bounds


def _row_marks(X: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each vector; 0.0 and -0.0 count as equal."""
    marks = np.zeros(len(X), np.uint64)
    for j in range(X.shape[1]):
        marks = (marks ^ (X[:, j] + 0.0).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        marks ^= marks >> np.uint64(29)
    return marks >> np.uint64(32)


def _cut_blocks(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their blocks; per block its row count, box and sums of marks and coordinates."""
    depth = max(0, math.ceil(math.log2(len(X) / BLOCK_ROWS)))
    leaf = descend(X, *fit_cuts(X, depth), depth)
    order = np.argsort(leaf, kind="stable")
    X = X[order]
    starts = np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0])
    sums = np.add.reduceat(np.c_[np.ones(len(X)), _row_marks(X), X], starts)
    return X, np.c_[np.minimum.reduceat(X, starts), np.maximum.reduceat(X, starts), sums]


def _in_blocks(data: DataFrame, vec_col: str) -> DataFrame:
    """The vectors in chunks of ``CHUNK_ROWS`` at most: ``points`` and ``blocks``, packed doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            packed = [[part.tobytes()] for part in _cut_blocks(np.concatenate(held))]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in packed], ["points", "blocks"])

        for batch in batches:
            if len(batch):
                held.append(matrix(batch[vec_col]))
            if sum(map(len, held)) >= CHUNK_ROWS:
                yield chunk()
        if held:
            yield chunk()

    return data.select(F.col(vec_col).cast("array<double>")).mapInArrow(run, "points binary, blocks binary")


def _owners(low: np.ndarray, high: np.ndarray, C: np.ndarray, reach: float = 0.0) -> np.ndarray:
    """For each box the centroid that is nearest to every point of it, by more than ``reach``, or -1 without one."""
    out = np.empty(len(low), int)
    squares = (C * C).sum(1)
    slack = 1e-9 * (squares.max() + np.maximum(np.abs(low), np.abs(high)).max(0) @ np.maximum(np.abs(low), np.abs(high)).max(0))
    width = max(1, 2**20 // C.size)
    for start in range(0, len(low), width):
        a, b = low[start:start + width, None], high[start:start + width, None]
        best = np.argmin(squares - (a + b)[:, 0] @ C.T, 1)
        own = C[best][:, None]
        step = C - own
        # How much nearer the own centroid is than another one, at the corner that lies most towards the other.
        lead = (step * (C + own - 2 * np.where(step > 0, b, a))).sum(2)
        if reach:
            # Squared distances differ by the difference of the distances times their sum.
            furthest = np.sqrt((np.maximum(np.abs(a - own), np.abs(b - own)) ** 2).sum(2))
            lead -= reach * (2 * furthest + np.sqrt((step * step).sum(2)))
        lead[np.arange(len(best)), best] = np.inf
        out[start:start + width] = np.where(lead.min(1) > slack, best, -1)
    return out


def _add(total: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``total`` that its label names."""
    if len(labels):
        order = np.argsort(labels, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(labels[order]) > 0])
        total[labels[order][starts]] += np.add.reduceat(values[order], starts)


def _values(X: np.ndarray) -> np.ndarray:
    """What each row adds to its cluster: a count, its checksum and its coordinates."""
    return np.c_[np.ones(len(X)), _row_marks(X), X]


def _add_rows(total: np.ndarray, values: np.ndarray, C: np.ndarray) -> None:
    """Add each row of :func:`_values` to those of its nearest centroid."""
    for start in range(0, len(values), 4096):
        part = values[start:start + 4096]
        _add(total, _nearest(part[:, 2:], C, np.array([0, len(C)]))[0], part)
    total[:, 1] %= MARKS  # keeps the sums of marks exact


def _chunks(batches: Iterator[pa.RecordBatch], dims: int):
    """The chunks of :func:`_in_blocks`: the rows' values, each one's block, and the blocks' boxes and sums."""
    for batch in batches:
        for points, blocks in zip(batch["points"], batch["blocks"]):
            low, high, sums = np.split(np.frombuffer(blocks.as_buffer()).reshape(-1, 3 * dims + 2), [dims, 2 * dims], axis=1)
            yield (_values(np.frombuffer(points.as_buffer()).reshape(-1, dims)), np.repeat(np.arange(len(sums)), sums[:, 0].astype(int)),
                   low, high, sums)


def _totals(acc: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for fid, total in acc.items():
        filled = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(filled), fid)), pa.array(filled), *map(pa.array, total[filled, :2].astype(np.int64).T),
             *map(pa.array, total[filled, 2:].T)], ["fit", "cluster", "cnt", "mark", *(f"s{j}" for j in range(total.shape[1] - 2))])


def _partial_sums(fits: dict[int, np.ndarray], dims: int):
    """Task function over :func:`_in_blocks`: row count, checksum and coordinate sums per fit and cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = {fid: np.zeros((len(C), dims + 2)) for fid, C in fits.items()}
        for values, block, low, high, sums in _chunks(batches, dims):
            for fid, C in fits.items():
                owner = _owners(low, high, C)
                whole = owner >= 0
                _add(acc[fid], owner[whole], sums[whole])
                _add_rows(acc[fid], values[~whole[block]], C)
        yield from _totals(acc)
    return run


def _split(fits: dict[int, np.ndarray], reach: dict[int, float], dims: int):
    """Task function over :func:`_in_blocks`: for each chunk and fit the rows that may change their cluster, and sums of the others.

    A row keeps its cluster while its centroid and any other one together move by at most the fit's
    ``reach``, if it is nearer to its own one by more than that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, block, low, high, sums in _chunks(batches, dims):
            for fid, C in fits.items():
                owner, total, open_rows = _owners(low, high, C, reach[fid]), np.zeros((len(C), dims + 2)), []
                whole = owner >= 0
                _add(total, owner[whole], sums[whole])
                rest, squares = values[~whole[block]], (C * C).sum(1)
                for start in range(0, len(rest), 4096):
                    part = rest[start:start + 4096]
                    norms = np.einsum("ij,ij->i", part[:, 2:], part[:, 2:])
                    d2 = norms[:, None] + squares - 2 * (part[:, 2:] @ C.T)
                    slack = 1e-9 * (norms + squares.max()) + 1e-12
                    label, at = d2.argmin(1), np.arange(len(part))
                    own = np.sqrt(np.maximum(d2[at, label], 0) + slack)
                    d2[at, label] = np.inf
                    stays = np.sqrt(np.maximum(d2.min(1) - slack, 0)) - own > reach[fid]
                    _add(total, label[stays], part[stays])
                    open_rows.append(part[~stays])
                total[:, 1] %= MARKS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([fid]), pa.array([total.tobytes()], pa.binary()),
                     pa.array([b"".join(part.tobytes() for part in open_rows)], pa.binary())], ["fit", "total", "rows"])
    return run


def _split_sums(fits: dict[int, np.ndarray], dims: int):
    """What :func:`_partial_sums` gives, over the rows of :func:`_split`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = {fid: np.zeros((len(C), dims + 2)) for fid, C in fits.items()}
        for batch in batches:
            for fid, total, rows in zip(batch["fit"].to_pylist(), batch["total"], batch["rows"]):
                acc[fid] += np.frombuffer(total.as_buffer()).reshape(-1, dims + 2)
                _add_rows(acc[fid], np.frombuffer(rows.as_buffer()).reshape(-1, dims + 2), fits[fid])
        yield from _totals(acc)
    return run


def _reaches(fits: dict[int, Fit], moved: dict[int, float], updates: int) -> dict[int, float]:
    """How far the centroids of each fit may move in the next ``updates``; fits that still move much are left out.

    The rows that are kept apart stay about twice as many as all rows, however many fits there are.
    """
    out = {}
    for fid, fit in fits.items():
        apart = np.sqrt(squared_distances(fit.centroids, fit.centroids))
        least = apart[~np.eye(len(apart), dtype=bool)].min(initial=np.inf)
        reach = max(moved[fid] * updates, 1e-6 * least)
        if np.isfinite(least) and reach <= least * min(1 / 8, 2 / len(fits)):
            out[fid] = reach
    return out


def _labels_fn(fits: dict[int, np.ndarray], id_col: str, vec_col: str):
    order, stacked, bounds = _stack(fits)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _vectors(pdf, vec_col)
            ids = pdf[id_col].to_numpy()
            for n, lab in enumerate(_nearest(X, stacked, bounds)):
                C = stacked[bounds[n]:bounds[n + 1]]
                # The exact squared distance to the chosen centroid.
                diff = X[:, 0] - C[lab, 0]
                d2 = diff * diff
                for j in range(1, X.shape[1]):
                    diff = X[:, j] - C[lab, j]
                    d2 += diff * diff
                yield pd.DataFrame({"fit": np.full(len(ids), order[n], dtype=np.int64), id_col: ids,
                                    "cluster": lab.astype(np.int32), "d2": d2})
    return run


def hash_seeds(data: DataFrame, id_col: str, vec_col: str, seeds: Sequence[int], k_max: int):
    """For each seed s: the first ``k_max`` rows by MD5 of ``'<s>:<id>'``.

    One job for all seeds; every partition keeps ``k_max`` rows per seed and nothing is
    sorted as a whole.  Returns ``{seed: (ids, vectors)}``.
    """
    top = reduce(DataFrame.union, [
        data.select(F.lit(int(s)).alias("seed"), hash_order_key(F.lit(int(s)), id_col).alias("h"), id_col, vec_col)
        .orderBy("h", id_col).limit(k_max) for s in seeds])
    out: dict[int, tuple[list[int], list[np.ndarray]]] = {int(s): ([], []) for s in seeds}
    for r in top.orderBy("seed", "h", id_col).collect():
        ids, vecs = out[int(r["seed"])]
        ids.append(int(r[id_col]))
        vecs.append(np.asarray(r[vec_col], dtype=np.float64))
    return out


def run_lloyd(data: DataFrame, fits: list[Fit], *, vec_col: str = "features", max_updates: int = 300,
              decimals: int | None = 6, stop_when_stable: bool = True) -> list[Fit]:
    """Advance all fits together until each is stable or has ``max_updates`` updates.

    ``data`` must hold non-null vectors of one length; it is read once.
    A centroid is the mean of its members, rounded to ``decimals`` places
    (half to even) when ``decimals`` is set.  A fit stops when its assignment is the
    one of the update before: every cluster has the same number of rows and the
    same checksum of them, whatever order the sums were added in.
    """
    dims = fits[0].centroids.shape[1]
    active = {f.fit_id: f for f in fits}
    before: dict[int, dict] = {}
    blocks = _in_blocks(data, vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    schema = "fit long, cluster long, cnt long, mark long, " + ", ".join(f"s{j} double" for j in range(dims))
    split, reach, moved, split_at = None, {}, {}, FIRST_SPLIT
    for update in range(max_updates):
        if not active:
            break
        current = {fid: f.centroids for fid, f in active.items()}
        if update == split_at and max_updates - update > 2:
            split_at = math.ceil(update * NEXT_SPLIT)
            if split is not None:
                split.unpersist()
            reach = _reaches(active, moved, split_at - update)
            split = blocks.mapInArrow(_split({fid: current[fid] for fid in reach}, reach, dims),
                                      "fit long, total binary, rows binary").persist(StorageLevel.MEMORY_AND_DISK)
        apart = {fid: C for fid, C in current.items() if reach.get(fid, -1) >= 0}
        passes = []
        if len(apart) < len(current):
            passes.append(blocks.mapInArrow(_partial_sums({fid: C for fid, C in current.items() if fid not in apart}, dims), schema))
        if apart:
            passes.append(split.where(F.col("fit").isin(list(apart))).mapInArrow(_split_sums(apart, dims), schema))
        sums = (reduce(DataFrame.union, passes)
                .groupBy("fit", "cluster").agg(F.sum("cnt").alias("cnt"), F.sum("mark").alias("mark"),
                                               *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)]))
        rows = sums.collect()
        new = {fid: f.centroids.copy() for fid, f in active.items()}
        members: dict[int, dict] = {fid: {} for fid in active}
        for r in rows:
            members[r["fit"]][r["cluster"]] = r["cnt"], r["mark"] % MARKS
            mean = np.array([r[f"s{j}"] for j in range(dims)]) / r["cnt"]
            if decimals is not None:
                mean = np.round(mean, decimals)
            new[r["fit"]][r["cluster"]] = mean
        done = []
        for fid, f in active.items():
            if stop_when_stable and before.get(fid) == members[fid]:
                f.converged = True
                done.append(fid)
                continue
            # The two centroids that moved most bound how much nearer a row can have come to another one.
            moved[fid] = float(np.sort(np.sqrt(((new[fid] - f.centroids) ** 2).sum(1)))[-2:].sum())
            if fid in reach:
                reach[fid] -= moved[fid]
            f.centroids = new[fid]
            f.updates += 1
        before = members
        for fid in done:
            del active[fid]
    blocks.unpersist()
    if split is not None:
        split.unpersist()
    return fits


def label_rows(data: DataFrame, fits: list[Fit], *, id_col: str, vec_col: str = "features") -> DataFrame:
    """Final assignment for every fit: ``(fit, id, cluster, d2)``."""
    current = {f.fit_id: f.centroids for f in fits}
    schema = f"fit long, {id_col} long, cluster int, d2 double"
    dims = fits[0].centroids.shape[1]
    return _spread(data, vec_col, dims, id_col).mapInPandas(_labels_fn(current, id_col, vec_col), schema)


def nearest_centroid(values: Sequence[Column], centroids: np.ndarray) -> Column:
    """``(d2, cluster)`` of the nearest centroid as plain generated code, for rows that keep their other columns.

    It gives the cluster that :func:`label_rows` gives.
    """
    def squared(centroid: np.ndarray) -> Column:
        return reduce(Column.__add__, [(x - F.lit(float(v))) * (x - F.lit(float(v))) for x, v in zip(values, centroid)])

    found = [F.struct(squared(c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.least(*found) if len(found) > 1 else found[0]


def inertia_by_fit(data: DataFrame, fits: list[Fit], *, id_col: str, vec_col: str = "features") -> dict[int, float]:
    """Sum of squared distances to the own centroid; a task returns one row per fit."""
    assign = _labels_fn({f.fit_id: f.centroids for f in fits}, id_col, vec_col)

    def run(batches):
        totals: dict[int, float] = {}
        for part in assign(batches):
            fit = int(part["fit"].iat[0])
            totals[fit] = totals.get(fit, 0.0) + float(part["d2"].sum())
        yield pd.DataFrame({"fit": pd.Series(totals.keys(), dtype="int64"),
                            "d2": pd.Series(totals.values(), dtype="float64")})

    sums = _spread(data, vec_col, fits[0].centroids.shape[1], id_col).mapInPandas(run, "fit long, d2 double")
    return {fit: total for fit, total in sums.groupBy("fit").agg(F.sum("d2")).collect()}


def seeded_fits(data: DataFrame, id_col: str, vec_col: str, plan: Sequence[tuple[int, int, int]]) -> list[Fit]:
    """Build fits from ``(fit_id, k, seed)`` triples using hash-order seeds."""
    seeds = sorted({s for _, _, s in plan})
    k_max = max(k for _, k, _ in plan)
    chosen = hash_seeds(data, id_col, vec_col, seeds, k_max)
    fits = []
    for fid, k, s in plan:
        ids, vecs = chosen[s]
        if len(ids) < k:
            raise ValueError(f"k = {k} exceeds the {len(ids)} rows available")
        fits.append(Fit(fid, np.vstack(vecs[:k]), ids[:k]))
    return fits


def best_fit(data: DataFrame, *, k: int, id_col: str, vec_col: str = "features", seed: int = 42,
             restarts: int = 1, max_updates: int = 300, decimals: int | None = 6,
             stop_when_stable: bool = True) -> tuple[Fit, dict[int, float]]:
    """Best of ``restarts`` deterministic fits (least inertia, then smaller restart), and each one's inertia.

    Restart ``r`` seeds with hash seed ``seed + r``.
    """
    data = data.select(id_col, vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    fits = seeded_fits(data, id_col, vec_col, [(r, k, seed + r) for r in range(restarts)])
    run_lloyd(data, fits, vec_col=vec_col, max_updates=max_updates, decimals=decimals,
              stop_when_stable=stop_when_stable)
    inertia = inertia_by_fit(data, fits, id_col=id_col, vec_col=vec_col)
    data.unpersist()
    best = min(fits, key=lambda f: (inertia[f.fit_id], f.fit_id))
    if stop_when_stable and not best.converged:
        warnings.warn(f"the best k-means fit still changed after {max_updates} updates", RuntimeWarning, stacklevel=2)
    return best, inertia


def kmeans(data: DataFrame, *, id_col: str, vec_col: str = "features", **options):
    """:func:`best_fit` and its labels: ``(labels, fit, inertia_by_restart)``, where ``labels`` is ``(id, cluster, d2)``."""
    best, inertia = best_fit(data, id_col=id_col, vec_col=vec_col, **options)
    return label_rows(data, [best], id_col=id_col, vec_col=vec_col).drop("fit"), best, inertia
