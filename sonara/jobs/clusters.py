"""Clustering jobs: deterministic k-means, the elbow sweep, Ward and cluster reports.

The deterministic fit (hash-chosen seeds, five rounded centroid updates, then
a final assignment) is what every cluster report describes; it is computed
once per workspace and stored as the two parts of ``lloyd_fit``, labels and
centroids.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import describe, hierarchy, kmeans, seeding
from sonara.operators.features import all_present, apply_scaler, scaler_params
from sonara.operators.sample import seeded_sample as sample_rows
from sonara.operators.silhouette import silhouette as silhouette_scores
from sonara.plans import catalog, music
from sonara.plans.catalog import Workspace

K = 5
SEED = 42
UPDATES = 5
SAMPLE_N = 3000
WARD_LEAVES = 1000
SWEEP_KS = range(2, 13)
SWEEP_RESTARTS = 15


def _vectors(ws: Workspace) -> DataFrame:
    """Vectors of the scaled table; a table in few files is dealt out to all cores."""
    vectors, cores = catalog.cluster_vectors(ws.scaled()), ws.spark.sparkContext.defaultParallelism
    return vectors.repartition(cores) if len(vectors.inputFiles()) < cores else vectors


def lloyd_fit(ws: Workspace):
    """``(labels, centroids)`` of the deterministic five-cluster fit, computed once."""
    if not ws.store.exists("lloyd_fit"):
        data = _vectors(ws).persist(StorageLevel.MEMORY_AND_DISK)
        fits = kmeans.seeded_fits(data, "row_id", "features", [(0, K, SEED)])
        kmeans.run_lloyd(data, fits, max_updates=UPDATES, decimals=6, stop_when_stable=False)
        labels = kmeans.label_rows(data, fits, id_col="row_id").select("row_id", "cluster", "d2")
        cents = [(c, int(fits[0].seed_ids[c]), fits[0].centroids[c].tolist()) for c in range(K)]
        centroids = ws.spark.createDataFrame(cents, "cluster int, seed_row_id long, centroid array<double>")
        ws.store.write_many("lloyd_fit", {"labels": labels, "centroids": centroids.coalesce(1)})
        data.unpersist()
    return ws.store.read("lloyd_fit", part="labels"), ws.store.read("lloyd_fit", part="centroids")


def _members(ws: Workspace) -> DataFrame:
    labels, _ = lloyd_fit(ws)
    return ws.clean().join(labels.select("row_id", "cluster"), "row_id")


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cluster of every model row under the deterministic five-cluster fit."""
    labels, _ = lloyd_fit(Workspace(spark, data_dir))
    return labels.select("row_id", "cluster")


def spread_seeds(spark: SparkSession, data_dir: str, restarts: int = SWEEP_RESTARTS) -> DataFrame:
    """Well-spread starting rows for each restart of the catalogue's k-means, and the inertia they leave."""
    seeds = seeding.spread_seeds(_vectors(Workspace(spark, data_dir)), K, restarts, SEED)
    return spark.createDataFrame(seeds, "restart int, position int, row_id bigint, inertia double")


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: seed row, size, inertia and mean raw tempo of the deterministic fit."""
    ws = Workspace(spark, data_dir)
    labels, cents = lloyd_fit(ws)
    stats = (labels.join(ws.clean().select("row_id", "tempo"), "row_id")
             .groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                     F.sum("d2").alias("inertia"), F.avg("tempo").alias("mean_tempo")))
    return (cents.select("cluster", "seed_row_id").join(stats, "cluster", "left")
            .select("cluster", "seed_row_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("inertia", F.lit(0.0)).alias("inertia"), "mean_tempo")
            .orderBy("cluster"))


def seeded_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_N) -> DataFrame:
    """The first ``n`` model rows in hash order, with their position."""
    rows = catalog.model_rows(Workspace(spark, data_dir).clean()).select("row_id")
    return sample_rows(rows, "row_id", n, SEED).select("row_id", "position")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the deterministic labels within the 3,000-row sample."""
    ws = Workspace(spark, data_dir)
    labels, _ = lloyd_fit(ws)
    sample = sample_rows(_vectors(ws), "row_id", SAMPLE_N, SEED)
    lab = labels.join(sample.select("row_id"), "row_id").select(F.lit(0).cast("bigint").alias("fit"), "row_id",
                                                                "cluster")
    s = silhouette_scores(sample.select("row_id", "features"), lab)
    return s.select(F.lit(K).cast("int").alias("k"), "sample_rows", "silhouette")


def sweep(ws: Workspace, ks=SWEEP_KS, restarts: int = SWEEP_RESTARTS) -> DataFrame:
    """Elbow table: best-of-restarts inertia and sample silhouette per k."""
    table = f"kmeans_sweep-{'-'.join(map(str, ks))}-{restarts}"
    if ws.store.exists(table):
        return ws.store.read(table)
    spark = ws.spark
    data = _vectors(ws).persist(StorageLevel.MEMORY_AND_DISK)
    plan = [(i, k, SEED + r) for i, (k, r) in enumerate((k, r) for k in ks for r in range(restarts))]
    meta = {i: (k, s - SEED) for i, k, s in plan}
    fits = kmeans.seeded_fits(data, "row_id", "features", plan)
    kmeans.run_lloyd(data, fits, max_updates=300, decimals=6)
    inertia = kmeans.inertia_by_fit(data, fits, id_col="row_id")
    best = {}
    for fid, (k, r) in meta.items():
        if k not in best or (inertia[fid], r) < (inertia[best[k]], meta[best[k]][1]):
            best[k] = fid
    chosen = [f for f in fits if f.fit_id in set(best.values())]
    renum = {f.fit_id: j for j, f in enumerate(chosen)}
    sample = sample_rows(data, "row_id", SAMPLE_N, SEED)
    sample_labels = (kmeans.label_rows(sample, chosen, id_col="row_id")
                     .withColumn("fit", F.element_at(F.create_map(*[x for fid, j in renum.items()
                                                                    for x in (F.lit(fid), F.lit(j))]), F.col("fit"))))
    sil = {r["fit"]: r["silhouette"] for r in silhouette_scores(sample.select("row_id", "features"),
                                                                sample_labels).collect()}
    rows = [(k, meta[fid][1], float(inertia[fid]), sil.get(renum[fid])) for k, fid in sorted(best.items())]
    out = spark.createDataFrame(rows, "k int, restart int, inertia double, silhouette double")
    ws.store.write(table, out.coalesce(1))
    data.unpersist()
    return ws.store.read(table)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-of-fifteen inertia and sample silhouette for k = 2..12."""
    return sweep(Workspace(spark, data_dir))


def choose_k(s: DataFrame, override: int = K) -> DataFrame:
    """The k of a sweep with the best silhouette, ties to the smaller k, beside ``override`` and its score."""
    best = s.where(F.col("silhouette").isNotNull()).orderBy(F.desc("silhouette"), "k").limit(1)
    chosen = s.where(F.col("k") == override).select(F.col("k").alias("chosen_k"),
                                                    F.col("silhouette").alias("chosen_silhouette"))
    return (best.select(F.col("k").alias("best_k"), F.col("silhouette").alias("best_silhouette"))
            .crossJoin(chosen)
            .select(F.col("best_k").cast("int"), "best_silhouette", F.col("chosen_k").cast("int"),
                    "chosen_silhouette"))


def select_k(spark: SparkSession, data_dir: str, override: int = K) -> DataFrame:
    """Best-silhouette k (ties to the smaller k) beside the chosen k and its score."""
    return choose_k(kmeans_sweep(spark, data_dir), override)


def _ward_leaves(ws: Workspace) -> DataFrame:
    return (sample_rows(_vectors(ws), "row_id", WARD_LEAVES, SEED)
            .select(F.col("position").cast("bigint").alias("leaf"), "row_id", "features"))


def ward_tree(ws: Workspace) -> DataFrame:
    if not ws.store.exists("ward_linkage"):
        tree = hierarchy.ward(ws.spark, _ward_leaves(ws))
        ws.store.write("ward_linkage", tree.coalesce(1))
    return ws.store.read("ward_linkage")


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward merge tree over the first 1,000 rows of the seeded sample."""
    return ward_tree(Workspace(spark, data_dir)).orderBy("step")


def ward_cut(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Each sampled row's group when the Ward tree is cut into k groups, and the cut height."""
    ws = Workspace(spark, data_dir)
    leaves = _ward_leaves(ws)
    m = leaves.count()
    groups, height = hierarchy.cut(spark, ward_tree(ws), m, k)
    return (groups.join(leaves.select("leaf", "row_id"), "leaf")
            .select("row_id", "grp", F.lit(height).alias("cut_height")))


def dendrogram_top(spark: SparkSession, data_dir: str, p: int = 30) -> DataFrame:
    """The last 29 merges of the Ward tree with child sizes."""
    ws = Workspace(spark, data_dir)
    m = _ward_leaves(ws).count()
    return hierarchy.truncate(ward_tree(ws), m, p)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cluster of the deterministic fit."""
    labels, _ = lloyd_fit(Workspace(spark, data_dir))
    return describe.sizes(labels)


def _profile_raw(ws: Workspace) -> DataFrame:
    return describe.profile(_members(ws), "cluster", music.DISTANCE, decimals=3)


def cluster_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw value of the thirteen distance features per cluster, 3 decimals."""
    return _profile_raw(Workspace(spark, data_dir)).orderBy("cluster")


def _names(ws: Workspace, rank_base: int = 1) -> DataFrame:
    return describe.name_clusters(_profile_raw(ws), rank_base=rank_base)


def cluster_profile_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean model-space vector per cluster, labelled '<id>: <name>'."""
    ws = Workspace(spark, data_dir)
    labels, _ = lloyd_fit(ws)
    vec = _vectors(ws).join(labels.select("row_id", "cluster"), "row_id")
    cols = {c: F.col("features").getItem(i) for i, c in enumerate(music.DISTANCE)}
    means = describe.profile(vec.withColumns(cols), "cluster", music.DISTANCE)
    names = _names(ws)
    return (means.join(names, "cluster")
            .select("cluster", F.concat(F.col("cluster").cast("string"), F.lit(": "), F.col("cluster_name")).alias("label"),
                    *music.DISTANCE)
            .orderBy("cluster"))


def dominant_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent genre per cluster, ties to the smallest genre."""
    return describe.dominant(_members(Workspace(spark, data_dir)), "cluster", music.CATEGORY).orderBy("cluster")


def cluster_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ranks of the clusters on seven rounded mean features."""
    return describe.feature_ranks(_profile_raw(Workspace(spark, data_dir)), music.RANKED)


def cluster_names(spark: SparkSession, data_dir: str, rank_base: int = 1) -> DataFrame:
    """Rule-based name of each cluster from its feature ranks."""
    return _names(Workspace(spark, data_dir), rank_base).orderBy("cluster")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, size and dominant genre per cluster."""
    ws = Workspace(spark, data_dir)
    labels, _ = lloyd_fit(ws)
    dom = describe.dominant(_members(ws), "cluster", music.CATEGORY)
    return (describe.sizes(labels).join(_names(ws), "cluster").join(dom, "cluster", "left")
            .select("cluster", "cluster_name", "rows", F.col(music.CATEGORY).alias("dominant_genre"))
            .orderBy("cluster"))


def cluster_genre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per (cluster, genre) and the pair's share of the cluster."""
    return describe.crosstab(_members(Workspace(spark, data_dir)), "cluster", music.CATEGORY)


def assign_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest deterministic-fit centroid for each track the update feed adds or changes."""
    from sonara.plans.refresh import deciding_updates
    ws = Workspace(spark, data_dir)
    _, cents = lloyd_fit(ws)
    centroids = np.array([r["centroid"] for r in cents.orderBy("cluster").collect()])
    upd = deciding_updates(ws.table("listing_updates"))
    rows = upd.where((F.col("action") == "upsert") & all_present(music.DISTANCE))
    params = [p for p in scaler_params(ws.scaled_scaler()) if p[0] in music.DISTANCE_SCALED]
    z = apply_scaler(rows, params)
    best = kmeans.nearest_centroid([F.col(c).cast("double") for c in music.DISTANCE], centroids)
    return z.select("track_id", best.alias("b")).select(
        "track_id", F.col("b.cluster").cast("int").alias("cluster"), F.sqrt(F.col("b.d2")).alias("distance"))


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that a catalogue refresh moves from one cluster of the fit to another, zeros included.

    Refreshed tracks get the fit's nearest centroid, in the scale that the fit was made in.
    """
    from sonara.jobs.refresh import refreshed_rows
    ws = Workspace(spark, data_dir)
    labels, cents = lloyd_fit(ws)
    centroids = cents.orderBy("cluster").collect()  # one row per cluster
    fit = kmeans.Fit(0, np.array([r["centroid"] for r in centroids]), [r["seed_row_id"] for r in centroids])
    scaled = apply_scaler(refreshed_rows(ws), scaler_params(ws.scaled_scaler()))
    now = kmeans.label_rows(catalog.cluster_vectors(scaled), [fit], id_col="row_id")
    moves = (labels.select("row_id", F.col("cluster").alias("from_cluster"))
             .join(now.select("row_id", F.col("cluster").alias("to_cluster")), "row_id")
             .groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("tracks")))
    numbers = [r["cluster"] for r in centroids]
    pairs = spark.createDataFrame([(a, b) for a in numbers for b in numbers], "from_cluster int, to_cluster int")
    return pairs.join(moves, ["from_cluster", "to_cluster"], "left").select(
        "from_cluster", "to_cluster", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"))


def embeddings_kmeans_lloyd(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Deterministic ten-cluster k-means on the shared embedding vectors."""
    from sonara.jobs.similarity import embedding_vectors
    vecs = embedding_vectors(spark, data_dir).persist()
    fits = kmeans.seeded_fits(vecs, "vec_id", "features", [(0, k, SEED)])
    kmeans.run_lloyd(vecs, fits, max_updates=UPDATES, decimals=6, stop_when_stable=False)
    labels = kmeans.label_rows(vecs, fits, id_col="vec_id", vec_col="features")
    return labels.join(vecs.select("vec_id", "label"), "vec_id").select("vec_id", "cluster", "label")


def ward_full_catalog(spark: SparkSession, data_dir: str, micro: int = 1000, k: int = K) -> DataFrame:
    """Ward over the whole catalogue via weighted micro-clusters; the cut joined back to rows.

    The catalogue is first reduced to ``micro`` k-means micro-clusters (a
    distributed pass per iteration); Ward runs on their centroids weighted
    by size, the tree is cut into ``k`` groups and every row inherits its
    micro-cluster's group.  This is approximate: rows are grouped as their
    micro-cluster is.
    """
    ws = Workspace(spark, data_dir)
    data = _vectors(ws).persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    m = int(min(micro, n))
    fits = kmeans.seeded_fits(data, "row_id", "features", [(0, m, SEED)])
    kmeans.run_lloyd(data, fits, max_updates=10, decimals=None)
    labels = kmeans.label_rows(data, fits, id_col="row_id").select("row_id", F.col("cluster").alias("micro"))
    weights = labels.groupBy("micro").agg(F.count(F.lit(1)).alias("w"))
    cents = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(fits[0].centroids)],
                                  "micro int, features array<double>")
    leaves = (weights.join(cents, "micro").orderBy("micro")
              .select(F.col("micro").cast("bigint"), "features", "w"))
    present = [r["micro"] for r in leaves.select("micro").collect()]
    leaf_of = {mc: i for i, mc in enumerate(sorted(present))}
    leaves = leaves.withColumn("leaf", F.element_at(F.create_map(*[x for mc, i in leaf_of.items()
                                                                   for x in (F.lit(mc), F.lit(i))]), F.col("micro")))
    tree = hierarchy.ward(spark, leaves.select("leaf", "features", "w"), weight_col="w")
    groups, height = hierarchy.cut(spark, tree, len(leaf_of), k)
    micro_grp = groups.join(leaves.select("leaf", "micro"), "leaf")
    return (labels.join(micro_grp.select("micro", "grp"), "micro")
            .select("row_id", F.col("micro").cast("int"), "grp", F.lit(height).alias("cut_height")))

