"""The catalogue build: clean -> scaled -> clustered -> similarity model.

Each stage writes one table through :class:`sonara.sources.tables.TableStore`
under a workspace folder keyed by a fingerprint of the input files, so

* a rerun skips every stage whose table is already committed (resume after a
  stop), and
* no reader ever sees a partial table (a version is visible only after its
  commit marker is written).

The workspace lives in the cluster's shared folder (``spark.checkpoint.dir``
or ``sonara.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import clean, features, kmeans
from sonara.operators.describe import name_clusters, profile
from sonara.operators.partition_tree import NODES, ROWS, NeighbourIndex, build_index
from sonara.plans import music
from sonara.session import ensure_checkpoint_dir
from sonara.sources.schemas import CATALOG, CATALOG_COLUMNS, CLUSTERED_CATALOG
from sonara.sources.tables import TableStore, input_fingerprint, read_table

# Bumped whenever a stage's output definition changes, so old tables are not reused.
BUILD_VERSION = "7"

CLUSTER_K = 5
CLUSTER_RESTARTS = 15
CLUSTER_SEED = 42


def conformed_listings(listings: DataFrame) -> DataFrame:
    """Raw export -> catalogue columns, genre recoded, types as declared."""
    df = clean.conform(listings, music.CONFORM_MAP, keep=("row_id",))
    df = clean.recode(df, music.CATEGORY, music.GENRE_RECODE)
    return as_declared(df)


def as_declared(df: DataFrame) -> DataFrame:
    """Catalogue columns with their declared types; NaN counts as missing, as null does."""
    numbers = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    value = {n: F.when(~F.isnan(n), F.col(n)) if n in numbers else F.col(n) for n in df.columns}
    return df.select(*[value[n].cast(t).alias(n) for n, t in CATALOG_COLUMNS if n in df.columns])


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Conform, recode, then keep the first row per track id and per (title, artist)."""
    return clean.dedup_cascade(conformed_listings(listings), music.DEDUP_KEYS, music.ORDER)


def scaled_table(clean_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Z-score the twelve scaled features over the whole clean catalogue.

    Returns ``(scaled, scaler)``; the scaler table has one row per feature.
    """
    scaler = features.fit_scaler(clean_df, music.SCALED)
    params = features.scaler_params(scaler)
    scaled = features.apply_scaler(clean_df, params)
    return scaled.select(*clean_df.columns), scaler


def model_rows(df: DataFrame) -> DataFrame:
    """Rows whose thirteen distance features are all present."""
    return df.where(features.all_present(music.DISTANCE))


def cluster_vectors(scaled: DataFrame) -> DataFrame:
    """``(row_id, features)``: eleven z-scores, then raw tempo and key."""
    return (model_rows(scaled)
            .select("row_id", F.array(*[F.col(c).cast("double") for c in music.DISTANCE]).alias("features")))


def similarity_scaler(model: DataFrame) -> DataFrame:
    """Scaler of the eleven z-scored distance features over the model rows."""
    return features.fit_scaler(model, music.DISTANCE_SCALED)


def with_features(model: DataFrame, scaler: DataFrame) -> DataFrame:
    """The model rows with their ``features``: eleven z-scores, then raw tempo and key."""
    params = features.scaler_params(scaler)
    z = features.apply_scaler(model, params, suffix="__z")
    cols = [F.col(c + "__z") for c in music.DISTANCE_SCALED] + [F.col(c).cast("double") for c in music.DISTANCE_RAW]
    return z.select(*model.columns, F.array(*cols).alias("features"))


def feature_table(model: DataFrame, scaler: DataFrame) -> DataFrame:
    """``(row_id, features array<double>)`` of the similarity model."""
    return with_features(model, scaler).select("row_id", "features")


class Workspace:
    """Stage tables of one input folder, built on demand and reused."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        if root is None:
            base = ensure_checkpoint_dir(spark)
            fp = input_fingerprint(spark, self.data_dir, ["track_listings"])
            root = f"{base}/sonara-workspace/{fp}-v{BUILD_VERSION}"
        self.store = TableStore(spark, root)
        self.root = root

    # -- inputs --------------------------------------------------------
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "track_listings")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- stages --------------------------------------------------------
    def clean(self) -> DataFrame:
        if not self.store.exists("clean"):
            self.store.write("clean", clean_catalog(self.listings()))
        return self.store.read("clean", CATALOG)

    def scaled(self) -> DataFrame:
        if not self.store.exists("scaled"):
            scaled, scaler = scaled_table(self.clean())
            self.store.write_many("scaled", {"rows": scaled, "scaler": scaler.coalesce(1)})
        return self.store.read("scaled", part="rows")

    def scaled_scaler(self) -> DataFrame:
        self.scaled()
        return self.store.read("scaled", part="scaler")

    def clustered(self) -> DataFrame:
        if not self.store.exists("clustered"):
            clean_df = self.clean()
            best, _ = kmeans.best_fit(cluster_vectors(self.scaled()), k=CLUSTER_K, id_col="row_id", seed=CLUSTER_SEED,
                                      restarts=CLUSTER_RESTARTS, decimals=None)
            # Rows are scaled once more here, so that they need not be joined to their clusters.
            members = (with_features(model_rows(clean_df), self.scaled_scaler().where(F.col("feature").isin(music.DISTANCE_SCALED)))
                       .withColumn("cluster", kmeans.nearest_centroid(
                           [F.col("features")[i] for i in range(len(music.DISTANCE))], best.centroids)["cluster"]))
            means = profile(members, "cluster", music.DISTANCE, decimals=3)
            names = name_clusters(means, rank_base=1)
            out = members.join(F.broadcast(names), "cluster", "left")
            # Excluded are rows left out of the clustering for a missing distance feature.
            self.store.write_many("clustered", {
                "rows": out.select(*[f.name for f in CLUSTERED_CATALOG.fields]),
                "excluded": clean_df.where(~features.all_present(music.DISTANCE)).select("row_id")})
        return self.store.read("clustered", CLUSTERED_CATALOG, part="rows")

    def model(self) -> "SimilarityModel":
        from sonara.plans.model import SimilarityModel, build_model
        folder = self.root + "/model"
        if not SimilarityModel.exists(self.spark, folder):
            build_model(self.clustered()).save(folder)
        return SimilarityModel.load(self.spark, folder)

    def neighbour_index(self) -> NeighbourIndex:
        """Partition tree over the model's vectors, built once and saved beside the model."""
        if not self.store.exists("neighbours"):
            index = build_index(self.model().features, "row_id", "features", len(music.DISTANCE))
            self.store.write_many("neighbours", {"rows": index.rows, "nodes": index.nodes})
        return NeighbourIndex(self.store.read("neighbours", ROWS, "rows"), self.store.read("neighbours", NODES, "nodes"))

    def text_index(self, kind: str):
        """Search index over the model's titles (``"titles"``) or display labels (``"labels"``).

        Built from the saved model on first use and written beside it, so
        title resolution and label search reuse one index.
        """
        from sonara.operators.resolve import TextIndex, build_index, title_targets
        from sonara.plans.similarity import label_targets
        names = [f"{kind}_index_targets", f"{kind}_index_contents"]
        if not all(self.store.exists(n) for n in names):
            rows = self.model().catalog
            targets = title_targets(rows) if kind == "titles" else label_targets(rows)
            self.store.write(names[0], targets)
            self.store.write(names[1], build_index(self.store.read(names[0])).contents)
        return TextIndex(*(self.store.read(n) for n in names))

    def build_all(self) -> DataFrame:
        """Run every stage (resuming) and report each table's row count."""
        counts = [("clean", self.clean().count()), ("scaled", self.scaled().count()),
                  ("clustered", self.clustered().count()), ("model", self.model().catalog.count())]
        return self.spark.createDataFrame(counts, "stage string, rows bigint")
