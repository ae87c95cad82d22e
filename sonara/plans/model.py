"""The similarity model: catalogue, feature vectors, scaler and column roles.

Saved as four Parquet tables committed together in one model folder, so a
serving job loads it without refitting and never sees a half-written model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonara.operators import clean
from sonara.plans import music
from sonara.plans.catalog import model_rows, similarity_scaler, with_features
from sonara.sources.schemas import CLUSTERED_CATALOG
from sonara.sources.tables import TableStore

FEATURES = T.StructType([T.StructField("row_id", T.LongType()),
                         T.StructField("features", T.ArrayType(T.DoubleType()))])
SCALER = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
                       T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType())])
ROLES = T.StructType([T.StructField("role", T.StringType()), T.StructField("position", T.IntegerType()),
                      T.StructField("column", T.StringType())])
SERVING = T.StructType(CLUSTERED_CATALOG.fields + [T.StructField("features", T.ArrayType(T.DoubleType()))])


def roles_table(spark: SparkSession) -> DataFrame:
    """Column roles: the vector layout (scaled then raw) and the metadata columns."""
    rows = ([("feature", i, c) for i, c in enumerate(music.DISTANCE)]
            + [("scaled", i, c) for i, c in enumerate(music.DISTANCE_SCALED)]
            + [("raw", i, c) for i, c in enumerate(music.DISTANCE_RAW)])
    return spark.createDataFrame(rows, ROLES)


@dataclass
class SimilarityModel:
    """Catalogue, feature vectors, scaler and column roles of the similarity model.

    ``serving`` is the catalogue with its vector column, so that a request reads one
    table instead of joining catalogue and features each time.  The saved catalogue table
    holds that column too, so the catalogue is written once.
    """

    catalog: DataFrame
    features: DataFrame
    scaler: DataFrame
    roles: DataFrame
    serving: DataFrame | None = None

    def save(self, folder: str) -> str:
        """Write all tables as one committed version of ``folder``."""
        store = TableStore(self.catalog.sparkSession, folder)
        serving = self.serving if self.serving is not None else self.catalog.join(self.features, "row_id")
        return store.write_many("model", {
            "catalog": serving, "features": self.features,
            "scaler": self.scaler.coalesce(1), "roles": self.roles.coalesce(1)})

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return TableStore(spark, folder).exists("model")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "SimilarityModel":
        current = TableStore(spark, folder).current("model")
        if current is None:
            raise FileNotFoundError(f"no saved model in {folder}")
        read = spark.read
        return SimilarityModel(
            catalog=read.schema(CLUSTERED_CATALOG).parquet(f"{current}/catalog"),
            features=read.schema(FEATURES).parquet(f"{current}/features"),
            scaler=read.schema(SCALER).parquet(f"{current}/scaler"),
            roles=read.schema(ROLES).parquet(f"{current}/roles"),
            serving=read.schema(SERVING).parquet(f"{current}/catalog"))

    def rows(self) -> DataFrame:
        """Catalogue rows with their vectors."""
        if self.serving is not None:
            return self.serving
        return self.catalog.join(self.features, "row_id")


def build_model(clustered: DataFrame) -> SimilarityModel:
    """Fit the model from the clustered catalogue.

    Model rows are the clustered rows with all distance features, deduplicated
    once more by (title, artist).  On a clean catalogue that removes nothing, and no row is moved.
    """
    rows, song = model_rows(clustered), ["track_name", "artist"]
    if clean.keys_repeat(rows, [song]):
        rows = clean.dedup_cascade(rows, [song], "row_id").persist()
    # Fitted once, so that the saved scaler is exactly the one behind the vectors.
    scaler = clustered.sparkSession.createDataFrame(
        similarity_scaler(rows).select(F.col("position").cast("int"), "feature", "mean", "scale").collect(), SCALER)
    serving = with_features(rows, scaler).select(*[f.name for f in SERVING.fields])
    return SimilarityModel(catalog=serving.select(*[f.name for f in CLUSTERED_CATALOG.fields]),
                           features=serving.select("row_id", "features"), scaler=scaler,
                           roles=roles_table(clustered.sparkSession), serving=serving)
