import os
import tempfile

from pyspark.sql import functions as F

from sonara.operators import clean
from sonara.plans import catalog, music
from sonara.sources.schemas import CATALOG
from sonara.sources.tables import TableStore, read_csv, write_csv


def test_dedup_order_matters(spark):
    rows = [(0, "A", "x", "p"), (1, "A", "y", "q"), (2, "B", "y", "q"), (3, "C", "x", "p"),
            (4, "D", None, None), (5, "E", None, None), (6, "F", "X", "p")]
    df = spark.createDataFrame(rows, "row_id long, track_id string, track_name string, artist string")
    kept = clean.dedup_cascade(df, music.DEDUP_KEYS, "row_id")
    assert sorted(r.row_id for r in kept.collect()) == [0, 2, 4, 6]
    wrong = clean.dedup_cascade(df, list(reversed(music.DEDUP_KEYS)), "row_id")
    assert sorted(r.row_id for r in wrong.collect()) == [0, 4, 6]
    # Idempotent.
    again = clean.dedup_cascade(kept, music.DEDUP_KEYS, "row_id")
    assert sorted(r.row_id for r in again.collect()) == [0, 2, 4, 6]


def test_dedup_sorts_no_whole_rows(spark):
    df = spark.range(9).selectExpr("id as row_id", "cast(id % 5 as string) track_id", "'x' track_name", "'y' artist", "id as album_of_row")
    plan = clean.dedup_cascade(df, music.DEDUP_KEYS, "row_id")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert not [line for line in plan.splitlines() if "Sort" in line and "album_of_row" in line]


def test_dedup_shuffles_no_whole_rows(spark, monkeypatch):
    df = spark.range(-70, 200, 3).selectExpr("id as row_id", "cast(pmod(id, 41) as string) track_id",
                                             "cast(pmod(id, 23) as string) track_name", "'y' artist")
    tracks = {i % 41: i for i in reversed(range(-70, 200, 3))}
    songs = {i % 23: i for i in sorted(tracks.values(), reverse=True)}
    kept = clean.dedup_cascade(df, music.DEDUP_KEYS, "row_id")
    assert "Exchange hashpartitioning(row_id" not in kept._jdf.queryExecution().executedPlan().toString()
    # Row numbers that lie too far apart are joined in the other way.
    monkeypatch.setattr(clean, "MOST_WORDS", 0)
    joined = clean.dedup_cascade(df, music.DEDUP_KEYS, "row_id")
    assert sorted(r.row_id for r in kept.collect()) == sorted(r.row_id for r in joined.collect()) == sorted(songs.values())


def test_dedup_audit_counts(spark):
    rows = [(0, "A", "x", "p"), (1, "A", "y", "q"), (2, "B", "y", "q"), (3, "C", "x", "p")]
    df = spark.createDataFrame(rows, "row_id long, track_id string, track_name string, artist string")
    audit = {r.step: (r.kept, r.removed)
             for r in clean.dedup_audit(df, music.DEDUP_KEYS, "row_id", ["raw", "id", "name"]).collect()}
    assert audit == {"raw": (4, 0), "id": (3, 1), "name": (2, 1)}


def test_conform_and_recode(spark):
    df = spark.createDataFrame([(1, "t1", "a;b", "r-n-b", True), (2, "t2", None, "rock", False)],
                               "row_id long, track_id string, artists string, track_genre string, explicit boolean")
    out = clean.recode(clean.conform(df, music.CONFORM_MAP), "genre", music.GENRE_RECODE)
    assert out.columns == ["row_id", "track_id", "artist", "genre"]
    assert [r.genre for r in out.orderBy("row_id").collect()] == ["r&b", "rock"]


def test_validate_reasons(spark):
    df = spark.createDataFrame([(1, 0.5, 3), (2, None, 3), (3, 1.5, 3), (4, None, 12), (5, 0.0, 0)],
                               "row_id long, energy double, key int")
    out = clean.validate(df, "row_id", ["energy", "key"], ["energy"], ("key", 0, 11))
    got = sorted((r.row_id, r.reason) for r in out.collect())
    assert got == [(2, "null_feature"), (3, "out_of_range"), (4, "null_feature"), (4, "out_of_range")]


def _catalog_row(row_id, title, artist="A"):
    return (row_id, f"T{row_id}", title, artist, "alb", 1, "pop", 0.5, 0.5, 1, -5.0, 1, 0.1, 0.2, 0.3,
            0.4, 0.5, 120.0, 200000, 4)


def test_csv_roundtrip_keeps_odd_text(spark):
    # Made-up titles exercising the CSV dialect: quotes, commas, newlines, tabs,
    # Unicode, null versus empty string, and tokens that look like nulls.
    titles = ['say "hi", ok', "line one\nline two", "tab\there", "Ångström 東京 🎵", None, "", "NA",
              "null", "None", "  padded  "]
    rows = [_catalog_row(i, t) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, CATALOG)
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, folder)
    back = read_csv(spark, folder, CATALOG)
    assert sorted(back.collect()) == sorted(df.collect())
    nulls = read_csv(spark, folder, CATALOG, na_values=["NA"]).where(F.col("track_name").isNull()).count()
    assert nulls == 2


def test_table_store_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert not store.exists("t")
    store.write("t", spark.range(3))
    first = store.current("t")
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert store.current("t") != first
    # A reader holding the old version still sees a complete snapshot.
    assert spark.read.parquet(first).count() == 3


def test_clean_catalog_laws(spark, sf_small):
    listings = spark.read.parquet(os.path.join(sf_small, "track_listings.parquet"))
    out = catalog.clean_catalog(listings)
    n = out.count()
    assert out.select("track_id").distinct().count() == n
    assert out.groupBy("track_name", "artist").count().where("count > 1").count() == 0
    assert catalog.clean_catalog(out.withColumnRenamed("artist", "artists")
                                 .withColumnRenamed("album", "album_name")
                                 .withColumnRenamed("genre", "track_genre")).count() == n
    assert out.where(F.col("genre") == "r-n-b").count() == 0


def test_model_rows_are_only_moved_if_songs_repeat(spark):
    from sonara.plans.model import build_model
    from sonara.sources.schemas import CLUSTERED_CATALOG

    def clustered(*songs):
        texts = {"track_name": songs, "artist": ["a"] * len(songs)}
        rows = [tuple(texts[f.name][i] if f.name in texts else str(i) if f.dataType.typeName() == "string"
                      else float(i) if f.dataType.typeName() == "double" else i for f in CLUSTERED_CATALOG.fields)
                for i in range(len(songs))]
        return spark.createDataFrame(rows, CLUSTERED_CATALOG)

    model = build_model(clustered("x", None, "y"))
    assert "Exchange" not in model.serving._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.row_id for r in model.features.collect()) == [0, 1, 2]
    model = build_model(clustered("x", None, "x", None))
    assert sorted(r.row_id for r in model.features.collect()) == [0, 1]
    assert {r["mean"] for r in model.scaler.collect()} == {0.5}


def test_saved_model_holds_the_catalogue_once(spark, tmp_path):
    from sonara.plans.model import SimilarityModel, build_model
    from sonara.sources.schemas import CLUSTERED_CATALOG
    row = tuple({"string": "x", "double": 1.0}.get(f.dataType.typeName(), 1) for f in CLUSTERED_CATALOG.fields)
    folder = build_model(spark.createDataFrame([row], CLUSTERED_CATALOG)).save(str(tmp_path / "model"))
    assert sorted(os.listdir(folder)) == ["catalog", "features", "roles", "scaler"]
    model = SimilarityModel.load(spark, str(tmp_path / "model"))
    assert [tuple(r) for r in model.catalog.collect()] == [row]
    assert [tuple(r) for r in model.rows().collect()] == [(*row, model.features.first()["features"])]
