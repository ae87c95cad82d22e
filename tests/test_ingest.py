"""CSV exports, missing values, stage hand-over, streams over folders and label search."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonara.functions.expressions import clamp
from sonara.jobs import build
from sonara.plans import catalog
from sonara.sources.schemas import TRACK_LISTINGS
from sonara.sources.tables import NA_VALUES, TableStore, read_csv


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    # Made-up export: other column order, an unnamed index, an unknown column, missing values.
    (tmp_path / "a.csv").write_text(
        'tempo,track_name,,artists,unknown,energy,track_id\n1.5,"a ""b"", c",7,X,1,NaN,t1\n,NA,8," y\nz ",2,0.5,""\n')
    got = read_csv(spark, str(tmp_path), _schema("row_id", "track_id", "track_name", "artists", "energy", "tempo"),
                   na_values=NA_VALUES)
    assert sorted(map(tuple, got.collect())) == [(7, "t1", 'a "b", c', "X", None, 1.5), (8, None, None, " y\nz ", 0.5, None)]


def _schema(*names):
    return StructType([TRACK_LISTINGS[n] for n in names])


def test_nan_is_missing_and_clamp_keeps_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 0.5)], "row_id long, energy double")
    assert [r.energy for r in catalog.as_declared(df).orderBy("row_id").collect()] == [None, 0.5]
    got = spark.createDataFrame([(None,), (-1.0,), (2.0,)], "x double").select(clamp("x").alias("x")).collect()
    assert [r.x for r in got] == [None, 0.0, 1.0]


def test_a_stop_between_parts_leaves_no_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    good = spark.range(3)
    with pytest.raises(Exception):
        store.write_many("stage", {"rows": good, "other": good.select(F.raise_error(F.lit("stopped")))})
    assert not store.exists("stage")
    store.write_many("stage", {"rows": good, "other": good})
    assert store.read("stage", part="other").count() == 3


def test_validation_passes_raw_rows_on(spark, sf_small):
    reasons = build.validate_listings(spark, sf_small)
    ws = catalog.Workspace(spark, sf_small)
    passed, held = ws.store.read("validation", part="passed"), ws.store.read("validation", part="quarantined")
    raw = ws.listings()
    assert passed.columns == raw.columns
    assert passed.exceptAll(raw).count() == 0 and passed.count() + held.count() == raw.count()
    assert sum(len(r.reasons) for r in held.collect()) == reasons.count()
