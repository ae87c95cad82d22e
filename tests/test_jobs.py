import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sonara.jobs import build, similarity
from sonara.plans.catalog import Workspace
from sonara.sources.tables import input_fingerprint


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_dir(sf_small):
    """A copy of the small tables with the request log split into three files by arrival."""
    folder = tempfile.mkdtemp(prefix="split-")
    for name in ("track_listings", "listing_updates", "label_searches", "embeddings"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), folder)
    req = pq.read_table(os.path.join(sf_small, "title_requests.parquet")).sort_by("received_at")
    for i, (start, stop) in enumerate([(0, 200), (200, 400), (400, req.num_rows)]):
        pq.write_table(req.slice(start, stop - start), os.path.join(folder, f"title_requests-{i}.parquet"))
    # The batch jobs read the whole log; the streams see three arrivals and then
    # the whole log again, a redelivery of every request.
    pq.write_table(req, os.path.join(folder, "title_requests.parquet"))
    return folder


def test_full_build_counts_and_resume(spark, sf_small):
    first = dict((r.stage, r.rows) for r in build.full_catalog_build(spark, sf_small).collect())
    again = dict((r.stage, r.rows) for r in build.full_catalog_build(spark, sf_small).collect())
    assert first == again
    assert first["clean"] == first["scaled"] >= first["clustered"] == first["model"] > 0


def test_cluster_catalog_laws(spark, sf_small):
    df = build.cluster_catalog(spark, sf_small).toPandas()
    assert df.cluster.nunique() == 5
    assert df.groupby("cluster").cluster_name.nunique().max() == 1


def test_all_tracks_equal_single_queries(spark, sf_small):
    top = similarity.all_tracks_top10(spark, sf_small).persist()
    for qid in [r.query_row_id for r in top.select("query_row_id").distinct().orderBy("query_row_id").limit(3).collect()]:
        one = similarity.recommend_by_id(spark, sf_small, row_id=qid)
        want = [round(r.distance, 4) for r in one.orderBy("rank").collect()]
        got = [round(r.distance, 4) for r in top.where(F.col("query_row_id") == qid).orderBy("rank").collect()]
        assert got == want


def test_resolve_matches_python(spark, sf_small):
    got = {r.title: (r.row_id, r.tier, r.matches) for r in similarity.resolve_track(spark, sf_small).collect()}
    model = build.build_similarity_model(spark, sf_small).select("row_id")
    cat = (build.cluster_catalog(spark, sf_small).join(model, "row_id")
           .select("row_id", "track_name").orderBy("row_id").toPandas())
    titles = [(int(r.row_id), r.track_name.lower()) for r in cat.itertuples() if r.track_name is not None]
    for text in list(got)[:80]:
        t = text.lower()
        exact = [i for i, s in titles if s == t]
        sub = [i for i, s in titles if t in s]
        want = (exact[0], "exact", len(exact)) if exact else ((sub[0], "substring", len(sub)) if sub else (None, None, 0))
        assert got[text] == want, text


def test_approx_similar_tracks_recall(spark, sf_small):
    exact = similarity.all_tracks_top10(spark, sf_small).select("query_row_id", "row_id")
    approx = similarity.approx_similar_tracks(spark, sf_small).select("query_row_id", "row_id")
    hit = approx.join(exact, ["query_row_id", "row_id"]).count()
    total = exact.count()
    assert approx.groupBy("query_row_id").count().where("count > 10").count() == 0
    # Hashing trades exactness for speed but must keep most true neighbours.
    assert hit / total > 0.5


def test_ward_full_catalog_groups(spark, sf_small):
    from sonara.jobs import clusters
    out = clusters.ward_full_catalog(spark, sf_small, micro=60, k=5)
    model = build.cluster_catalog(spark, sf_small).count()
    assert out.count() == model and out.select("row_id").distinct().count() == model
    assert out.select("grp").distinct().count() == 5
    # Rows of one micro-cluster share a group.
    assert out.groupBy("micro").agg(F.countDistinct("grp").alias("g")).where("g > 1").count() == 0


def test_fingerprint_follows_the_files_of_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    os.mkdir(os.path.join(folder, "t.parquet"))
    prints = set()
    for text in ("a", "bb", "ccc"):
        with open(os.path.join(folder, "t.parquet", "part-0"), "w") as part:
            part.write(text)
        prints |= {input_fingerprint(spark, folder, ["t"]) for _ in range(2)}
    assert len(prints) == 3


def test_exports_and_models_are_written_once(spark, sf_small):
    store = Workspace(spark, sf_small).store
    for job, table in ((build.csv_roundtrip, "clean_csv"), (build.model_roundtrip, "model_copy/model")):
        first, version = job(spark, sf_small).count(), store.current(table)
        assert job(spark, sf_small).count() == first > 0 and store.current(table) == version
