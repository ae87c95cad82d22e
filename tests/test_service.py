"""Searches, sessions and refreshes of the recommendation service, against brute force."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sonara.jobs import similarity
from sonara.operators.ordering import with_next
from sonara.plans.catalog import Workspace


@pytest.fixture(scope="module")
def model(spark, sf_small):
    """The model rows with their vectors, by ascending row id."""
    return Workspace(spark, sf_small).model().rows().toPandas().sort_values("row_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def searches(sf_small):
    log = pd.read_parquet(os.path.join(sf_small, "label_searches.parquet")).drop_duplicates("search_id")
    return log.assign(searched_at=log.searched_at.dt.tz_localize(None))


def nearest_rows(model, point, left_out, n=10):
    """Brute force: the n rows nearest a point, as (rank, row_id, distance)."""
    distance = np.sqrt(((np.vstack(model.features) - np.asarray(point)) ** 2).sum(1))
    order = [i for i in np.lexsort((model.row_id, distance)) if model.row_id[i] not in left_out][:n]
    return [(rank + 1, int(model.row_id[i]), round(float(distance[i]), 9)) for rank, i in enumerate(order)]


def test_sessions_get_tracks_near_their_average_pick(spark, sf_small, model, searches):
    vectors = dict(zip(model.row_id, model.features))
    picks = defaultdict(set)
    for session, row in zip(searches.session_id, searches.picked_row_id):
        if row in vectors:
            picks[session].add(row)
    got = defaultdict(list)
    for r in similarity.session_recommendations(spark, sf_small).collect():
        got[r.session_id].append((r.rank, r.row_id, round(r.distance, 9)))
    assert set(got) == set(picks)
    for session, rows in picks.items():
        assert sorted(got[session]) == nearest_rows(model, np.mean([vectors[r] for r in rows], axis=0), rows)
    single = next(s for s, rows in picks.items() if len(rows) == 1)
    same = similarity.pick_recommendations(spark, sf_small).where(f"picked_row_id = {int(*picks[single])}")
    assert sorted(got[single]) == sorted((r.rank, r.row_id, round(r.distance, 9)) for r in same.collect())


def test_a_huge_number_of_results_is_answered(spark, sf_small, model):
    from sonara.plans import similarity as plan
    rows = Workspace(spark, sf_small).model().rows().limit(40).persist()
    title = rows.orderBy("row_id").first().track_name
    requests = spark.createDataFrame([(1, title, 2**31 - 1), (2, title, 1), (3, title, 0), (4, None, 5)],
                                     "request_id long, title string, n int")
    got = plan.answer_requests(rows, requests).groupBy("request_id", "status").agg(F.count("rank")).collect()
    assert sorted(map(tuple, got)) == [(1, "ok", 39), (2, "ok", 1), (3, "ok", 0), (4, "not_found", 0)]


def test_next_value_across_buckets(spark):
    rows = [("a", 1), ("a", 2), ("a", 25), ("a", 47), ("b", 3), ("c", 9), ("c", 10)]
    got = with_next(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", F.floor(F.col("v") / 10), "then")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("a", 1, 2), ("a", 2, 25), ("a", 25, 47), ("a", 47, None), ("b", 3, None), ("c", 9, 10), ("c", 10, None)]
