"""Targets and quotas equal step-by-step calculations; the mix meets its targets."""

import random
from collections import defaultdict

import pytest

from sonara.llm import mixing


def stepwise_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]
        free -= over
    return target


def made_up_documents():
    rng = random.Random(4)
    rows = []
    for i in range(900):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "d", "é", None, "Z", "tiny"] if i % 50 else ["tiny"])
        text = " ".join(rng.choice(["x", "yy", "z\n"]) for _ in range(rng.choice([0, 1, 20, 200, 900])))
        rows.append((i, rng.choice([text, " " + text]), source, 1))
    return rows + [(900, None, "empty", 1), (901, "", "b", 1), (902, "x " * 60_000, "b", 1), (902, "x y", "b", 1)]


@pytest.mark.parametrize("shard_words", [mixing.SHARD, 30_000])
def test_mix(spark, shard_words):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want, taken = stepwise_targets(sizes), defaultdict(int)
    got = mixing.mix_sources(docs, shard_words=shard_words).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    shards = sum(sizes.values()) // shard_words + 1
    for source, target in want.items():
        assert abs(taken[source] - target) <= mixing.BLOCK * shards, source
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(3), shard_words=shard_words).collect())

    mixed = mixing.mixed_documents(docs, shard_words=shard_words)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words == {s: n for s, n in taken.items() if n}


def test_quotas_follow_the_highest_quotients(spark):
    rng = random.Random(8)
    rows = [(f"s{i}", shard, rng.choice([0.0, 3.0, 80.0, 999.0, 70_000.0]) * rng.random()) for shard in range(6) for i in range(12)]
    got = {(r[0], r[1]): r[3] for r in mixing.shard_quotas(spark.createDataFrame(rows, "source string, shard int, wanted double")).collect()}
    for shard in range(6):
        wanted = {s: w for s, h, w in rows if h == shard}
        seats = dict.fromkeys(wanted, 0)
        for _ in range(round(sum(wanted.values()) / mixing.BLOCK)):
            best = max(sorted(wanted), key=lambda s: wanted[s] / (2 * seats[s] + 1))
            seats[best] += 1
        assert {s: got[s, shard] for s in wanted} == seats


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).collect() == mixing.mixed_documents(docs).collect() == []


def test_thin_sources_meet_their_target(spark):
    # Invented documents: a small source over far more shards than it has documents.
    rows = [(i, "x " * 150, "b" if i < 250 else "a") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs.where("doc_id < 250 or doc_id >= 2900"), shard_words=60).collect()
    for source in "ab":
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2 * mixing.BLOCK


def test_leading_blanks_do_not_shift_a_cut(spark):
    text = "\n\t" + " ".join(f"w{i}" for i in range(1000))
    docs = spark.createDataFrame([(1, text, "a"), (2, "x " * 300, "b")], "doc_id long, text string, source string")
    cut = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}[1]
    got = [r.text.split() for r in mixing.mixed_documents(docs).where("doc_id = 1").collect()]
    assert [f"w{i}" for i in range(cut.first, cut.last)] in got
