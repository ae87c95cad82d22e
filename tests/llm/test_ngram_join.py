"""The n-gram join equals a comparison of every pair."""

import random

import numpy as np
import pytest

from sonara.llm import ngram_join


def brute_force(rows, words=5, percent=75):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for _ in ids:
        moved = False
        for a in ids:
            for b in ids:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    moved |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
        if not moved:
            break
    return {d: (len(sets[d]), group[d]) for d in ids}


def made_up_texts():
    """Random word sequences with copies, small and large edits and a shared passage."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows, n = [], 0
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 12, 30, 80, 200]))]
        if rng.random() < 0.4:
            words[1:1] = passage
        for _ in range(rng.randint(1, 4)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((n, " ".join(copy)))
            n += 1
    odd = [None, "", " \t\n", "one", "One", "two words", "two\x0bwords", "A b C d e", "a B c D e", "Été été",
           "été été", "a b", "a b", "x " * 50, "x " * 60, "long " + "y" * 100_000]
    return rows + [(n + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ITEMS", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(d, t, "other", 1) for d, t in rows], "doc_id long, text string, size string, key int")
    got = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_jaccard_join(docs.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_jaccard_join(docs).collect() == []


def test_linking_a_chain_of_sets():
    items = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 12, 2)]
    ids = np.array([9, 4, 7, 1, 5, 3])
    links = ngram_join.link_sets(ids, np.full(6, 20), items, 75)
    assert {u for u, _ in links} == set(ids) and {v for _, v in links} == {1}
