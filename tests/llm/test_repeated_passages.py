import hashlib
import re
from collections import Counter

import numpy as np

from sonara.llm import repeated_passages as module
from sonara.llm.repeated_passages import documents_without_repeats, remove_repeated_passages, symbols, window_names, window_symbols


def plain_removal(rows, window):
    """Brute force over (doc_id, text) rows."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    often = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = set()
        for i in range(len(t) - window + 1):
            if often[tuple(t[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc, len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return sorted(out)


def made_up_texts(rng, count, window):
    """Texts over a small vocabulary with passages, runs and periods that occur again."""
    words = ["a", "b", "B", "é", "cc", "dd", "e f", "g", "h"]
    passages = [rng.choice(words, rng.integers(window - 1, 4 * window)).tolist() for _ in range(6)]
    texts = []
    for i in range(count):
        parts = []
        for _ in range(rng.integers(1, 5)):
            parts += rng.choice(words, rng.integers(0, 3 * window)).tolist()
            kind = rng.integers(0, 6)
            parts += (passages[rng.integers(0, 6)] if kind < 2 else ["run"] * int(rng.integers(1, 3 * window)) if kind == 2
                      else ["x", "y", "z"] * int(rng.integers(1, window)) if kind == 3 else [str(i)])
        texts.append("\n".join(parts) if i % 7 == 0 else "  ".join(parts))
    return texts


def test_equal_windows_have_equal_symbols():
    rng = np.random.default_rng(1)
    for window in (5, 12, 35):
        words = rng.integers(0, 4, 40_000).astype(np.uint64)
        words[::3] = rng.integers(0, 1000, len(words[::3]))
        for _ in range(100):  # copy passages about
            a, b, n = rng.integers(0, 39_000, 2).tolist() + [int(rng.integers(window, 200))]
            words[b:b + n] = words[a:a + n].copy()
        counts = rng.multinomial(len(words), np.ones(60) / 60)
        names, found = window_names(words, window), window_symbols(words, counts, window)
        text = np.repeat(np.arange(60), counts)
        whole = text[:len(names)] == text[window - 1:]
        first = {}
        for name, symbol in zip(names[whole].tolist(), found[:len(names)][whole].tolist()):
            assert first.setdefault(name, symbol) == symbol
        assert len(first) < whole.sum() - 1000
        if window == 35:
            assert (found[:len(names)][whole] > 0).mean() > 0.9


def test_symbols_cover_the_texts():
    words = np.random.default_rng(2).integers(0, 5, 5000).astype(np.uint64)
    _, start, end, low, high = symbols(words, np.array([2000, 0, 3000]))
    assert start[0] == 0 and end[-1] == 5000 and (start[1:] == end[:-1]).all() and 2000 in start
    assert (low <= start).all() and (high >= end).all() and len(start) < 2500


def test_odd_rows_and_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    texts = made_up_texts(rng, 120, 8)
    rows = list(enumerate(texts)) + [(200, None), (201, ""), (202, " \t\n"), (203, texts[3]), (203, texts[3]),
                                     (204, "one two"), (204, "one two"), (205, "w " * 5000), (206, " ".join(texts))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, windows int").repartition(5)
    expected = plain_removal(rows, 8)
    assert sorted(map(tuple, remove_repeated_passages(table, 8).collect())) == expected
    monkeypatch.setattr(module, "FREQUENT", 3)  # many frequent symbols, and several receiving tasks
    monkeypatch.setattr(module, "PART_BYTES", 5000)
    assert sorted(map(tuple, remove_repeated_passages(table, 8).collect())) == expected
    assert remove_repeated_passages(table.where("doc_id < 0")).count() == 0


def test_given_table(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = [(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in
                plain_removal([tuple(r) for r in rows], 35)]
    assert sorted(map(tuple, documents_without_repeats(spark, sf_small).collect())) == sorted(expected)
    assert sum(r[2] for r in expected) > 0
