import re
from collections import Counter, defaultdict

import numpy as np

from sonara.llm import source_divergence as module
from sonara.llm.source_divergence import document_source_divergence, pair_sums, shares, source_divergence


def plain_divergence(rows):
    """Brute force over (text, lang, source) rows, with Python's whole numbers."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        sources = sorted(s for g, s in counts if g == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q = share(whole)
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode()) for t in kept
                     if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def test_bitmaps_equal_brute_force():
    rng = np.random.default_rng(3)
    counts = rng.poisson(rng.pareto(1, 500)[None] * 2, (6, 500))
    counts[4] = 0
    totals = counts.sum(1)
    source, term = np.nonzero(counts)
    found = pair_sums(source, term, counts[source, term], totals, 900, 500)
    p = [[1 + 10**9 * (int(c) + 2) // (int(n) + 1800) for c in row] for row, n in zip(counts, totals)]
    for a in range(6):
        for b in range(6):
            assert a == b or found[a, b] == sum((x - y)**2 // (x + y) for x, y in zip(p[a], p[b]))


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 7, 10**13 - 3]), np.array([10**13, 10**13 + 1, 10**13])
    assert shares(count, total, 12345).tolist() == [
        1 + 10**9 * (int(c) + 2) // (int(n) + 24690) for c, n in zip(count, total)]


def test_odd_rows_and_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = ["Ärger", "ärger", "über", "Tee", "tee", "x1y", "don't", "ПРИВЕТ", "a-b", " ", "zoo", "q"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30))), ["en", "de", None][i % 3], ["a", "b", "", None, "ü"][i % 5])
            for i in range(400)]
    rows += [(None, "en", "empty"), ("", "fr", "one"), ("rare words", "fr", "two"), (None, "it", None), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term long")
    assert sorted(map(tuple, source_divergence(table).collect())) == plain_divergence(rows)
    monkeypatch.setattr(module, "BLOCK", 15)  # terms in several blocks
    assert sorted(map(tuple, source_divergence(table).collect())) == plain_divergence(rows)
    assert source_divergence(table.where("term = 0")).count() == 0


def test_long_text_in_pieces(monkeypatch):
    monkeypatch.setattr(module, "PIECE", 7)
    text = "One two  THREE, fourfivesixseven é".encode()
    assert [t for part in module.terms_of(text) for t in part] == [b"one", b"two", b"three", b"fourfivesixseven", "é".encode()]


def test_given_table(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("text", "lang", "source").collect()
    found = sorted(map(tuple, document_source_divergence(spark, sf_small).collect()))
    assert found == plain_divergence([tuple(r) for r in rows])
