"""Base statistics equal a plain count; the verdict separates labelled junk from prose."""

import random
import re
from collections import Counter

from sonara.llm import quality_rules


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\r\n", "one", "a b c", "a b c a b c", "a a a a", " x\n x\nx \n\n\n", "é | ü ß <b>\x1cz",
             "same line\nsame line\n" * 40, "w " * 30_000]
    return texts + ["".join(rng.choice(["a ", "b ", "c ", "d\n", "#e ", "é  "]) for _ in range(rng.randint(1, 90)))
                    for _ in range(150)]


def test_statistics(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, cells string")
    rows = quality_rules.apply_quality_rules(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n = plain_statistics(texts[row.doc_id])
        assert tuple(row[1:6]) == n, texts[row.doc_id][:60]
        assert row.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert row.kept is not None and not (row.base_failed and row.kept)
    assert quality_rules.apply_quality_rules(docs.limit(0)).collect() == []


def test_verdict_against_labels(spark, data_root):
    got = quality_rules.judged_documents(spark, f"{data_root}/sf0.1").where("not base_failed")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    n = {(r[0], r[1]): r[2] for r in got.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert n.get((1, False), 0) <= 0.001 * n[1, True]
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0))
