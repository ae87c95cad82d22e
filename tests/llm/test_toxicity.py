"""Clause events, and accuracy on documents that were held out."""

import random

from pyspark.sql import functions as F

from sonara.llm import toxicity


def events(text, insults=frozenset({"fool$", "dolt"})):
    counts = toxicity.ClauseMatcher(set(insults)).events(text)
    return {e: int(n) for e, n in zip(toxicity.EVENTS, counts) if n}


def test_clauses():
    # Made-up sentences for the test.
    assert events("What a fool.") == {"i": 1}
    assert events("You are a fool, a doltish one.") == {"I": 1, "i": 1}
    assert events("He is not a fool.") == {"j": 1}
    assert events("He is not here. A fool!") == {"i": 1}
    assert events("She said he was a FOOL") == {"q": 1}
    assert events("you kill me; foolish") == {"T": 1}
    assert events("I will kill you") == events("kill all of you") == {"T": 1}
    assert events("They kill time. You too") == {"t": 1}
    assert events("I hope you die") == events("You will suffer.") == events("you deserve to rot") == {"T": 1}
    assert events("He will die") == events("you left the dead tree") == events("Er will die Kinder sehen") == {}
    assert events("she wrote that you should suffer") == {"Q": 1}
    assert events("a doltish fool") == {"i": 1}
    assert events(None) == events("") == events(" \n") == events("a dol") == {}


def test_held_out_accuracy(spark, data_root):
    got = toxicity.toxic_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    hits = {(r[0], r[1]): r[2] for r in got.join(labels, "doc_id").where("held_out")
            .groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] >= 0.9 * (hits[1, 1] + hits.get((1, 0), 0))
    assert hits.get((0, 1), 0) <= 0.01 * hits[0, 0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "so " * 60_000 + "dolt", "z")],
                                 "doc_id long, text string, score string")
    scores = dict(toxicity.score_toxicity(docs, {"dolt$"}, toxicity.PRIOR).collect())
    assert scores[1] == scores[2] < scores[3]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    insults, weights = toxicity.learn(toxicity.training_texts(docs, labels, "toxic", 5, 0, 10))
    assert insults == set() and (weights == toxicity.PRIOR).all()
    assert toxicity.score_toxicity(docs.where(F.lit(False)), insults, weights).collect() == []


def test_rare_insults_are_learned(spark):
    # Made-up words: one toxic document in a hundred has only the rare insult; a copied one has a harmless word.
    rng = random.Random(5)

    def some(word):
        return " ".join([*("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(8)), word])
    rows = [(some("zounder" if i % 100 == 0 else "doltish"), 1) for i in range(4000)] + [(some("fine"), 0) for _ in range(4000)]
    rows += [("this very passage has a harmless teapot", 1)] * 100
    insults = toxicity.learn_insults(spark.createDataFrame(rows, "text string, label int"))
    assert {"zounder$", "doltish$"} <= insults and not {"teapot$", "fine$"} & insults
