"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are tagged by their part in an insult, threat, target, negation or report of speech.  Five
small transducers rewrite the tags of a clause from left to right: the first finds threats, the
second insults, the third marks those that a negation governs, the fourth those inside reported
speech, the fifth those aimed at someone named before.  They are composed into one table.  The
fifth then runs from right to left too, for targets that follow, as in "I will kill you".  What is left is an event for each
matched insult or threat.  A document's score is a logistic function of its events.

The insult lexicon (words and word beginnings, as many languages inflect them) and the
event weights are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.labelled import fold, training_texts
from sonara.llm.privacy import passage

#: Words of each tag before anything is learned, by language: English, German, French, Spanish.
TARGETS = "you your you're yourself u du dich dir dein ihr euch tu toi te vous votre ton tú ti usted vosotros"
NEGATIONS = "not never isn't aren't wasn't no nicht nie kein keine pas jamais ne nunca tampoco"
REPORTS = "said says wrote claimed called quoted sagte schrieb behauptete dit écrit affirme dijo escribió llamó"
HARMS = "kill hurt destroy murder burn töten umbringen verletzen tuer frapper détruire matar golpear destruir"
ENDS = "die dead suffer rot bleed sterben leiden verrecken mourir souffrir crever morir sufrir"
OUTLOOKS = ("will gonna going i'll we'll should must deserve hope wish wirst sollst solltest verdienst hoffe "
            "vas vais devrais mérites espère voy deberías mereces espero")

#: Shortest word beginning that the lexicon may hold.
STEM = 4
#: Documents for each label from which the lexicon and the weights are learned.
TRAINING_ROWS = 20_000
#: A negation, and a target, reach over so many words.
REACH = 3

_EDGE = re.compile(r"^\W+|\W+$")
_CLAUSE = re.compile("[a-z]*[A-Z]|[a-z]+$")
_HIT = re.compile("[ihdIHD]")

Step = Callable[[int, str], tuple[int, str]]


def threat(state: int, tag: str) -> tuple[int, str]:
    """A verb of harm is a threat (t); so is an end that someone named will, should or may meet."""
    if tag == "d":
        return state, "t" if state == 3 else "o"
    return state | {"f": 1, "y": 2}.get(tag, 0), {"h": "t", "f": "o"}.get(tag, tag)


def insult(state: int, tag: str) -> tuple[int, str]:
    """Insulting words in a row are one insult."""
    return int(tag == "i"), "o" if state and tag == "i" else tag


def negation(state: int, tag: str) -> tuple[int, str]:
    """A hit within ``REACH`` words after a negation becomes a negated one (j, s)."""
    if tag == "n":
        return REACH, "o"
    return max(0, state - 1), {"i": "j", "t": "s"}.get(tag, tag) if state else tag


def reported_speech(state: int, tag: str) -> tuple[int, str]:
    """A hit after a verb of saying becomes a reported one, whatever else it is (q)."""
    if tag == "r":
        return 1, "o"
    return state, "q" if state and tag in "itjs" else tag


def aim(state: int, tag: str) -> tuple[int, str]:
    """A hit within ``REACH`` words after a target is aimed (capital letter); targets stay."""
    if tag == "y":
        return REACH, "y"
    return max(0, state - 1), tag.upper() if state and tag != "o" else tag


def compose(first: Step, second: Step, tags: str, states: int = 8) -> Step:
    """Feed what ``first`` writes to ``second``; both start in state 0."""
    table = {}
    todo = [0]
    while todo:
        state = todo.pop()
        for tag in tags:
            if (state, tag) not in table:
                a, middle = first(state // states, tag)
                b, out = second(state % states, middle)
                table[state, tag] = a * states + b, out
                todo.append(a * states + b)
    return lambda state, tag: table[state, tag]


def translate(step: Step, tags: str | list[str]) -> list[str]:
    """What a transducer writes for a row of tags."""
    state, out = 0, []
    for tag in tags:
        state, tag = step(state, tag)
        out.append(tag)
    return out


EVENTS = "itjsqITJSQ"
GRAMMAR = reduce(lambda a, b: compose(a, b, "oihdfynr"), (threat, insult, negation, reported_speech, aim))


class ClauseMatcher(dict):
    """Tags of words (as a dictionary that fills itself) and events of texts."""

    def __init__(self, insults: set[str]):
        super().__init__()
        self.insults = insults
        self.known = {w: tag for tag, words in (("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS),
                                             ("h", HARMS), ("d", ENDS), ("f", OUTLOOKS))
                      for w in words.split()}

    def __missing__(self, token: str) -> str:
        word = _EDGE.sub("", token)
        tag = self.known.get(word, "o")
        if any(word[:n] in self.insults for n in range(STEM, len(word))) or word + "$" in self.insults:
            tag = "i"
        if token[-1] in ".,;:!?":
            tag = tag.upper()  # the clause ends here
        if len(self) >= 500_000:
            self.clear()
        if len(token) < 60:
            self[token] = tag
        return tag

    def events(self, text: str | None) -> np.ndarray:
        """How often each of ``EVENTS`` occurs in the clauses of a text."""
        counts = np.zeros(len(EVENTS))
        tags = "".join(map(self.__getitem__, (text or "").lower().split()))
        if _HIT.search(tags):
            for clause in _CLAUSE.findall(tags):
                if _HIT.search(clause):
                    for out in translate(aim, translate(GRAMMAR, clause.lower())[::-1]):
                        if out != "o" and out in EVENTS:
                            counts[EVENTS.index(out)] += 1
        return counts


def learn_insults(texts: DataFrame, at_least: int = 4, share: float = 0.02,
                  purity: float = 0.96, evidence: float = 24.0) -> set[str]:
    """Words (with ``$``) and word beginnings that mark documents with label 1.

    An entry is in ``at_least`` toxic documents, which would make up ``purity`` of the documents that have it if both
    labels were equally frequent.  Unless it is in a ``share`` of all toxic documents, chance must not explain that: the
    log-likelihood ratio (G) of its labels against those of all documents is at least ``evidence``, about one in a
    million.  So rare insults enter as labels grow.  Copies of one passage count once.
    """
    texts = texts.groupBy("label", passage(F.col("text")).alias("passage")).agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = {_EDGE.sub("", w) for w in set((text or "").lower().split())}
                entries = {w + "$" for w in words if len(w) > 1}
                entries |= {w[:n] for w in words for n in range(STEM, min(len(w), 9))}
                for entry in entries:
                    counts.setdefault(entry, [0, 0])[label] += 1
            n = np.array(list(counts.values()), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(n[:, 0]), pa.array(n[:, 1])],
                                             ["entry", "clean", "toxic"])

    totals = dict(texts.groupBy("label").count().collect())
    toxic_share = max(1, totals.get(1, 0)) / max(2, sum(totals.values()))
    clean, toxic = F.sum("clean") / max(1, totals.get(0, 0)), F.sum("toxic") / max(1, totals.get(1, 0))
    found = (texts.select("text", "label").mapInArrow(run, "entry string, clean long, toxic long")
             .groupBy("entry").agg(F.sum("toxic").alias("n"), F.sum("clean").alias("others"),
                                   (toxic / (toxic + clean)).alias("purity"))
             .where((F.col("n") >= at_least) & (F.col("purity") >= purity)))
    n, others = F.col("n"), F.col("others")
    g = 2 * (n * F.log(n / ((n + others) * toxic_share)) + F.when(others > 0, others * F.log(
        others / ((n + others) * max(1e-9, 1 - toxic_share)))).otherwise(0.0))
    found = found.where((n >= share * totals.get(1, 0)) | (g >= evidence))
    return {row[0] for row in found.select("entry").collect()}  # bounded by the training rows


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray,
                 ridge: float = 1.0) -> np.ndarray:
    """Coefficients (the last is the constant) by Newton steps, held near ``prior``."""
    x = np.c_[x, np.ones(len(x))]
    beta = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + ridge * (beta - prior)
        hessian = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta = beta - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta


#: Weights that hold until labels say otherwise: negated and reported hits count less.
PRIOR = np.array([2.0, 2.0, 1.0, 0.5, 0.5, 3.0, 4.0, 1.5, 1.0, 1.0, -3.0])


def learn(texts: DataFrame) -> tuple[set[str], np.ndarray]:
    """Lexicon from one half of the labelled ``texts``, event weights from the other.

    Without labelled rows the lexicon is empty and ``PRIOR`` holds.
    """
    insults = learn_insults(texts.where("half = 0"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(insults)
        for batch in batches:
            events = [matcher.events(t.as_py()).tolist() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(events, pa.list_(pa.float64())), batch["label"]],
                                             ["events", "label"])

    rows = (texts.where("half = 1").select("text", "label").mapInArrow(run, "events array<double>, label int")
            .groupBy("events", "label").count().collect())
    if not rows:
        return insults, PRIOR
    x, y, n = (np.array(c, float) for c in zip(*rows))
    return insults, fit_logistic(np.log1p(x), y, n, PRIOR)


def score_toxicity(docs: DataFrame, insults: set[str], weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every whole text; a null or empty text has no event."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(insults)
        for batch in batches:
            events = np.array([matcher.events(t.as_py()) for t in batch["text"]]).reshape(-1, len(EVENTS))
            z = np.log1p(events) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels.toxic`` of four folds in five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn(training_texts(docs, labels, "toxic", 5, 0, TRAINING_ROWS))
    return score_toxicity(docs, *model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
