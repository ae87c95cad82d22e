"""Quality rules: text statistics, and a likelihood ratio of hashed n-grams.

A document passes if its base statistics are sound and its words look like those of trusted
documents.  Two multinomials over hashed one- and two-word n-grams are counted over all
documents: one over trusted documents (those with clearly sound statistics), one over the
whole raw corpus.  A document's mean log-likelihood ratio per n-gram must reach a fixed
threshold.  Everything runs as DataFrame functions; each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Cells of the hashed multinomials.
CELLS = 10_000
#: Least mean log-likelihood ratio (trusted to raw) per n-gram of a kept document.
THRESHOLD = -0.07


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once although ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(windows: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more.

    ``windows`` has a hash per window.  Equal ones are found by sorting; the places of all
    of them, in order, then add up to three words each, less where the next one overlaps.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        equal = F.filter(ordered, lambda w, i: (F.get(ordered, i + 1)["h"] == w["h"])
                         | ((i > 0) & (F.get(ordered, i - 1)["h"] == w["h"])))
        return bind(F.sort_array(F.transform(equal, lambda w: w["p"])), covered)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        bind(F.sort_array(F.transform(windows, lambda h, p: F.struct(h.alias("h"), p.alias("p")))), places))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep``, the base statistics and ``cells``, the hashed words, of every whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda last, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), last))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            bind(windows(w), _repeat_words).alias("n_repeat_words"),
            F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(CELLS)).cast("short")).alias("cells"))

    def duplicates(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    words = F.filter(F.split(F.col("t"), SPACES), lambda w: w != "")
    lines = F.filter(F.split(F.col("t"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = docs.select(*keep).columns
    return docs.select(*keep, text.alias("t")).select(
        *kept, bind(words, of_words).alias("s"), F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, duplicates).alias("n_dup_lines")).select(
        *kept, "s.n_words", "s.word_chars", "n_symbols", "n_dup_lines", "s.n_repeat_words", "s.cells")


def _ngrams(cells: Column) -> Column:
    """Cells of a text's words and of its pairs of neighbouring words."""
    return F.concat(cells.cast("array<int>"), F.transform(
        F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0))),
        lambda b, i: F.pmod(F.get(cells, i).cast("int") * 8191 + b * 131 + 7, F.lit(CELLS))))


def likelihood_ratios(statistics: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency of each of the ``CELLS`` cells (add-one smoothed)."""
    trusted = ((F.col("n_words") >= 50) & (F.col("n_dup_lines") == 0) & (F.col("n_symbols") * 100 <= F.col("n_words"))
               & (F.col("n_repeat_words") * 20 <= F.col("n_words")))
    counts = (statistics.select(trusted.cast("int").alias("trusted"), F.explode(bind(F.col("cells"), _ngrams)).alias("cell"))
              .groupBy("cell").agg(F.count("*"), F.sum("trusted")).collect())  # CELLS rows at most
    raw, target = np.ones(CELLS), np.ones(CELLS)
    for cell, n, good in counts:
        raw[cell] += n
        target[cell] += good
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def with_verdict(statistics: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``base_failed``, ``ratio`` and ``kept`` in place of ``cells``."""
    table = F.lit(ratios)
    ratio = bind(bind(F.col("cells"), _ngrams), lambda n: F.aggregate(
        n, F.lit(0.0), lambda total, cell: total + F.get(table, cell)) / F.greatest(F.size(n), F.lit(1)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (statistics.withColumn("ratio", ratio).drop("cells").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)))


def apply_quality_rules(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, ratio``.  Words are runs of characters other than ASCII blanks.
    The base rules fail texts of fewer than 50 words and texts more than half of whose
    words lie in repeated 3-word windows; null, empty and blank texts have no words and
    fail.  Equal texts get equal verdicts.  With no trusted document at all, ratios are
    near zero and the base rules decide.
    """
    table = Scratch(docs.sparkSession, "quality-rules").keep(text_statistics(docs, "doc_id"), "statistics")
    return with_verdict(table, likelihood_ratios(table), threshold).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "ratio")


def good_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Reads the texts twice, once for the counts, and shuffles none of them.
    """
    ratios = likelihood_ratios(text_statistics(docs))
    rows = text_statistics(docs, F.struct(*docs.columns).alias("doc"))
    judged = with_verdict(rows, ratios, threshold)
    # A plain filter would be moved down and compute the statistics again for each use of them.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")).select("doc.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules applied to all ``documents``."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
