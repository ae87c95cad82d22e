"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   rows_per_label: int) -> DataFrame:
    """``text, label, half`` of at most ``rows_per_label`` documents for each of 0 and 1.

    Rows of the fold ``held_out`` are left out.  Documents are taken in the order of a hash
    of their id; ``half`` (0 or 1) splits them for fitting in two steps.
    """
    usable = labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)).select(
        "doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("order"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy("order", "doc_id").limit(rows_per_label)
        chosen = part if chosen is None else chosen.union(part)
    chosen = chosen.select("doc_id", "label", F.pmod("order", F.lit(2)).cast("int").alias("half"))
    # twice rows_per_label short rows at most
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "half")
