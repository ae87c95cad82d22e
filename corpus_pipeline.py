"""From raw documents to token ids: filter, deduplicate, sanitise, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm import byte_bpe, mixing, ngram_join, privacy, quality_rules
from sonara.llm.scratch import Scratch
from sonara.llm.vocabulary import read_ranks


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.distinct_documents(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and revealing terms replaced."""
    return privacy.sanitise(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time that the mix takes a document."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, text_sha256``; the digest is of the decoded ids."""
    ranks = read_ranks(spark)
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", filter_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    scratch = Scratch(spark, "pipeline")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = scratch.keep(stage(spark, docs, sf_dir), table)
        if before:
            scratch.drop(before)
        before = table
    return docs
