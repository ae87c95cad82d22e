"""Vocabulary files of byte-level tokenizers."""

from __future__ import annotations

import base64
import os

from pyspark.sql import SparkSession

#: How the vocabularies cut a text before pieces are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 text and id on each line.

    ``path`` may be on any store that Spark reads; by default it is ``RANK_FILE`` in the
    folder that the environment variable TOKENIZER_DIR names on the driver.
    """
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [row[0].encode() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}
