"""Encoding equals the tiktoken library's and decodes to the same bytes."""

import hashlib
import random
import struct

import pytest
import tiktoken

from sonara.llm import byte_bpe, vocabulary


@pytest.fixture(scope="module")
def ranks(spark):
    return vocabulary.read_ranks(spark)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Odd and random texts that stress spaces, long runs and rare characters."""
    rng = random.Random(1)
    texts = ["", " ", "  ", " a", "a ", "a  b", "a \n b\t c", "it's we'll  they'd", "x" * 3000, "ab" * 2000,
             " 　x \x1c y z", "Größe éléphant 東京 שלום 👩‍👩‍👧 ½ ٣", "1234567 +-*/ ###", "\n\n\n", "a\nb \r\n c",
             "0.1.2", "the " * 500, "\x00\x01", "aaa aaaa aaaaa"]
    letters = "aabcdeetinorsl  \n'.,éß1東"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(400)]
    return texts + ["".join(rng.choice("eratinson") for _ in range(40)) for _ in range(400)]


def test_equals_tiktoken(ranks, library):
    encoder = byte_bpe.BytePairEncoder(ranks)
    for text in made_up_texts():
        ids = encoder.encode(text)
        assert ids == struct.pack(f"<{len(ids) // 4}I", *library.encode_ordinary(text)), text[:80]
        assert encoder.decode(ids) == text.encode()


def test_digests_of_a_table(spark, ranks, library):
    texts = [*made_up_texts()[:30], None]
    docs = spark.createDataFrame([(i, "other", t) for i, t in enumerate(texts)], "doc_id long, decoded string, text string")
    for doc_id, n, ids_sha, text_sha in byte_bpe.token_digests(docs, ranks).collect():
        ids = library.encode_ordinary(texts[doc_id] or "")
        assert (n, ids_sha) == (len(ids), hashlib.sha256(struct.pack(f"<{n}I", *ids)).hexdigest())
        assert text_sha == hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()
    assert byte_bpe.token_digests(docs.limit(0), ranks).collect() == []
