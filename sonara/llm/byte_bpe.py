"""Byte-level BPE encoding and decoding in time linear in the text.

The merges of BPE are not replayed.  A sequence of tokens is the BPE encoding of its bytes
exactly if every two neighbours are *compatible*: encoding the bytes of just these two
gives these two back.  An Aho-Corasick automaton finds the longest token at each position
(bytes are mapped to the 256 Latin-1 characters for it); the encoder takes the longest
token that is compatible with the one before, and steps back when none fits.  Whether two
tokens are compatible is remembered, and so are the ids of whole words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.vocabulary import SPLIT_PATTERN, read_ranks

#: Bytes of words, and of pairs of tokens, that a worker remembers; when full, it starts afresh.
REMEMBERED = 64_000_000
ENTRY_BYTES = 100  # that a dict needs for an entry, about
#: Longer words are encoded each time.
REMEMBERED_LENGTH = 60

#: Documents whose results a worker holds at once.
ROWS = 128

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s | \s")


class _Memory(dict):
    """Results by argument, computed when first asked for."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.held = 0

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= REMEMBERED_LENGTH:
            self.held += getsizeof(key) + getsizeof(value) + ENTRY_BYTES
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            self[key] = value
        return value


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; ids are packed as little-endian uint32."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.tokens = token_table(ranks)
        self.halves = {}  # the last merge that forms a token; a single byte has none
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1 and (pair := self._last_merge(token, rank)):
                self.halves[rank] = pair
        usable = {t: r for t, r in ranks.items() if len(t) == 1 or r in self.halves}
        self.longest = ahocorasick.Automaton()
        for token, rank in usable.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.shorter = {}  # the next shorter token that a token begins with
        for token, rank in usable.items():
            self.shorter[rank] = next(
                (usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), None)
        self.size = max(ranks.values()) + 1
        self.last_byte = [len(self.bytes_of.get(i, b"")) - 1 for i in range(self.size)]
        self.compatible = _Memory(lambda pair: self._compatible(*divmod(pair, self.size)))
        self.pieces = _Memory(self._encode_piece)
        self.later = _Memory(self._encode_word)

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [(self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, i = min(merges)
            if best >= rank:
                return None  # merging never arrives at this token
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before the merges that form both tokens.

        Goes back in time: the later of the two tokens is undone, and what then stands at
        the border must not merge earlier than that.  Of equal merges the left one is first.
        """
        before = self.size + 1
        while True:
            across = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < before:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a and (not b or left > right):
                before, left = left, a[1]
            elif b:
                before, right = right + 1, b[0]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        """Packed ids of one match of the split pattern."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        last, size, compatible = self.last_byte, self.size, self.compatible
        out = [token for _, token in self.longest.iter_long(data)]
        before = out[0]
        for i in range(1, len(out)):
            token = out[i]
            if not compatible[before * size + token]:
                break
            before = token
        else:
            return array("I", out).tobytes()
        del out[i:]
        at = sum(map(last.__getitem__, out)) + i
        dead = set()  # positions from which no encoding goes on
        while at < len(data):
            while token is not None:
                end = at + last[token] + 1
                if (before is None or compatible[before * size + token]) and end not in dead:
                    break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= last[token] + 1
                before = out[-1] if out else None
            else:
                out.append(token)
                at, before = end, token
                if at < len(data):
                    token = next(self.longest.iter_long(data, at))[1]
        return array("I", out).tobytes()

    def _encode(self, text: str) -> bytes:
        pieces = self.split(text)
        return self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))

    def _encode_word(self, word: str) -> bytes:
        return self.pieces[" " + word] if word.isalpha() else self._encode(" " + word)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        The split pattern never joins characters across a lone space's left edge, so the
        text is cut there and each word is looked up with the space before it.
        """
        words = _LONE_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        if not words[0] or not words[-1]:
            words = _LONE_SPACE.split(text)
        return self._encode(words[0]) + b"".join(map(self.later.__getitem__, words[1:]))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of packed ids."""
        return join_tokens(self.tokens, ids)


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Token bytes by id; None for ids that the vocabulary lacks."""
    table = np.full(max(ranks.values()) + 1, None, object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def join_tokens(tokens: np.ndarray, ids: bytes) -> bytes:
    """Bytes of packed ids."""
    return b"".join(tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def worker_encoder(shared: Broadcast) -> BytePairEncoder:
    """The encoder of this worker process, which its later tasks use again."""
    return BytePairEncoder(shared.value)


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``ROWS`` at a time."""
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            yield batch.slice(first, ROWS)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids`` of every document; ids are packed as little-endian uint32.

    The whole ``text`` is encoded without special tokens; a null text counts as empty and
    an empty one has no ids.  The vocabulary must hold all 256 single bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in small(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes of the text, to ``doc_id, token_ids``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(shared.value)
        for batch in small(batches):
            texts = [None if ids is None else join_tokens(tokens, ids) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids, decoded``: ``encode``, then ``decode``, by the same worker."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in small(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return encode_and_decode(docs, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded and decoded again."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(spark))
