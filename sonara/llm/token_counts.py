"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match splitting normally goes back to the end of each piece.  Here a trie of
the vocabulary has a failure link at every node, and with the link the number of pieces
that are complete ("popped") when it is followed.  One pass over a word adds these numbers;
the pieces themselves are never built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sonara.llm.vocabulary import read_ranks

#: Words whose counts a worker remembers; when full, it starts afresh.
REMEMBERED = 500_000


class LongestMatchCounter(dict):
    """Number of pieces of a word: ``counter[word]``, the word as UTF-8 bytes.

    A word is matched with a space before it, as the vocabulary marks pieces that begin a
    word.  The vocabulary must hold all 256 single bytes, so that no word is unknown.
    """

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = self.next[node].setdefault(byte, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            whole.add(node)
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        todo = deque([0])
        while todo:  # parents first
            node = todo.popleft()
            for byte, child in self.next[node].items():
                todo.append(child)
                if child in whole:
                    self.popped[child] = 1
                    continue
                popped, at = self.popped[node], self.link[node]
                while byte not in self.next[at]:
                    popped, at = popped + self.popped[at], self.link[at]
                self.popped[child], self.link[child] = popped, self.next[at][byte]

    def __missing__(self, word: bytes) -> int:
        following, link, popped = self.next, self.link, self.popped
        node, pieces = following[0][32], 0
        for byte in word:
            while byte not in following[node]:
                pieces += popped[node]
                node = link[node]
            node = following[node][byte]
        while node:
            pieces += popped[node]
            node = link[node]
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 60:
            self[word] = pieces
        return pieces


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed
    and carriage return.  A null, empty or blank text has no words and no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LongestMatchCounter(shared.value)
        for batch in batches:
            words = [(text.as_py() or "").encode().split() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and word-piece counts of all ``documents``."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), list(read_ranks(spark)))
