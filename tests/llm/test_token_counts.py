"""Automaton counts equal greedy longest-match splitting."""

import random

from sonara.llm import token_counts, vocabulary


def greedy(word, pieces):
    data, n, at = b" " + word, 0, 0
    while at < len(data):
        at = next(end for end in range(min(len(data), at + 200), at, -1) if data[at:end] in pieces)
        n += 1
    return n


def test_small_vocabulary():
    rng = random.Random(2)
    pieces = {bytes([i]) for i in range(256)} | {b" a", b"ab", b"abcd", b"bcx", b" abc", b"cda", b"aaaa", b"dabca"}
    counter = token_counts.LongestMatchCounter(sorted(pieces))
    for _ in range(3000):
        word = bytes(rng.choice(b"aabcdx") for _ in range(rng.randint(1, 14)))
        assert counter[word] == greedy(word, pieces), word


def test_table_with_odd_rows(spark):
    pieces = list(vocabulary.read_ranks(spark))
    texts = [None, "", " \n", "The quick  brown\tfox", "é東京 ", "b" * 5000, "The quick  brown\tfox"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    for doc_id, n_words, n_tokens in token_counts.count_tokens(docs, pieces).collect():
        words = (texts[doc_id] or "").encode().split()
        assert (n_words, n_tokens) == (len(words), sum(greedy(w, set(pieces)) for w in words))
    assert token_counts.count_tokens(docs.limit(0), pieces).collect() == []
