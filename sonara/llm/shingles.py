"""Hashed word shingles of whole texts, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_rng = np.random.default_rng(20260301)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
EXACT_BYTES = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

#: Bytes of text hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts: first row, bytes, text bounds."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and how many words each text has.

    A-Z count as a-z; with ``EXACT_BYTES`` as ``values`` they do not.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = ~_IS_SPACE[data]
    before = np.r_[False, word[:-1]] if len(data) else word
    after = np.r_[word[1:], False] if len(data) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    powers = np.full(len(data), _BASE, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * np.cumprod(powers, out=powers), out=sums[1:])
    powers.fill(_BASE_INVERSE)
    np.cumprod(powers, out=powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[starts])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text that has a word.

    A text with fewer than ``words`` words has one shingle, its whole sequence.
    """
    for first, data, bounds in text_blocks(texts):
        hashes, counts = word_hashes(data, bounds)
        padded = np.r_[hashes, np.zeros(words, np.uint64)]
        full = sum(padded[i:i + len(hashes)] * _PLACE[i] for i in range(words))
        full = mix(full)
        at = np.r_[0, np.cumsum(counts)]
        for i in np.flatnonzero(counts):
            a, n = at[i], int(counts[i])
            if n >= words:
                yield first + int(i), np.unique(full[a:a + n - words + 1])
            else:
                short = (hashes[a:a + n] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True)
                yield first + int(i), mix(short + _PLACE[32 + n:33 + n])


def set_id(hashes: np.ndarray) -> int:
    """Signed 64-bit id of a set of hashes; equal sets have equal ids."""
    total = mix(hashes ^ _PLACE[-1]).sum(dtype=np.uint64, keepdims=True) + _PLACE[-2:-1] * np.uint64(len(hashes))
    return int(mix(total).view(np.int64)[0])
