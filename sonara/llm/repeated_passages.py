"""Remove passages that stand more than once in a corpus, found by recompression.

Each text is a row of words.  Recompression first joins runs of one word into a symbol, and then,
level by level, pairs of neighbouring symbols.  A symbol's name, and whether it goes to the left or
to the right in a pair, follow from the words below it, so all tasks agree on them.  Equal passages
therefore get equal symbols, apart from some at either end, which depend on what stands beside the
passage.  How far each symbol depends on its surroundings is kept with it.

A window of words goes by its longest symbol that depends on nothing outside the window.  Equal
windows have equal symbols, so only windows of the same symbol are compared:

1. Spark counts the symbols.  Windows of a very frequent one go by their own name instead, so
   that no symbol gathers more than ``FREQUENT`` stretches of windows in one task.
2. Stretches of windows that go by one symbol are sent to the task that owns it, which finds the
   windows that occur again.  Of equal stretches in a part of the corpus only one is sent.
3. The texts get their repeated windows back and lose the words that these cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch
from sonara.llm.shingles import EXACT_BYTES, mix, text_blocks, word_hashes

#: Words in a window.
WINDOW = 35
#: Longest symbols that are still joined, level by level.
LEVELS = (1, 1, 2, 2, 3, 3)
#: Stretches of windows that may go by the same symbol.
FREQUENT = 20_000
#: Words that a task compares with each other before it sends them, and bytes of text for each receiving task.
PACK_WORDS, PART_BYTES = 600_000, 8_000_000

_HEAD = np.dtype([("symbol", "<u8"), ("text", "<i8"), ("check", "<i4"), ("first", "<u4"), ("windows", "<u4")])
_NAME = np.dtype([("low", "<u4"), ("high", "<u2")])
_FAR = 2 ** 40


def _two(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of two things in this order."""
    return mix(a * np.uint64(3) + b)


def window_names(words: np.ndarray, window: int) -> np.ndarray:
    """Name of the ``window`` words that start at each place; doubling the length step by step."""
    names, length = words, 1
    while 2 * length <= window:
        names, length = _two(names[:len(names) - length], names[length:]), 2 * length
    rest = window - length
    return _two(names[:len(names) - rest], names[rest:]) if len(words) >= window else words[:0]


def symbols(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The top symbols of texts with ``counts`` words: name, first word, end, and the words that decide it.

    The last two arrays are the bounds of all words that a symbol depends on; they lie far
    outside if it would be another one with more text before or behind.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][:len(words)])
    end = np.r_[start[1:], len(words)]
    name, text = mix(words[start] + (end - start).astype(np.uint64)), text[start]
    opens = np.r_[True, text[1:] != text[:-1]]
    closes = np.r_[opens[1:], True]
    low, high = np.where(opens, -_FAR, start - 1), np.where(closes, _FAR, end + 1)
    for level, longest in enumerate(LEVELS):
        joins = end - start <= longest
        to_right = mix(name + np.uint64(level)) & np.uint64(1) == 1
        left, right = joins & to_right, joins & ~to_right  # left and right part of a pair, if there is one
        other = np.arange(len(name)) + np.where(left & ~closes, 1, 0) - np.where(right & ~opens, 1, 0)
        low, high = np.minimum(low, low[other]), np.maximum(high, high[other])
        low[right & opens], high[left & closes] = -_FAR, _FAR
        first = np.flatnonzero(left[:-1] & right[1:] & ~closes[:-1])
        name[first], end[first], closes[first] = _two(name[first], name[first + 1]), end[first + 1], closes[first + 1]
        low[first], high[first] = np.minimum(low[first], low[first + 1]), np.maximum(high[first], high[first + 1])
        stay = np.ones(len(name), bool)
        stay[first + 1] = False
        name, start, end, low, high, opens, closes = (x[stay] for x in (name, start, end, low, high, opens, closes))
    return name, start, end, low, high


def window_symbols(words: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For the window at each place its longest symbol that lies in it with all that it depends on; 0 if none.

    Places without a window, near the end of a text, have no meaning.
    """
    name, start, end, low, high = symbols(words, counts)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, start, "right")
    first = np.maximum(high - window, (ends - counts)[text])
    last = np.minimum(low, ends[text] - window)
    use = first <= last
    first, last = first[use], last[use]
    value = np.minimum(end - start, 255).astype(np.uint64)[use] << np.uint64(56) | name[use] >> np.uint64(8)
    # Every symbol is noted at two places of a table for its number of windows, a power of two or
    # less; each table then hands its largest values down to the one for half that number.
    power = np.floor(np.log2(last - first + 1)).astype(np.int64)
    best = np.zeros(len(words), np.uint64)
    for p in range(int(power.max(initial=0)), -1, -1):
        own = power == p
        np.maximum.at(best, first[own], value[own])
        np.maximum.at(best, last[own] + 1 - 2 ** p, value[own])
        if p:
            half = 2 ** (p - 1)
            lower = best.copy()
            np.maximum(best[half:], lower[:-half], out=best[half:])
    return best


class Stretches:
    """Windows of some texts in stretches that go by one symbol."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, window: int, frequent: np.ndarray):
        self.names = window_names(words, window)
        symbol = window_symbols(words, counts, window)[:len(self.names)]
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(counts)), counts)[:len(self.names)]
        place = np.arange(len(self.names)) - (ends - counts)[text]
        whole = place + window <= counts[text]
        if len(frequent):
            place_in = np.searchsorted(frequent, symbol).clip(max=len(frequent) - 1)
            symbol = np.where(frequent[place_in] == symbol, 0, symbol)
        symbol = np.where(symbol == 0, self.names, symbol)
        new = whole & np.r_[True, (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1])][:len(symbol)]
        self.start = np.flatnonzero(new)
        after = np.r_[np.flatnonzero(new | ~whole), len(symbol)]
        self.windows = after[np.searchsorted(after, self.start, "right")] - self.start
        self.symbol, self.text, self.first = symbol[self.start], text[self.start], place[self.start]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One of each group of equal stretches, and which stretches have an equal one."""
        last = self.names[self.start + self.windows - 1]
        name = _two(_two(self.symbol, self.names[self.start]), last) + self.windows.astype(np.uint64)
        _, one, group, often = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        return one, often[group] > 1


def _packs(batches: Iterator[pa.RecordBatch], window: int, frequent: np.ndarray) -> Iterator[tuple]:
    """Texts of a task, many at a time: their ids and stretches.  Equal texts are taken once."""
    seen: set[tuple[int, int]] = set()
    ids, words, counts = [], [], []
    held = 0

    def pack():
        return np.array(ids, np.int64).reshape(-1, 2), Stretches(np.concatenate(words), np.array(counts), window, frequent)

    for batch in batches:
        keys = list(zip(batch["a"].to_pylist(), batch["b"].to_pylist()))
        for first, data, bounds in text_blocks(batch["text"]):
            hashes, n = word_hashes(data, bounds, EXACT_BYTES)
            ends = np.cumsum(n)
            for i in np.flatnonzero(n >= window):
                key = keys[first + i]
                if key not in seen:
                    seen.add(key)
                    ids.append(key)
                    words.append(hashes[ends[i] - n[i]:ends[i]])
                    counts.append(n[i])
                    held += n[i]
            if held >= PACK_WORDS:
                yield pack()
                ids, words, counts, held = [], [], [], 0
    if ids:
        yield pack()


def _frequent_symbols(texts: DataFrame, window: int) -> np.ndarray:
    """Symbols of more than ``FREQUENT`` stretches, ascending; at most one for so many stretches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, stretches in _packs(batches, window, np.zeros(0, np.uint64)):
            symbol, n = np.unique(stretches.symbol, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(symbol.view(np.int64)), pa.array(n)], ["symbol", "n"])

    counts = texts.mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > FREQUENT).select("symbol").toArrow()["symbol"].to_numpy()
    return np.sort(found.view(np.uint64))


def _segments(flags: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each row of flags that are set within one run."""
    new_run = run[1:] != run[:-1]
    first = flags & np.r_[True, ~flags[:-1] | new_run][:len(flags)]
    last = flags & np.r_[~flags[1:] | new_run, True][:len(flags)]
    return np.flatnonzero(first), np.flatnonzero(last)


def repeated_windows(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """``a, b, first, last`` of ``a, b, text``: windows, by their first word, that occur again elsewhere.

    Equal texts count as one here.
    """
    frequent = _frequent_symbols(texts, window)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, s in _packs(batches, window, frequent):
            one, again = s.distinct()
            own = np.flatnonzero(again)  # known to occur again; these only pass through
            rows = ids[s.text[own]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[:, 0] % parts, pa.int32()), pa.nulls(len(own), pa.binary()), pa.array(rows[:, 0]),
                 pa.array(rows[:, 1], pa.int32()), pa.array(s.first[own]), pa.array(s.first[own] + s.windows[own] - 1)],
                ["part", "block", "a", "b", "first", "last"])
            part = (mix(s.symbol[one]) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            one, part = one[order], part[order]
            head = np.empty(len(one), _HEAD)
            head["symbol"], head["first"], head["windows"] = s.symbol[one], s.first[one], s.windows[one]
            head["text"], head["check"] = ids[s.text[one]].T
            ends = np.cumsum(s.windows[one])
            at = np.repeat(s.start[one] - ends + s.windows[one], s.windows[one]) + np.arange(ends[-1] if len(ends) else 0)
            name = np.empty(len(at), _NAME)
            name["low"], name["high"] = s.names[at] & np.uint64(2**32 - 1), s.names[at] >> np.uint64(48)
            cut = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
            to, ends = part[cut], np.r_[0, ends]
            blocks = [np.array([b - a], "<u8").tobytes() + head[a:b].tobytes() + name[ends[a]:ends[b]].tobytes()
                      for a, b in zip(cut, np.r_[cut[1:], len(part)])]
            none = pa.nulls(len(to), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(to, pa.int32()), pa.array(blocks, pa.binary()), none, none.cast(pa.int32()), none, none],
                ["part", "block", "a", "b", "first", "last"])

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["block"])).select(["a", "b", "first", "last"])
        heads, names = [np.zeros(0, _HEAD)], [np.zeros(0, _NAME)]
        for block in table["block"].drop_null():
            raw = block.as_buffer()
            n = int(np.frombuffer(raw, "<u8", 1)[0])
            heads.append(np.frombuffer(raw, _HEAD, n, 8))
            names.append(np.frombuffer(raw, _NAME, -1, 8 + n * _HEAD.itemsize))
        heads, names = np.concatenate(heads), np.concatenate(names)
        run = np.repeat(np.arange(len(heads)), heads["windows"])
        name = names["high"].astype(np.uint64) << np.uint64(32) | names["low"]
        name = _two(heads["symbol"][run], name)
        order = np.argsort(name)
        same = name[order[1:]] == name[order[:-1]]
        again = np.zeros(len(name), bool)
        again[order] = np.r_[False, same] | np.r_[same, False]
        first, last = _segments(again, run)
        ends = np.cumsum(heads["windows"].astype(np.int64))
        offset = (heads["first"] - (ends - heads["windows"]))[run[first]]
        own = heads[run[first]]
        return pa.concat_tables([known, pa.table(
            {"a": own["text"], "b": own["check"], "first": first + offset, "last": last + offset}, known.schema)])

    sent = texts.mapInArrow(send, "part int, block binary, a long, b int, first long, last long")
    found = sent.groupBy("part").applyInArrow(compare, "a long, b int, first long, last long")
    return Scratch(texts.sparkSession, "passages").keep(found, "repeated")


def kept_words(text: bytes, windows: list[tuple[int, int]], window: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and the words that no window covers."""
    words = text.split()  # bytes are split at ASCII blanks only
    if not windows:
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    first, last = np.array(windows).T
    np.add.at(change, first, 1)
    np.add.at(change, last + window, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The texts of ``docs`` without passages of ``window`` or more words that occur elsewhere too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII blanks, compared as they are.  Every word goes that lies in a
    window whose words also start at another place, in the same text or another one; all copies
    go.  Returns ``doc_id, n_words, n_removed, kept`` per row; ``kept`` has the words that
    stay, joined by one space.  Null and blank texts have no words; shorter texts than a window
    stay as they are; equal long texts lose everything; an empty table gives an empty result.
    """
    # 96 bits name a text.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("a"), F.hash("text", F.lit(1)).alias("b"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = repeated_windows(texts.select("a", "b", "text"), window, int(size // PART_BYTES) + 1)
    windows = found.groupBy("a", "b").agg(F.collect_set(F.struct("first", "last")).alias("windows"))
    copies = texts.where("text is not null").groupBy("a", "b").agg(F.count("*").alias("copies"))
    known = copies.join(windows, ["a", "b"], "left").where("copies > 1 or windows is not null")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, out = batch.slice(start, 256), []
                for text, copies, windows in zip(part["text"].cast(pa.large_binary()), part["copies"].to_pylist(),
                                                 part["windows"].to_pylist()):
                    count, kept = kept_words(text.as_py() or b"", [(w["first"], w["last"]) for w in windows or ()], window)
                    if copies and count >= window:
                        kept = []
                    out.append((count, count - len(kept), b" ".join(kept)))
                n, removed, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    known = known.withColumn("copies", F.col("copies") > 1)
    return (texts.join(known, ["a", "b"], "left").select("doc_id", "text", "copies", "windows")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all ``documents`` without their repeated passages of 35 or more words."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
