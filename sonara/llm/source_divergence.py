"""How far the sources of a language differ in the words they use, by count-level bitmaps.

The share of a term in a source follows from its count there.  So the terms of a source are
kept as one set of term numbers, a bitmap, for each count that occurs.  Two such sets, one of
each source, are ANDed; the number of bits left tells how many terms have this pair of counts,
and the divergence of that pair of shares is computed once and multiplied by it.  Terms that one
or both sources lack are the complement and never stored.

Terms are numbered from frequent to rare, so that equal counts stand together and a bitmap is a
few 64-bit words.  Only words at the same place are ANDed.  Terms are dealt out to tasks by hash;
each task compares all sources over its terms, and the sums are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch

#: A term is a run of letters A-Z and characters above ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A language keeps the terms that so many of its documents have.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
_FACTORS = 31_250, 32_000  # of UNIT

#: Bytes of a text that are split at once, counts that a task holds, and counts or pairs of bitmaps in a block.
PIECE, HELD, BLOCK = 1_000_000, 400_000, 1_000_000


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, piece by piece."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and _TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_TERM_BYTES).split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` of the documents seen; a row without a term names the group."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([0, *n.values()]), pa.array([0, *map(docs.__getitem__, n)])],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            own: set[bytes] = set()
            for terms in terms_of(text.as_py()):
                n.update(terms)
                own.update(terms)
            docs.update(own)
        if sum(len(n) for n, _ in counts.values()) > HELD:
            yield from flush()
    yield from flush()


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``, exact up to totals of 10**14."""
    whole = total + 2 * terms
    high, rest = np.divmod((count + 2) * _FACTORS[0], whole)
    return 1 + high * _FACTORS[1] + rest * _FACTORS[1] // whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(source: np.ndarray, term: np.ndarray, count: np.ndarray, totals: np.ndarray,
              kept: int, here: int) -> np.ndarray:
    """Divergence of every two sources, summed over the ``here`` terms of this block.

    ``source, term, count`` list the counts above zero, terms being numbered from 0;
    ``totals`` are the sources' sums over all ``kept`` terms of the language.
    """
    place, bit = term >> 6, np.uint64(1) << (term & 63).astype(np.uint64)
    order = np.lexsort((count, source, place))
    source, place, count, bit = source[order], place[order], count[order], bit[order]
    new = np.r_[True, (np.diff(source) != 0) | (np.diff(place) != 0) | (np.diff(count) != 0)][:len(source)]
    first = np.flatnonzero(new)
    bits = np.bitwise_or.reduceat(bit, first) if len(first) else bit
    source, place, count = source[first], place[first], count[first]

    sources = len(totals)
    absent = shares(np.zeros(sources, np.int64), totals, kept)
    share = shares(count, totals[source], kept)
    none = divergence(absent[:, None], absent[None])
    sums = none * here
    # A term that only one of the two has, as if the other lacked every term ...
    held = np.bitwise_count(bits).astype(np.int64)
    for other in range(sources):
        alone = np.zeros(sources, np.int64)
        np.add.at(alone, source, held * (divergence(share, absent[other]) - none[source, other]))
        sums[:, other] += alone
        sums[other, :] += alone
    # ... which the terms that both have correct.
    after = np.searchsorted(place * sources + source, place * sources + source, "right")
    partners = np.searchsorted(place, place, "right") - after
    ends = np.cumsum(partners)
    start = 0
    while start < len(bits):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK, "right")))
        n = partners[start:end]
        a = np.repeat(np.arange(start, end), n)
        b = np.repeat(after[start:end] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(len(a))
        both = np.bitwise_count(bits[a] & bits[b]).astype(np.int64)
        met = both > 0
        a, b, both = a[met], b[met], both[met]
        s, t = source[a], source[b]
        value = both * (divergence(share[a], share[b]) - divergence(share[a], absent[t])
                        - divergence(absent[s], share[b]) + none[s, t])
        np.add.at(sums, (s, t), value)
        np.add.at(sums, (t, s), value)
        start = end
    return sums


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Partial sums of pairs, and the terms that may be among a source's first, of one block of terms."""
    groups = table.filter(pc.is_null(table["term"])).sort_by("source")
    counts = table.filter(pc.is_valid(table["term"]))
    names, totals = groups["source"].combine_chunks(), groups["n"].to_numpy()
    kept = groups["kept"][0].as_py()
    source = pc.index_in(counts["source"], names).to_numpy().astype(np.int64)
    terms = counts["term"].combine_chunks().dictionary_encode()
    texts, term, count = terms.dictionary, terms.indices.to_numpy().astype(np.int64), counts["n"].to_numpy()
    overall = np.zeros(len(texts), np.int64)
    np.add.at(overall, term, count)
    number = np.empty(len(texts), np.int64)
    number[np.argsort(-overall, kind="stable")] = np.arange(len(texts))

    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    values = pair_sums(source, number[term], count, totals, kept, len(texts))[a, b] if kept else np.zeros(len(a), np.int64)
    out = [(names.take(pa.array(a)), "pair", names.take(pa.array(b)), values)]
    if kept:
        p, q = shares(count, totals[source], kept), shares(overall, totals.sum(keepdims=True), kept)[term]
        value = divergence(p, q)
        rank = np.empty(len(texts), np.int64)
        rank[pc.sort_indices(texts.cast(pa.binary())).to_numpy()] = np.arange(len(texts))
        order = np.lexsort((rank[term], -value, source))
        order = order[(p > q)[order]]
        starts = np.searchsorted(source[order], source[order])
        order = order[np.arange(len(order)) - starts < TOP_TERMS]
        out.append((names.take(pa.array(source[order])), "term", texts.take(pa.array(term[order])), value[order]))
    return pa.concat_tables([pa.table({
        "lang": pa.repeat(key[0], len(value)), "source": who, "part": pa.repeat(part, len(value)), "item": item,
        "value": value}) for who, part, item, value in out])


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart.

    ``docs`` needs ``text, lang, source``; other columns are ignored and nulls count as ''.
    A source's share of a term is ``1 + floor(10**9 * (count + 2) / (N + 2 * V))``, with ``N``
    the sum of its counts over the language's ``V`` kept terms; two shares differ by
    ``floor((p - q)**2 / (p + q))``.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every other source of
    the language with the sum over all kept terms.  Part ``term`` has the ``TOP_TERMS`` terms
    that stand out most against the whole language.  Ranks start at 1, by descending value and
    then by item.  Repeated rows count again; a language without kept terms has pairs of value
    0; the only source of a language has no pairs; an empty table gives an empty result.
    """
    names = ("text", "lang", "source")
    partial = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in names)).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both the counts and the choice of terms.
    same_term = Window.partitionBy("lang", "term")
    counts = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumn("everywhere", F.sum("docs").over(same_term))
              .withColumn("first", (F.row_number().over(same_term.orderBy("source")) == 1) & F.col("term").isNotNull())
              .where((F.col("everywhere") >= LEAST_DOCUMENTS) | F.col("term").isNull())
              .drop("docs", "everywhere"))
    counts = Scratch(docs.sparkSession, "divergence").keep(counts, "counts")
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("kept"),
                                       F.ceil((F.count("term") + 1) / BLOCK).cast("int").alias("blocks"))
    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(langs, "lang")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    dealt = (counts.where("term is not null").join(langs, "lang")
             .withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")))
    columns = "lang", "block", "source", "term", "n", "kept"
    found = (dealt.select(*columns).union(groups.withColumn("term", F.lit(None).cast("string")).select(*columns))
             .repartition("lang", "block")  # else a language's blocks stay together after the join by language
             .groupBy("lang", "block").applyInArrow(
                 _compare, "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP_TERMS}")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of all ``documents`` differ, for each language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
