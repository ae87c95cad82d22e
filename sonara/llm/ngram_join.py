"""Exact n-gram Jaccard self-join of documents by a size-aware heavy-light join.

Two documents link when their sets of word shingles have a Jaccard similarity of at
least ``threshold``; the result names each document's group of linked documents.

1. Documents with equal shingle sets form one class; classes are joined, not copies.
2. Every class sends its shingles, packed into byte blocks, to the task that owns the
   shingle's hash range.  That task knows the shingle's frequency and sends back only
   shingles that several classes have.  A class whose shared shingles are too few for
   any partner is done here; for the others the shared shingles decide everything.
3. Shingles are ordered from rare to frequent.  Any two similar sets must share an
   element among the first ones of both (and two elements, if one more is taken).
   *Light* (small) sets list all two-element subsets of these first elements; *heavy*
   (large) sets are looked up in inverted lists of single elements.  The size that
   divides them is the one with the lowest total cost: subsets written for light sets
   plus list entries written and scanned for heavy ones.
4. Sets that meet in a subset or list are gathered into candidate groups, and each
   group is compared exactly.  Groups above ``BLOCK_ITEMS`` shingles are compared
   block by block, so no task holds an unbounded group.

No step drops a frequent shingle, a large list or a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.components import connected_components
from sonara.llm.scratch import Scratch
from sonara.llm.shingles import mix, set_id, shingle_sets

#: Shingles packed at once by a task that reads texts (8 bytes each).
PACK_ITEMS = 2_000_000
#: Shingles of a candidate group that one task compares at a time (8 bytes each).
BLOCK_ITEMS = 4_000_000
#: Most bytes of text whose shingles one task owns, about.
PART_BYTES = 64_000_000
#: List entries that are scanned in the time of writing a row.
SCANS_PER_ROW = 4

_HEAD = np.dtype([("set", "<i8"), ("size", "<u4"), ("items", "<u4")])
_ITEM = np.dtype([("low", "<u4"), ("high", "u1")])


def least_overlap(size, percent: int):
    """Fewest elements that a set of ``size`` shares with any set linked to it."""
    return -(-size * percent // 100)


def _pack(heads: np.ndarray, items: np.ndarray) -> bytes:
    return np.array([len(heads)], "<u8").tobytes() + heads.tobytes() + items.tobytes()


def _unpack(blocks: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    heads, items = [], []
    for block in blocks:
        raw = block.as_buffer()
        n = int(np.frombuffer(raw, "<u8", 1)[0])
        heads.append(np.frombuffer(raw, _HEAD, n, 8))
        items.append(np.frombuffer(raw, kind, -1, 8 + n * _HEAD.itemsize))
    return np.concatenate(heads), np.concatenate(items)


def shingle_classes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` per document; no shingle gives 0 and a null id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, ids = np.zeros(len(batch), np.int64), [None] * len(batch)
            for i, hashes in shingle_sets(batch["text"], words):
                size[i], ids[i] = len(hashes), set_id(hashes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _shared_shingles(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """``set_id, size, items`` of the sets that can have a partner.

    ``items`` holds the shingles that other sets have too, as ascending 64-bit values
    whose top byte grows with the number of sets that have the shingle.
    """

    def by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        heads, sets, held = [], [], 0

        def flush() -> pa.RecordBatch:
            hashes = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            hashes, owner, part = hashes[order], owner[order], part[order]
            items = np.empty(len(hashes), _ITEM)
            items["low"], items["high"] = hashes & np.uint64(2**32 - 1), hashes >> np.uint64(32) & np.uint64(255)
            own = np.array(heads, _HEAD)
            cut = np.searchsorted(part, np.arange(parts + 1))
            out = []
            for p in range(parts):
                a, b = cut[p], cut[p + 1]
                who, n = np.unique(owner[a:b], return_counts=True)
                head = own[who]
                head["items"] = n
                out.append(_pack(head, items[a:b]))
            return pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array(out, pa.binary())], ["part", "block"])

        for batch in batches:
            for _, hashes in shingle_sets(batch["text"], words):
                key = set_id(hashes)
                if key in seen:
                    continue
                seen.add(key)
                heads.append((key, len(hashes), 0))
                sets.append(hashes)
                held += len(hashes)
                if held >= PACK_ITEMS:
                    yield flush()
                    heads, sets, held = [], [], 0
        if sets:
            yield flush()

    def shared(key: tuple, table: pa.Table) -> pa.Table:
        heads, items = _unpack(table["block"], _ITEM)
        _, first = np.unique(heads["set"], return_index=True)
        once = np.zeros(len(heads), bool)
        once[first] = True  # a set that several tasks have read counts once
        owner = np.repeat(np.arange(len(heads), dtype=np.int32), heads["items"])
        keep = once[owner]
        owner, items = owner[keep], items[keep]
        value = items["high"].astype(np.uint64) << np.uint64(32) | items["low"]
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.zeros(0, int)
        often = np.diff(np.r_[starts, len(value)])
        level = np.minimum(255, 8 * np.log2(np.maximum(often, 1))).astype(np.uint64)
        several = np.repeat(often > 1, often)
        value = value | np.repeat(level, often) << np.uint64(56) | np.uint64(key[0].as_py() & 0xFFFF) << np.uint64(40)
        value, owner = value[several], owner[several]
        to = (mix(np.ascontiguousarray(heads["set"]).view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((owner, to[owner]))
        value, owner = value[order], owner[order]
        cut = np.searchsorted(to[owner], np.arange(parts + 1))
        rows, out = [], []
        for p in np.flatnonzero(np.diff(cut)):
            who, n = np.unique(owner[cut[p]:cut[p + 1]], return_counts=True)
            head = heads[who]
            head["items"] = n
            rows.append(int(p))
            out.append(_pack(head, value[cut[p]:cut[p + 1]]))
        return pa.table({"part": pa.array(rows, pa.int32()), "block": pa.array(out, pa.binary())})

    def by_set(_: tuple, table: pa.Table) -> pa.Table:
        heads, items = _unpack(table["block"], np.dtype("<u8"))
        ids, at, group = np.unique(heads["set"], return_index=True, return_inverse=True)
        owner = np.repeat(group, heads["items"])
        sizes, n = heads["size"][at].astype(np.int64), np.bincount(owner, minlength=len(ids))
        fit = n >= least_overlap(sizes, percent)
        items, owner = items[fit[owner]], owner[fit[owner]]
        items = items[np.lexsort((items, owner))]
        ends = np.cumsum(n[fit])
        return pa.table({"set_id": ids[fit], "size": sizes[fit], "items": pa.array(
            [items[b - k:b].tobytes() for b, k in zip(ends, n[fit])], pa.binary())})

    blocks = docs.select("text").mapInArrow(by_range, "part int, block binary")
    blocks = blocks.groupBy("part").applyInArrow(shared, "part int, block binary")
    return blocks.groupBy("part").applyInArrow(by_set, "set_id long, size long, items binary")


def _first_items(items: bytes, size: int, percent: int, common: int) -> np.ndarray:
    """Shared shingles among the first elements of a set in rare-to-frequent order.

    A linked set has ``common`` of them too.  Shingles that no other set has come first
    in the order, so they use up places but are not listed.
    """
    values = np.frombuffer(items, "<u8")
    places = size - int(least_overlap(size, percent)) + common
    return values[:max(0, places - (size - len(values)))]


def _light_limit(sets: DataFrame, percent: int) -> int:
    """Largest size of a light set, by the total cost over all sets.

    A subset costs one row.  A list entry costs one row and its scan; as the members of a
    list are compared breadth-first, scans per entry grow with the logarithm of its length.
    """

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            subsets, scanned = [], []
            for size, items in zip(sizes.tolist(), batch["items"]):
                items = items.as_buffer()
                one = _first_items(items, size, percent, 1)
                subsets.append(float(comb(len(_first_items(items, size, percent, 2)), 2)))
                scanned.append(float((1 + (one >> np.uint64(56)) / 8 / SCANS_PER_ROW).sum()))
            band = np.floor(np.log2(sizes) * 8).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(band), pa.array(subsets), pa.array(scanned)],
                                             ["band", "subsets", "scanned"])

    bands = (sets.mapInArrow(cost, "band int, subsets double, scanned double")
             .groupBy("band").agg(F.sum("subsets"), F.sum("scanned")).orderBy("band").collect())
    best, limit, total = 0.0, 1, 0.0
    for band, subsets, scanned in bands:  # at most eight bands for each doubling of the size
        total += subsets - scanned
        if total < best:
            best, limit = total, int(2 ** ((band + 1) / 8))
    return limit


def _meeting_points(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """``key, set_id``: every linked pair of sets has a key in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for owner, size, items in zip(batch["set_id"].to_numpy(), batch["size"].to_numpy(), batch["items"]):
                items = items.as_buffer()
                if size <= limit:
                    two = _first_items(items, int(size), percent, 2)
                    i, j = np.triu_indices(len(two), 1)
                    keys.append(mix(mix(two[i]) + two[j]))
                    owners.append(np.full(len(i), owner))
                if size * 100 > limit * percent:  # heavy, or light with possible heavy partners
                    one = _first_items(items, int(size), percent, 1)
                    keys.append(one)
                    owners.append(np.full(len(one), owner))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "set_id"])

    return sets.mapInArrow(run, "key long, set_id long")


def link_sets(ids: np.ndarray, sizes: np.ndarray, items: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Compare all given sets exactly; each set with the smallest id it is connected to.

    Breadth-first: a set is compared with all sets that are not yet reached, so a large
    group of similar sets needs far fewer comparisons than it has pairs.
    """
    order = np.argsort(sizes, kind="stable")
    ids, sizes, items = ids[order], sizes[order], [items[i] for i in order]
    _, codes = np.unique(np.concatenate(items), return_inverse=True)
    cut = np.r_[0, np.cumsum([len(x) for x in items])]
    mark = np.zeros(int(codes.max()) + 1, bool)
    open_, flat = np.arange(len(ids)), codes
    starts = cut[:-1]
    links = []
    alive = np.ones(len(ids), bool)
    for seed in range(len(ids)):
        if not alive[seed]:
            continue
        alive[seed] = False
        group, todo = [seed], [seed]
        while todo:
            a = todo.pop()
            if alive[open_].sum() * 2 <= len(open_):  # look only at the sets that are left
                open_ = open_[alive[open_]]
                flat = np.concatenate([codes[cut[i]:cut[i + 1]] for i in open_]) if len(open_) else codes[:0]
                starts = np.r_[0, np.cumsum(cut[open_ + 1] - cut[open_])][:-1]
            low = int(np.searchsorted(sizes[open_], -(-sizes[a] * percent // 100)))
            high = int(np.searchsorted(sizes[open_], sizes[a] * 100 // percent, "right"))
            if low >= high:
                continue
            mine = codes[cut[a]:cut[a + 1]]
            mark[mine] = True
            end = starts[high] if high < len(open_) else len(flat)
            common = np.add.reduceat(mark[flat[starts[low]:end]].astype(np.int64), starts[low:high] - starts[low])
            mark[mine] = False
            near = open_[low:high]
            hit = near[(100 * common >= percent * (sizes[a] + sizes[near] - common)) & alive[near]]
            alive[hit] = False
            group.extend(hit.tolist())
            todo.extend(hit.tolist())
        if len(group) > 1:
            root = int(ids[group].min())
            links.extend((int(ids[i]), root) for i in group)
    return links


def _links(sets: DataFrame, groups: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``u, v``: edges that connect exactly the sets connected by links.

    Where each set goes is settled first, without its shingles, and written: Spark then knows how
    large that table is, and moves the shingles once if it can broadcast it.
    """
    groups = scratch.keep(groups, "groups")
    members = sets.select("set_id", (F.length("items") / 8).alias("n")).join(groups, F.col("set_id") == groups.node)
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ITEMS).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "set_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    placed = sets.join(scratch.keep(placed, "placed"), "set_id")

    def compare(table: pa.Table) -> pa.Table:
        items = [np.frombuffer(x.as_buffer(), "<u8") for x in table["items"]]
        links = link_sets(table["set_id"].to_numpy(), table["size"].to_numpy(), items, percent)
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return placed.groupBy("component", "i", "j").applyInArrow(compare, "u long, v long")


def ngram_jaccard_join(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    non-blank characters with A-Z in lower case.  Returns one row per document:
    ``doc_id, n_shingles, component_id``, the last being the smallest ``doc_id`` reachable
    by links.  A null, empty or blank text has no shingles and links with nothing; a text
    shorter than ``words`` is one shingle.  Equal texts always link.  An empty table gives
    an empty result; rows that repeat a ``doc_id`` are kept.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    sets = scratch.keep(_shared_shingles(docs, words, percent, parts), "sets")
    keys = _meeting_points(sets, percent, _light_limit(sets, percent))
    keys = scratch.keep(keys, "keys")
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("top")).where("hub < top")
    groups = connected_components(
        keys.join(hubs, "key").select(F.col("set_id").alias("u"), F.col("hub").alias("v")), scratch, "candidates")
    scratch.drop("keys")
    linked = connected_components(_links(sets, groups, percent, scratch), scratch, "links")
    scratch.drop("sets")
    classes = scratch.keep(shingle_classes(docs, words), "classes")
    placed = classes.join(linked, classes.set_id == linked.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    lowest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each group the smallest ``doc_id`` stays."""
    first = ngram_jaccard_join(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 5-word shingles, similarity 0.75."""
    return ngram_jaccard_join(spark.read.parquet(f"{data_dir}/documents.parquet"))
