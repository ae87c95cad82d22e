"""Mixing sources to target weights by Sainte-Lague apportionment.

The words of each source are cut into equal blocks, and every shard of the corpus gets a
whole number of blocks from each source: the ones with the highest quotients
``target / (2k + 1)``.  Which blocks a shard contributes follows from a seed.  Shards are
independent, so any number of tasks can mix the corpus, and a large source is spread over
all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonara.llm.scratch import Scratch

BLANKS = " \t\n\x0b\f\r"
#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own words.
REPEATS = 3
#: Words in a block, and in a shard on average.
BLOCK = 50
SHARD = 2_000_000
#: Blocks that a source has in each of its shards at least, or else it lies in one shard.
SHARD_BLOCKS = 1_000


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; null has none."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner != "", F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: the words that each source should give.

    The total is shared by weight.  A source whose share is above ``repeats`` times its size
    stops there, and the rest is shared again until no source is above.  In ascending order
    of size per weight the sources that stop come first, so running sums find them at once.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("place"), F.lit(len(weights))))
    placed = (sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight.cast("double")).withColumn("limit", repeats * F.col("source_size"))
              .withColumn("room", F.col("limit") / F.col("weight")))
    rest = F.sum("source_size").over(everything) - F.sum("limit").over(order) + F.col("limit")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    levels = placed.withColumn("level", rest / weight_left)
    level = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "place", "level"))).over(everything)
    return levels.withColumn("level", F.coalesce(level["level"], F.lit(0.0))).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def shard_quotas(shards: DataFrame, block: int = BLOCK) -> DataFrame:
    """Adds ``blocks``, whole numbers by highest quotients, to ``source, shard, wanted, ...``.

    ``wanted`` is what a source should give in the shard, in words; the shard's blocks go to
    the highest quotients ``wanted / (2k + 1)``.  A source gets about ``wanted / block``
    blocks.  Only quotients near that number can be in doubt: the ones before are granted
    at once, the others are ranked.
    """
    shard = Window.partitionBy("shard")
    share, rivals = F.try_divide("wanted", F.sum("wanted").over(shard)), F.count("*").over(shard)
    doubt = F.coalesce(F.ceil(share * rivals / 2), F.lit(0)) + 1
    near = (shards.withColumn("doubt", doubt)
            .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("wanted") / block) - F.col("doubt")))
            .withColumn("open", F.round(F.sum("wanted").over(shard) / block) - F.sum("sure").over(shard))
            .withColumn("k", F.explode(F.sequence("sure", F.ceil(F.col("wanted") / block) + F.col("doubt")))))
    best = Window.partitionBy("shard").orderBy(
        (F.col("wanted") / (2 * F.col("k") + 1)).desc(), F.col("source").asc_nulls_last(), "k")
    won = (F.row_number().over(best) <= F.col("open")) & (F.col("wanted") > 0)
    return near.withColumn("won", won.cast("long")).groupBy(*shards.columns).agg(
        (F.first("sure") + F.sum("won")).alias("blocks"))


def _mix(rows: DataFrame, sizes: DataFrame, seed: int, block: int, shard_words: int) -> DataFrame:
    """Adds the mix's share to ``rows``, which have the columns of ``sizes``: doc_id, source, size."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    key = F.xxhash64(F.lit(seed), "doc_id")
    shards = int(total // shard_words) + 1
    # A source is spread over so few shards that rounding to blocks does not add up to much.
    # The others lie in one shard; a shard has room for few sources that are spread, so these are few.
    spread = F.least(F.lit(shards), F.floor(F.col("source_size") / (SHARD_BLOCKS * block))).cast("int")
    wide = F.broadcast(sources.select(F.col("source").alias("wide"), spread.alias("spread")).where("spread > 1"))

    # A source by its name and whether it is null: the same keys serve windows and joins.
    keys = "name", "missing", "shard"

    def placed(df: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("source") % shards + F.pmod(key, F.coalesce("spread", F.lit(1))), F.lit(shards))
        return df.join(wide, F.col("source").eqNullSafe(F.col("wide")), "left").withColumn(
            "shard", shard.cast("int")).drop("wide", "spread")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("name", F.coalesce("source", F.lit(""))).withColumn("missing", F.isnull("source"))

    parts = placed(sizes).groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).alias("p")
    targets = source_targets(sources).alias("t")
    wanted = F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1))
    parts = parts.join(targets, F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        "p.*", "source_size", "target", wanted.alias("wanted"))
    # Whole passes over the shard's words, then a run of blocks from a seeded start.
    given = F.least(F.col("blocks") * block, REPEATS * F.col("shard_size"))
    whole = F.when(F.col("shard_size") > 0, F.floor(given / F.col("shard_size"))).otherwise(0)
    spare = F.floor((F.col("shard_size") - F.col("run")) / block) + 1
    quotas = (shard_quotas(parts, block).withColumn("whole", whole)
              .withColumn("run", given - F.col("whole") * F.col("shard_size"))
              .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), spare) * block))
    quotas = keyed(quotas).select(*keys, "source_size", "target", "whole", "start", "run")

    line = Window.partitionBy(*keys).orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = keyed(placed(rows)).withColumn("key", key).withColumn("at", F.sum("size").over(line) - F.col("size"))
    first = F.greatest(F.lit(0), F.least(F.col("size"), F.col("start") - F.col("at")))
    last = F.greatest("first", F.least(F.col("size"), F.col("start") + F.col("run") - F.col("at")))
    return (rows.join(quotas, list(keys))
            .withColumn("first", first).withColumn("last", last)
            .withColumn("taken", F.col("whole") * F.col("size") + F.col("last") - F.col("first"))
            .drop("key", *keys, "at", "start", "run"))


def _sizes(docs: DataFrame) -> DataFrame:
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return Scratch(docs.sparkSession, "mixing").keep(sized, "sizes")


def mix_sources(docs: DataFrame, seed: int = 1, block: int = BLOCK, shard_words: int = SHARD) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, whole, first, last, taken``: the mix
    has the document ``whole`` times, and once more its words from number ``first`` up to
    before ``last``; ``taken`` is the total, at most ``REPEATS`` times the size.

    In each shard the documents of a source stand in the order of a seeded hash and the
    selected blocks are a run, so few documents are cut.  Reruns agree.  A null source is a
    source of its own; null, empty and blank texts have size 0 and give nothing.  Rows that
    repeat a ``doc_id`` count as documents of their own.
    """
    sizes = _sizes(docs)
    return _mix(sizes, sizes, seed, block, shard_words)


def mixed_documents(docs: DataFrame, seed: int = 1, block: int = BLOCK, shard_words: int = SHARD) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, with the columns of ``docs``.

    A row that is taken in part holds these words, with the white space between them.
    """
    rows = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.struct(*docs.columns).alias("doc"))
    mixed = _mix(rows, _sizes(docs), seed, block, shard_words)
    part = F.array_join(F.slice(F.split(F.ltrim(F.col("doc.text"), F.lit(BLANKS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"),
                                (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first")).cast("int")), "")
    whole = F.array_repeat(F.col("doc.text"), F.col("whole").cast("int"))
    cut = F.when((F.col("first") == 0) & (F.col("last") == F.col("size")), F.col("doc.text")).otherwise(part)
    texts = F.when(F.col("last") > F.col("first"), F.concat(whole, F.array(cut))).otherwise(whole)
    return mixed.where("taken > 0").select("doc", F.explode(texts).alias("taken_text")).select(
        *[F.col("taken_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from each of all ``documents``."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
