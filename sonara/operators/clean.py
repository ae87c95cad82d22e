"""Conform, recode, deduplicate and validate a raw catalogue export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words of 64 row numbers that are sent to all tasks at most, 16 bytes each.
MOST_WORDS = 2**21


def conform(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Keep ``keep`` columns and the mapped columns that exist, renamed, in map order."""
    present = set(df.columns)
    cols = [F.col(c) for c in keep if c in present]
    cols += [F.col(src).alias(dst) for src, dst in mapping if src in present]
    return df.select(*cols)


def recode(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace whole values of ``column``; other values (and nulls) pass through."""
    if not mapping:
        return df
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; null keys group together.

    Expressed as a group-by with ``min(struct(order, ...))`` rather than a
    window, so Spark aggregates partially on the map side and a hot key (one
    track listed many times) is reduced before the shuffle.  ``order`` must be
    unique, which makes the kept row deterministic, unlike
    ``dropDuplicates``.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    if not rest:
        # A plain number is aggregated without sorting; a null comes first, as in a struct.
        first = F.when(F.count(order) == F.count(F.lit(1)), F.min(order)).alias(order)
        return df.groupBy(*keys).agg(first).select(*df.columns)
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*[F.col(k) for k in keys]).agg(packed)
    return out.select(F.col(f"_first.{order}").alias(order), *[F.col(k) for k in keys],
                      *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def dedup_cascade(df: DataFrame, key_sets: Sequence[Sequence[str]], order: str) -> DataFrame:
    """Apply :func:`keep_first` for each key set in turn (the order matters).

    The steps see only ``order``, which must be unique, and the keys that are still needed.  Whole rows
    are then picked where they are read (:func:`_pick`).  ``df`` is read twice, so it should be a table
    rather than the result of a long computation.
    """
    kept = df
    for i, keys in enumerate(key_sets):
        needed = dict.fromkeys(k for later in key_sets[i:] for k in later)
        kept = keep_first(kept.select(order, *needed), keys, order)
    return _pick(df, kept.select(order), order)


def _pick(df: DataFrame, kept: DataFrame, order: str) -> DataFrame:
    """The rows of ``df`` whose ``order`` is in ``kept``.

    Row numbers lie close together, so 64 of them go into one word, and the words are sent to the rows.
    If there are more than ``MOST_WORDS``, the rows are shuffled to their numbers, by a hash join that does not sort them.
    """
    if df.schema[order].dataType.typeName() in ("long", "integer"):
        number = F.col(order).cast("bigint")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int"))
        words = (kept.where(F.col(order).isNotNull()).groupBy(F.shiftright(number, 6).alias("_word"))
                 .agg(F.bit_or(bit).alias("_bits")).persist())
        if words.count() <= MOST_WORDS:
            return (df.join(F.broadcast(words), F.shiftright(number, 6) == F.col("_word"))
                    .where(F.col("_bits").bitwiseAND(bit) != 0).select(*df.columns))
        words.unpersist()
    return df.join(kept.hint("shuffle_hash"), order, "left_semi").select(*df.columns)


def keys_repeat(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> bool:
    """Whether two rows may share a key (nulls equal); only hashes of the keys are compared."""
    return any(df.groupBy(F.xxhash64(*keys, *[F.col(k).isNull() for k in keys]).alias("h")).agg(F.count(F.lit(1)).alias("n"))
               .where("n > 1").limit(1).count() for keys in key_sets)


def dedup_audit(df: DataFrame, key_sets: Sequence[Sequence[str]], order: str,
                step_names: Sequence[str]) -> DataFrame:
    """Rows kept and removed at each dedup step, starting with the raw count.

    Each step is a dedup of the previous step's survivors, counted with
    global aggregates; the plans reuse the same partial aggregation as
    :func:`keep_first`.
    """
    counts = [df.select(F.count(F.lit(1)).alias("kept")).withColumn("step", F.lit(step_names[0]))
              .withColumn("i", F.lit(0))]
    current = df.select(order, *dict.fromkeys(k for keys in key_sets for k in keys))
    for i, keys in enumerate(key_sets, start=1):
        current = keep_first(current, keys, order)
        counts.append(current.select(F.count(F.lit(1)).alias("kept"))
                      .withColumn("step", F.lit(step_names[i])).withColumn("i", F.lit(i)))
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    w = Window.orderBy("i")
    prev = F.lag("kept").over(w)
    return (all_counts
            .withColumn("removed", F.coalesce(prev - F.col("kept"), F.lit(0)).cast("bigint"))
            .select("step", F.col("kept").cast("bigint").alias("kept"), "removed", "i")
            .orderBy("i").drop("i"))


def validate(df: DataFrame, id_col: str, required: Sequence[str], unit_range: Sequence[str],
             int_range: tuple[str, int, int] | None = None) -> DataFrame:
    """One row per (id, reason): ``null_feature`` and/or ``out_of_range``."""
    null_any = F.lit(False)
    for c in required:
        null_any = null_any | F.col(c).isNull()
    out_any = F.lit(False)
    for c in unit_range:
        out_any = out_any | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    if int_range:
        c, lo, hi = int_range
        out_any = out_any | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(null_any, F.lit("null_feature")), F.when(out_any, F.lit("out_of_range"))))
    return (df.select(F.col(id_col), reasons.alias("_r"))
            .where(F.size("_r") > 0)
            .select(id_col, F.explode("_r").alias("reason")))
