"""Positions in a sorted table and look-ahead within keys, without gathering rows in one task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order).

    The sort is range partitioned; ``monotonically_increasing_id`` numbers
    rows within each sorted partition, and a per-partition count (one row
    per partition) gives each partition its offset.  This is what
    ``zipWithIndex`` does, kept in the JVM.
    """
    s = (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
         .persist(StorageLevel.MEMORY_AND_DISK))
    s = s.withColumn("_pid", F.shiftright("_mid", 33))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (s.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.shiftleft("_pid", 33)).cast("bigint"))
            .drop("_mid", "_pid", "_off"))


def with_next(df: DataFrame, keys: list[str], order: str, bucket: Column, name: str) -> DataFrame:
    """Add the next larger ``order`` of the same ``keys`` as ``name``; null for the last row.

    ``bucket`` must not fall when ``order`` rises.  Rows look ahead within their bucket, and the
    last one of a bucket takes the first value of the key's next bucket.  So a key that holds a
    large share of all rows is spread over as many tasks as it has buckets.  Values of ``order``
    must differ within a key.
    """
    df = df.withColumn("_bucket", bucket)
    own = Window.partitionBy(*keys, "_bucket").orderBy(order)
    later = Window.partitionBy(*keys).orderBy("_bucket")
    firsts = (df.groupBy(*keys, "_bucket").agg(F.min(order).alias("_first"))
              .withColumn("_later", F.lead("_first").over(later)).drop("_first"))
    return (df.withColumn(name, F.lead(order).over(own)).join(firsts, [*keys, "_bucket"])
            .withColumn(name, F.coalesce(name, "_later")).drop("_bucket", "_later"))
