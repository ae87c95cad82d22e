"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sonara.session import shared_dir


class Scratch:
    """Parquet tables of one run, under a new folder of the session's shared folder.

    Writing a table cuts the lineage: a lost executor costs the tasks in flight,
    not the steps before.  ``drop`` removes only tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{name}-{len(self._written)}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that no later step reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written[name])
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
