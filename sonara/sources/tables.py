"""Reading inputs and writing stage tables.

Stage tables are written as immutable versions with a commit marker:

    <root>/<table>/v-<stamp>-<uuid>/      the Parquet (or CSV) files
    <root>/<table>/_commits/<stamp>-<uuid> an empty file naming the version

A reader lists ``_commits`` and opens the newest version, so a table is
replaced in one step and a job that stops half way never exposes a partial
table: its version has no commit marker.  Superseded versions are left in
place, so a reader that opened one keeps a consistent snapshot; removing old
versions is a retention task outside the jobs.  Only Hadoop ``FileSystem`` calls
are used, so the same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonara.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema if known."""
    schema = schema or INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# CSV dialect that keeps quotes, commas, tabs, newlines and any Unicode intact.
# The empty string is written quoted ("") and a null as an empty field.  Spark
# maps both to the null value on read, so a quoted empty field is read as a
# marker that no real text equals and turned back into "".
_EMPTY_MARK = "\u0000\u0001sonara-empty\u0001\u0000"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (replaces ``path``)."""
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        if key == "nullValue":
            continue
        writer = writer.option(key, value)
    writer.csv(path)


# Texts that common exporters write for a missing value.
NA_VALUES = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
             "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_values: list[str] | None = None, multiline: bool = True, unnamed: str = "row_id") -> DataFrame:
    """Read a headed CSV with a declared schema.

    Columns are matched by header name, so their order in the file is free and
    unknown ones are ignored; ``unnamed`` is the name of a column without header.

    ``multiline`` allows quoted newlines but makes each file unsplittable;
    turn it off for large exports known to hold no embedded newlines.
    ``na_values`` lists extra tokens to read as null (none by default, so a
    title such as ``NA`` stays text).
    """
    reader = spark.read.option("emptyValue", _EMPTY_MARK)
    for key, value in CSV_OPTIONS.items():
        if key in ("nullValue", "emptyValue"):
            continue
        if key == "multiLine":
            value = "true" if multiline else "false"
        reader = reader.option(key, value)
    reader = reader.option("mode", "FAILFAST")
    df = reader.csv(path)
    df = df.toDF(*[unnamed if re.fullmatch(r"_c\d+", c) or c.startswith(_EMPTY_MARK) else c for c in df.columns])

    def value(field: T.StructField):
        c = F.col(f"`{field.name}`")
        c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        if na_values:
            c = F.when(~c.isin(na_values), c)
        return c.cast(field.dataType).alias(field.name)

    return df.select(*map(value, schema.fields))


class _FS:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def touch(self, p: str) -> None:
        out = self.fs.create(self.path(p), False)
        out.close()

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def files(self, p: str) -> list[tuple[str, int, int]]:
        """Path, size and modification time of a file, or of all files below a folder."""
        found, listed = [], self.fs.listFiles(self.path(p), True)
        while listed.hasNext():
            f = listed.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return sorted(found)


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named stage tables under one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        commits = sorted(self._fs.list_names(self._table(name) + "/_commits"))
        if not commits:
            return None
        return f"{self._table(name)}/v-{commits[-1]}"

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              partitions: int | None = None) -> str:
        """Write ``df`` as the new version of ``name`` and commit it."""
        stamp = _stamp()
        folder = f"{self._table(name)}/v-{stamp}"
        if partitions:
            df = df.repartition(partitions)
        if fmt == "csv":
            write_csv(df, folder)
        else:
            df.write.mode("errorifexists").parquet(folder)
        self._fs.touch(f"{self._table(name)}/_commits/{stamp}")
        return folder

    def write_many(self, name: str, parts: dict[str, DataFrame]) -> str:
        """Write several tables as one version of ``name``, committed together."""
        stamp = _stamp()
        folder = f"{self._table(name)}/v-{stamp}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{part}")
        self._fs.touch(f"{self._table(name)}/_commits/{stamp}")
        return folder

    def read(self, name: str, schema: T.StructType | None = None, part: str = "") -> DataFrame:
        """The newest version of a table, or of one ``part`` of what ``write_many`` wrote."""
        folder = self.current(name)
        if folder is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{folder}/{part}" if part else folder)

    def read_csv(self, name: str, schema: T.StructType) -> DataFrame:
        folder = self.current(name)
        if folder is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return read_csv(self.spark, folder, schema)


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times; a table may be a folder of files."""
    import hashlib
    fs = _FS(spark, data_dir)
    h = hashlib.md5()
    h.update(data_dir.rstrip("/").encode())
    for name in names:
        for path, size, changed in fs.files(f"{data_dir.rstrip('/')}/{name}.parquet"):
            h.update(f"|{path}:{size}:{changed}".encode())
    return h.hexdigest()[:16]
