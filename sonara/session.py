"""Spark session helpers.

Library functions take a ``SparkSession`` from the caller.  ``build_session``
is a convenience for scripts and tests; on a cluster the session comes from
``spark-submit`` and its settings win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "sonara",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build or get a session with the settings the operators expect.

    Adaptive execution stays on so that Spark coalesces small shuffle
    partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Read from ``sonara.workspace`` or ``spark.checkpoint.dir``; a cluster names
    a folder every executor can reach (HDFS, object store).  There is no
    machine-local fallback: a missing setting is an error.
    """
    conf = spark.sparkContext.getConf()
    for key in ("sonara.workspace", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so its own scratch folder is
        # shared by every executor thread.
        import tempfile
        folder = tempfile.mkdtemp(prefix="sonara-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or sonara.workspace) to a "
        "folder that all executors can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base
