"""Session settings and shared storage locations.

The operators only rely on these session settings:

* ``spark.sql.session.timeZone = UTC``: every time in the feed is UTC, and
  time text (``2024-05-06T17:57:08Z``) is produced with ``date_format``.
* ``spark.sql.variant.allowDuplicateKeys = true``: the feed's JSON rule
  (RFC 8259) allows repeated object keys, the last one winning.
* ``spark.sql.codegen.hugeMethodLimit = 8000``: the JVM never compiles a method
  above 8000 bytes, so a wide projection such as the payload parse would be
  interpreted for every row.  With this limit Spark splits it into small methods.

Jobs that cut lineage or run streams need a shared folder.  They take it from
``spark.checkpoint.dir`` (the cluster's shared checkpoint location).  Only a
local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session settings every job in this package relies on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "tickflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh private folder (set once per session); a cluster session without it
    is an error, since a machine-local folder is not visible to executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; streaming and checkpointing jobs "
                "need a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tickflow-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, whichever Hadoop knows it by."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` on any Hadoop file system."""
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def land(df, name: str = "landed"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the input only
    once and stores it columnar, so later actions read a compact table.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "data")
    df.write.parquet(path)
    return spark.read.parquet(path)
