"""Session settings and the shared scratch folder.

Jobs that must cut lineage or stage intermediate tables write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost executor
never takes a staged table with it. Only a local session without that setting gets a fresh
folder of its own, which is what tests use.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE = __name__.split(".")[0]
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "mailyard", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    UTC session time, adaptive query execution with skew-join splitting, Arrow transfer
    for the one Python stage, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Mail files can be megabytes each; small Arrow batches bound the parse stage's memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application."""
    context = spark.sparkContext
    if any(os.path.basename(f) == f"{PACKAGE}.zip" for f in context._python_includes):
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{PACKAGE}-package-"), PACKAGE)
    context.addPyFile(shutil.make_archive(archive, "zip", parent, PACKAGE))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for staged tables"
        )
    local = tempfile.mkdtemp(prefix="mailyard-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return a read of it.

    Later steps then start from files that every executor can reach, so a lost executor
    costs one task and never the whole lineage.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_os_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
