"""Session helpers: a recommended local session and the shared work folder.

Library functions never change the caller's session settings. Jobs that write
tables (quarantines, snapshots, stream checkpoints) place them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage; it must be set by whoever creates the session.
"""

import contextlib
import contextvars
import uuid

from pyspark.sql import SparkSession

_folders: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("temporary_work_folders", default=None)


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings this library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("playrank")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and required:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their work tables under it"
        )
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    root = checkpoint_folder(spark).rstrip("/")
    path = f"{root}/playrank/{name}/{uuid.uuid4().hex}"
    if _folders.get() is not None:
        _folders.get().append(path)
    return path


@contextlib.contextmanager
def temporary_work(spark: SparkSession):
    """Delete the work folders that are made inside the block when it is left.

    For steps that write what they keep to a folder made before the block.
    """
    made: list[str] = []
    token = _folders.set(made)
    try:
        yield
    finally:
        _folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
