"""Working data that outlives any executor: it goes to the shared folder in ``spark.checkpoint.dir``."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small even when individual rows are large, to limit memory use on read.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 2,
}

# Per-session stack of the _SHUFFLE_CLEANUP_KEY values overridden by in-progress writes, oldest first.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kelpline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/kelpline-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. With concurrent writes, the last to finish restores the user's setting."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame as Parquet to a new path, by default under the shared directory, and read it back.

    Unlike a checkpoint, the output is compressed and columnar. Shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_folder(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function that writes to a dedicated scratch directory, which is deleted on exit."""
    scratch_dir = new_scratch_folder(spark)
    try:
        yield lambda df: materialize(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
