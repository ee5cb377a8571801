"""Shared scratch space, plus checkpointing and staging helpers that truncate lineage and tolerate executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import limit_codegen_method_size
from riskframe.sources.files import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint. Best for narrow results that are read several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back. Best for wide results that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, hadoop_path = locate(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that stages tables in a :func:`scratch_folder`.

    Results needed after the ``with`` block must be materialized or written before it exits.
    """
    with scratch_folder(spark) as folder:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with _eager_shuffle_cleanup(spark), limit_codegen_method_size(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield stage


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a job's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
