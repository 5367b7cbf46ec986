"""Shared storage for intermediate data that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillflow.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[SharedPath]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    _scratch_folders.get([]).append(SharedPath(spark, path))
    return path


@contextmanager
def scratch() -> Iterator[None]:
    """Treat paths from ``make_unique_path`` in this block as temporary and delete them on exit."""
    folders: list[SharedPath] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared folder and reading it back.

    Downstream steps benefit from column pruning, the planner gets accurate size statistics, and
    losing an executor does not trigger recomputation of upstream stages.
    """
    return write_and_read_parquet(df, make_unique_path(df.sparkSession, prefix))


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
