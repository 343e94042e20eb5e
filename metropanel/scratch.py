"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from metropanel.files import ManagedDirectory
from metropanel.session import is_local_mode

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    In local mode, this defaults to a temporary directory that is deleted at process exit.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach."
                )
            temp_dir = tempfile.mkdtemp(prefix="metropanel-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            scratch_dir = f"file:{Path(temp_dir).as_posix()}"
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory. Its contents are deleted when the application exits."""
    parent_dir = ManagedDirectory(spark, get_scratch_dir(spark), "metropanel")
    parent_dir.discard_at_exit()
    return f"{parent_dir.path}/{name}"


def write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back with ``spark``."""
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage so they can be reused after this call without recomputation."""
    spark = rows.sparkSession
    return write_and_read(spark, rows, new_scratch_path(spark, "rows"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order within each partition."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, then delete the staged files.

    Pass ``spark`` to move a micro-batch out of its streaming session, where adaptive skew joins are unavailable.
    """
    spark = spark or rows.sparkSession
    staging_dir = ManagedDirectory(spark, get_scratch_dir(spark), "staged")
    try:
        yield write_and_read(spark, rows, staging_dir.path)
    finally:
        staging_dir.discard()
