"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results: every job also runs in a caller-provided session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries rerun the same plans each micro-batch in their own sessions. These let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Applied only if not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep one state row per key indefinitely, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Bounds the size of summaries with one row per task. Spark pads file numbers to five digits, so this is also
# the maximum number of output files that sort correctly by name.
MAX_TASKS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. ``master`` defaults to the one passed to ``spark-submit``.

    In local mode, the shuffle partition count defaults to the number of cores.
    """
    builder = SparkSession.builder.appName("metropanel").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    current_conf = spark.conf.getAll
    for key in defaults.keys() - current_conf.keys():
        spark.conf.set(key, defaults[key])
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at ``MAX_TASKS``."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_TASKS)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, which is negative if automatic broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 6
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    A model fit runs hundreds of short stages, and other fits can use the idle executors in between.
    Each action inherits the caller's job group and tags, so cancelling the caller cancels it too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
