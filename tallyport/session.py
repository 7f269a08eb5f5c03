"""Spark session configuration, the shared checkpoint directory and concurrent job submission."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Defaults for a new session. Query results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CHECKPOINT_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallyport").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_LOCK:
        current_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="tallyport-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            shared_dir = temp_dir
        if current_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. The overrides apply to the whole session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files eagerly, so a series of writes only needs disk for its largest step.

    By default, Spark keeps each step's shuffle files until the driver runs garbage collection.
    Input splits are kept small because a task writing a partitioned table sorts all its input.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if spark.conf.get(split_size_key, None) is None:
        settings[split_size_key] = "32m"
    return configured(spark, settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
