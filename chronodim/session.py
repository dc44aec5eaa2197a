"""Spark session configuration, shared working directories and checkpointing."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chronodim.errors import ChronodimError

Item = TypeVar("Item")
Result = TypeVar("Result")

# These do not affect results. They speed up large or skewed runs and keep streaming state off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs and micro-batches repeat the same plans, so cache generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_SETTINGS,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("chronodim").config(map=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise ChronodimError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="chronodim-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for a job's output tables."""
    return f"{get_shared_folder(spark)}/chronodim-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so none waits on another's straggler tasks.

    All jobs run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
