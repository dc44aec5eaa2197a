"""Cluster utilities for corpus operators: code distribution and intermediate tables."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chronodim.operators.joins import broadcast_if_small
from chronodim.session import new_workspace, settings
from chronodim.sources.files import Folder

# Lookup tables up to this size are broadcast to avoid shuffling the corpus in a join.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_INPUT_BYTES = 64 * 1024 * 1024
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_workspace(spark))
    folder.publish_bytes(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{_PACKAGE_DIR.name}.zip")
    _shipped_app_ids.add(sc.applicationId)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in shared storage and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    Unlike a checkpoint, it supports column pruning.
    """
    spark = df.sparkSession
    location = new_workspace(spark)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Measure ``df`` to choose how it joins to a corpus: broadcast if small, otherwise shuffle."""
    return broadcast_if_small(df, MAX_BROADCAST_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a few small input files across all cores. Larger inputs already split well."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        size_bytes <= _SMALL_INPUT_BYTES and 0 < len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df
