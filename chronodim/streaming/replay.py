"""Replay a stored table through a streaming job, for backfills or to test restarts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from chronodim.functions.time import instant
from chronodim.session import STATE_SETTINGS, new_workspace, settings
from chronodim.sources.declared import Source
from chronodim.sources.files import Folder

DEFAULT_NUM_BATCHES = 3
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def batch_by_time(
    df: DataFrame, time_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign batch IDs by splitting the range of ``time_col`` into equal intervals."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    batch_id = lit(0)
    for i in range(1, num_batches if min_time else 0):
        lower_bound = min_time + (max_time - min_time) * i / num_batches
        batch_id = when(col(time_col) > instant(lower_bound), i).otherwise(batch_id)
    return batch_id


def batch_by_hash(column: str, num_batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Assign batch IDs by hashing ``column``, so that rows with equal values share a batch."""
    return pmod(xxhash64(column), lit(num_batches))


def replay(
    df: DataFrame, batch_id: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay ``df`` by landing it as files in a new shared folder, one batch at a time.

    After each batch lands, ``job`` resumes from its checkpoint, processes the new files and stops.
    ``batch_id`` gives each row's zero-based batch number.
    """
    spark = df.sparkSession
    workspace = Folder(spark, new_workspace(spark))
    staging, landing = (
        Source(
            f"{workspace.location}/{name}",
            df.schema.toDDL(),
            options=_RECURSIVE_LOOKUP_OPTIONS,
        )
        for name in ("waiting", "landed")
    )
    df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
        staging.location
    )
    num_files = len(staging.read(spark).inputFiles())
    if not num_files:
        # An empty file still triggers a batch, which lets the job create its tables.
        df.write.parquet(f"{staging.location}/delivery=0")

    workspace.make("landed")
    writer = job(landing.stream(spark)).trigger(availableNow=True)
    for name in sorted(Folder(spark, staging.location).names("delivery=*"), key=len):
        workspace.move(f"waiting/{name}", f"landed/{name.replace('=', '-')}")
        with settings(spark, _state_settings(spark, num_files)):
            query = writer.start()
        query.awaitTermination()


def _state_settings(spark: SparkSession, num_files: int) -> dict[str, str]:
    """Return settings that default to on-disk state and size shuffle partitions to the input.

    State settings already on the session take precedence. The partition count is capped because
    every state partition is committed in every batch, and adaptive execution never coalesces them.
    """
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(num_files, spark.sparkContext.defaultParallelism)
    conf = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_SETTINGS.items()
    }
    return {
        **conf,
        "spark.sql.shuffle.partitions": str(min(max_partitions, target_partitions)),
    }
