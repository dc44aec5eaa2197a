"""Exactly-once streaming writes, with each micro-batch committed as one store run."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chronodim.sources.store import Run, Store

BatchStep = Callable[[Run, DataFrame], object]


def foreach_batch_once(
    stream_df: DataFrame, store: Store, name: str, step: BatchStep
) -> DataStreamWriter:
    """Apply ``step`` to each micro-batch as one run, skipping replays of committed batches.

    Each run's timestamp is the current UTC time, or the previous run's timestamp if that is later.
    The checkpoint is kept inside the store, under ``name``, so that batch IDs stay consistent with
    committed runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = max(datetime.now(UTC).replace(tzinfo=None), store.last_stamp())
        if not store.run_once(
            f"{name}-batch-{batch_id}", now, lambda run: step(run, batch_df)
        ):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.save(format="noop", mode="append")

    checkpoint = f"{store.location}/_streams/{name}"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
