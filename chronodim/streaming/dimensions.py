"""Streaming loads for slowly changing dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chronodim.errors import RunOutOfOrder
from chronodim.functions.time import timestamp_literal
from chronodim.operators.dedupe import latest_per_key
from chronodim.operators.extracts import split_extracts
from chronodim.operators.type3 import scd3_merge
from chronodim.operators.type4 import scd4_history_from_feed
from chronodim.plans.ingest import ingest_lines
from chronodim.plans.update_log import absorb_updates
from chronodim.sources.lines import LineFormat
from chronodim.sources.parts import KEY_BUCKETS
from chronodim.sources.store import Run, Store
from chronodim.sources.upserts import UpsertTable
from chronodim.spec import DimSpec
from chronodim.streaming.batches import foreach_batch_once


def latest_record_table(name: str, spec: DimSpec) -> UpsertTable:
    """Define a Type 1 table that stores event times, so an older row never replaces a newer one."""
    return UpsertTable(name, spec.keys, newest_by=spec.source_order)


def stream_scd1_upsert(
    updates: DataFrame, store: Store, table: UpsertTable, spec: DimSpec
) -> DataStreamWriter:
    """Upsert out-of-order updates into a :func:`latest_record_table`."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        table.upsert(run, latest_per_key(batch_df, spec))

    return foreach_batch_once(updates, store, table.name, process_batch)


def stream_landed_lines(
    lines_df: DataFrame,
    store: Store,
    table: UpsertTable,
    quarantine_table: str,
    line_format: LineFormat,
    spec: DimSpec,
) -> DataStreamWriter:
    """Quarantine invalid JSON lines once and upsert the rest into a :func:`latest_record_table`."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        staging_table = f"{table.name}_batch"
        run.drop(staging_table)
        ingest_lines(
            run,
            staging_table,
            quarantine_table,
            batch_df,
            line_format,
            refuse_drift=False,
        )
        table.upsert(run, latest_per_key(run.read(staging_table), spec))

    return foreach_batch_once(lines_df, store, table.name, process_batch)


def stream_scd3_extracts(
    extracts_df: DataFrame,
    store: Store,
    table: str,
    spec: DimSpec,
    extract_time_col: str,
) -> DataStreamWriter:
    """Merge extracts, arriving oldest first, into a Type 3 table using each extract's timestamp.

    Type 3 does not treat missing keys as deletes, so a batch may contain several extracts or a
    partial one. An extract older than the last one applied is rejected, because it would overwrite
    newer values.
    """
    progress_table = f"{table}_last_extract"

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        extracts = split_extracts(batch_df, extract_time_col)
        if not extracts:
            return
        min_time = extracts[0][0]
        max_time = extracts[-1][0]
        if progress_table in run and min_time < (
            last_time := run.read(progress_table).first()[0]
        ):
            raise RunOutOfOrder(
                f"the extract of {min_time} is older than that of {last_time}"
            )
        run.replace(
            progress_table,
            run.spark.sql(f"SELECT {timestamp_literal(max_time)} AS taken_at"),
        )
        for extract_time, extract_df in extracts:
            source_df = latest_per_key(extract_df, spec)
            run.replace(
                table, scd3_merge(run.read(table), source_df, spec, extract_time)
            )

    return foreach_batch_once(extracts_df, store, table, process_batch)


def stream_scd2_late_updates(
    updates: DataFrame,
    store: Store,
    table: UpsertTable,
    spec: DimSpec,
    buckets: int = KEY_BUCKETS,
) -> DataStreamWriter:
    """Maintain an event-time Type 2 table that matches a backfill of all updates received."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        absorb_updates(run, table, batch_df, spec, buckets)

    return foreach_batch_once(updates, store, table.name, process_batch)


def stream_scd4_history(
    feed_df: DataFrame, location: str, spec: DimSpec, load_time: datetime | None = None
) -> DataStreamWriter:
    """Append each inserted row image of a change feed to Parquet at ``location`` exactly once.

    Rows are timestamped with ``load_time``, which defaults to the time of their batch.
    """
    return (
        scd4_history_from_feed(feed_df, spec, load_time)
        .writeStream.format("parquet")
        .options(path=location, checkpointLocation=f"{location}/_checkpoint")
    )
