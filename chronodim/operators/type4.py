"""SCD Type 4: a Type 1 current table plus an append-only history table.

History rows have ``history_key``, ``changed_at`` and ``changed_by``. A load logs the *old* values
of each change with the time they expired, and the queries in this module rely on that.
:func:`scd4_history_from_feed` logs *new* values instead, so never mix the two in one table.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, localtimestamp

from chronodim.functions.columns import pack_struct
from chronodim.functions.compare import comparable_struct, null_safe_change
from chronodim.functions.time import END_OF_TIME, instant, seconds_between
from chronodim.operators.dedupe import first_per_group, last_per_group
from chronodim.operators.joins import union_all
from chronodim.operators.timeline import Lag, RunningCount, Timeline
from chronodim.spec import DimSpec

# The ``changed_by`` values written by batch loads and change feed consumers.
BATCH_AUTHOR = "pipeline"
FEED_AUTHOR = "stream_task"


def scd4_history_log(
    current_df: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    changed_by: str = BATCH_AUTHOR,
) -> DataFrame:
    """Return history rows with the old values of every existing key that ``source`` changes."""
    incoming_df = source.select(*spec.keys, pack_struct(spec.tracked).alias("source"))
    changed_df = (
        current_df.alias("target")
        .join(incoming_df, list(spec.keys))
        .where(null_safe_change("target", "source", spec.tracked, current_df.schema))
    )
    return to_history_rows(
        changed_df, [*spec.keys, *spec.tracked], instant(run_ts), changed_by
    )


def scd4_history_from_feed(
    feed_df: DataFrame,
    spec: DimSpec,
    run_ts: datetime | None,
    changed_by: str = FEED_AUTHOR,
) -> DataFrame:
    """Return the new values of a change feed's inserts and updates, deduplicated by ``change_id``.

    ``feed_df`` may be a stream, in which case all IDs seen so far are kept in the state store. If
    ``run_ts`` is None, rows are timestamped with the session's local time.
    """
    columns = ["change_id", *spec.keys, *spec.tracked]
    post_images_df = (
        feed_df.where("change_action = 'INSERT'")
        .select(*columns)
        .dropDuplicates(["change_id"])
    )
    return to_history_rows(
        post_images_df,
        columns,
        instant(run_ts) if run_ts else localtimestamp(),
        changed_by,
    )


def to_history_rows(
    df: DataFrame, columns: Sequence[str], changed_at: Column, changed_by: str
) -> DataFrame:
    """Select ``columns`` and add the history audit columns, without assigning ``history_key``."""
    return df.select(
        *columns, changed_at.alias("changed_at"), lit(changed_by).alias("changed_by")
    )


def scd4_last_change(
    history_df: DataFrame, spec: DimSpec, as_of: datetime
) -> DataFrame:
    """Return each key's latest history row at or before ``as_of``.

    The row holds the values that the change replaced, not the state at ``as_of``.
    """
    prior_changes_df = history_df.where(col("changed_at") <= instant(as_of))
    return last_per_group(prior_changes_df, spec.keys, ["changed_at", "history_key"])


def scd4_as_of(
    current_df: DataFrame, history_df: DataFrame, spec: DimSpec, as_of: datetime
) -> DataFrame:
    """Return each key's tracked values at ``as_of``, with their ``origin`` and ``valid_until``.

    Uses the first history row that expired after ``as_of``, falling back to the current row if it
    was written by then. The tables don't record insert times, so a key that was inserted after
    ``as_of`` and has since changed is also returned.
    """
    columns = [*spec.keys, *spec.tracked]
    later_changes_df = history_df.where(col("changed_at") > instant(as_of)).select(
        *columns, "changed_at", "history_key", lit("history").alias("origin")
    )
    unchanged_df = current_df.where(col(spec.loaded_at) <= instant(as_of)).select(
        *columns, expr(f"{END_OF_TIME} AS changed_at"), lit("current").alias("origin")
    )
    candidates_df = union_all([later_changes_df, unchanged_df])
    return first_per_group(
        candidates_df, spec.keys, ["changed_at", "history_key"]
    ).select(
        *columns, "origin", expr(f"nullif(changed_at, {END_OF_TIME}) AS valid_until")
    )


def scd4_deduplicate_retries(
    history_df: DataFrame, spec: DimSpec, max_gap: timedelta
) -> DataFrame:
    """Remove duplicate history rows written by retried loads.

    A load that fails between its two writes logs the same old values again on retry. A duplicate
    has the same values and ``changed_by`` as the previous row and is at most ``max_gap`` later.
    """
    entry = comparable_struct(history_df, [*spec.tracked, "changed_by"])
    gap_seconds = seconds_between(col("_before.changed_at"), col("changed_at"))
    is_retry = expr("_entry <=> _before._entry") & (
        gap_seconds <= max_gap.total_seconds()
    )
    return (
        Timeline.of(
            history_df.withColumn("_entry", entry),
            spec.keys,
            ["changed_at", "history_key"],
        )
        .scan(_before=Lag("struct(_entry, changed_at)"))
        .rows.where(~is_retry)
        .select(*history_df.columns)
    )


def scd4_to_scd2(
    current_df: DataFrame, history_df: DataFrame, spec: DimSpec
) -> DataFrame:
    """Convert Type 4 current and history tables into numbered Type 2 versions.

    If a key has several history rows with the same timestamp, the first is kept. A key's oldest
    logged version has a null ``valid_from`` because its start time is not recorded.
    """
    columns = [*spec.keys, *spec.tracked]
    open_versions_df = current_df.select(
        *columns,
        expr(f"{END_OF_TIME} AS changed_at"),
        col(spec.loaded_at).alias("_loaded_at"),
    )
    timeline = Timeline.of(
        union_all(
            [history_df.select(*columns, "changed_at", "history_key"), open_versions_df]
        ),
        spec.keys,
        ["changed_at"],
        dedupe=lambda df: first_per_group(
            df, [*spec.keys, "changed_at"], ["history_key"]
        ),
    )
    valid_to_sql = f"nullif(changed_at, {END_OF_TIME})"
    return timeline.scan(
        version_no=RunningCount(), _began=Lag("changed_at")
    ).rows.select(
        *spec.keys,
        "version_no",
        *spec.tracked,
        expr("coalesce(_began, _loaded_at) AS valid_from"),
        expr(f"{valid_to_sql} AS valid_to"),
        expr(f"{valid_to_sql} IS NULL AS is_current"),
    )
