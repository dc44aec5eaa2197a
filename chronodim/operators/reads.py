"""Type 2 table queries: current state, point-in-time and version history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, max_by, when

from chronodim.functions.columns import field_as_text, pack_struct, quote, quoted
from chronodim.functions.compare import changed_columns
from chronodim.functions.time import is_valid_at
from chronodim.operators.dedupe import last_per_group
from chronodim.operators.timeline import (
    LastNonNull,
    PartitionMax,
    Lag,
    RunningCount,
    Timeline,
)
from chronodim.spec import DimSpec, Remembered


def current_rows(dim: DataFrame) -> DataFrame:
    """Return the rows flagged as current, regardless of their validity windows."""
    return dim.where("is_current")


def scd2_as_of(dim: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return all versions valid at ``as_of_ts``. Overlapping windows can yield several per key."""
    return dim.where(is_valid_at(as_of_ts))


def latest_versions(
    versions: DataFrame, spec: DimSpec, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the version with the latest start for each key."""
    required_cols = dict.fromkeys([*spec.keys, *spec.version_order, *columns])
    return last_per_group(
        versions.select(*required_cols), spec.keys, spec.version_order
    )


def version_timeline(dim: DataFrame, spec: DimSpec) -> Timeline:
    """Build a timeline of each key's versions, ordered from oldest to newest."""
    return Timeline.of(dim, spec.keys, spec.version_order)


def scd2_history(dim: DataFrame, spec: DimSpec, columns: Sequence[str]) -> DataFrame:
    """Return every version with its ``version_no``, sorted by key and version number."""
    numbered = version_timeline(dim, spec).scan(version_no=RunningCount()).rows
    return numbered.select(*spec.keys, "version_no", *columns).orderBy(
        *spec.keys, "version_no"
    )


def scd2_hybrid_view(
    dim: DataFrame, spec: DimSpec, type3_spec: Remembered, current_col: str
) -> DataFrame:
    """Add Type 3 and Type 1 columns for one attribute to every version.

    The Type 3 columns hold the previous value and the time of the last change as of that version.
    ``current_col`` holds the value from the key's latest current row.
    """
    column = quote(type3_spec.column)
    current_expr = (
        f"if(is_current, struct({quoted(spec.version_order)}, {column} AS value), NULL)"
    )
    change_expr = f"""if(_before IS NOT NULL AND _before.value IS DISTINCT FROM {column},
                        struct(_before.value, valid_from), NULL)"""
    derived_cols = {
        type3_spec.previous: col("_change.value"),
        type3_spec.changed_at: col("_change.valid_from"),
        current_col: col("_current.value"),
    }
    return (
        version_timeline(dim, spec)
        .scan(
            _before=Lag(f"struct({column} AS value)"),
            _current=PartitionMax(current_expr),
        )
        .scan(_change=LastNonNull(change_expr))
        .rows.withColumns(derived_cols)
        .drop("_before", "_current", "_change")
    )


def scd2_diff(
    dim: DataFrame, spec: DimSpec, old_ts: datetime, new_ts: datetime
) -> DataFrame:
    """Return one row per key and tracked column that differs between two timestamps.

    Values are returned as strings. If a key exists at only one of the timestamps, all its columns
    are reported as ``added`` or ``removed``.
    """
    tracked_values = pack_struct(spec.tracked)
    sort_key = pack_struct(spec.version_order)
    states = (
        dim.where(is_valid_at(old_ts) | is_valid_at(new_ts))
        .groupBy(*spec.keys)
        .agg(
            max_by(tracked_values, when(is_valid_at(old_ts), sort_key)).alias("_old"),
            max_by(tracked_values, when(is_valid_at(new_ts), sort_key)).alias("_new"),
        )
    )
    diff_cols = when(
        expr("_old IS NULL OR _new IS NULL"), lit(list(spec.tracked))
    ).otherwise(changed_columns("_old", "_new", spec.tracked, dim.schema))
    change_type = (
        "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' END"
    )
    return states.withColumn("column_name", explode(diff_cols)).select(
        *spec.keys,
        "column_name",
        expr(f"coalesce({change_type}, 'changed') AS change_type"),
        field_as_text("_old", spec.tracked, "column_name").alias("old_value"),
        field_as_text("_new", spec.tracked, "column_name").alias("new_value"),
    )
