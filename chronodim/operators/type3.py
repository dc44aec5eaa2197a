"""SCD Type 3: overwrite changed rows, retaining one previous value for selected columns."""

from dataclasses import astuple
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnull,
    lit,
    max_by,
    nullif,
    when,
)

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import null_safe_change
from chronodim.functions.time import instant
from chronodim.operators.dedupe import filter_valid_rows
from chronodim.operators.merge import source_assignments, keyed_merge, snapshot_merge
from chronodim.operators.timeline import Lag, last_per_timestamp
from chronodim.operators.type1 import with_load_time
from chronodim.spec import DimSpec

ShiftPolicy = Literal["own_change", "any_change"]


def scd3_insert_new(
    dim: DataFrame, source: DataFrame, spec: DimSpec, run_ts: datetime
) -> DataFrame:
    """Insert the source's new keys into the dimension, with no previous values."""
    incoming_df = with_load_time(source, spec, run_ts)
    return keyed_merge(
        dim, incoming_df, spec.keys, surrogate=spec.surrogate, check_keys=False
    )


def scd3_merge(
    dim: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    shift: ShiftPolicy = "own_change",
) -> DataFrame:
    """Merge a source with one row per key into the dimension.

    With ``own_change``, a previous value is updated only when its own column changes. With
    ``any_change``, it is updated whenever the row changes, so it holds the value before the row's
    last change. In both cases, a change timestamp is updated only when its own column changes.
    """
    if shift not in ("own_change", "any_change"):
        raise ValueError(f"unknown shift rule {shift!r}")
    assignments = source_assignments([*spec.tracked, *spec.stamps])
    for col_spec in spec.remembered:
        old_value, previous_value, changed_at = (
            expr(f"target.{quote(c)}") for c in astuple(col_spec)
        )
        is_changed = null_safe_change("target", "source", [col_spec.column], dim.schema)
        assignments[col_spec.changed_at] = when(is_changed, instant(run_ts)).otherwise(
            changed_at
        )
        assignments[col_spec.previous] = (
            old_value
            if shift == "any_change"
            else when(is_changed, old_value).otherwise(previous_value)
        )
    return snapshot_merge(
        dim,
        with_load_time(source, spec, run_ts),
        spec.keys,
        update=assignments,
        update_when=null_safe_change("target", "source", spec.tracked, dim.schema),
        surrogate=spec.surrogate,
    )


def scd3_backfill(log_df: DataFrame, spec: DimSpec) -> DataFrame:
    """Build a Type 3 table from a log of timestamped states, using event time.

    Each key gets its latest tracked values and, for each column in ``spec.remembered``, the value
    before that column's last change. No surrogate keys are assigned.
    """
    states_df = filter_valid_rows(log_df, spec).select(
        *spec.keys, *spec.source_order, pack_struct(spec.tracked).alias("_now")
    )
    timeline = last_per_timestamp(states_df, spec.keys, spec.event_time, spec.tiebreak)

    event_time = col(spec.event_time)
    agg_exprs = []
    for name in spec.tracked:
        agg_exprs.append(max_by(expr(f"_now.{quote(name)}"), event_time).alias(name))
        changed_at = when(
            expr("_before IS NOT NULL")
            & null_safe_change("_before", "_now", [name], log_df.schema),
            event_time,
        )
        for col_spec in spec.remembered:
            if col_spec.column == name:
                previous_value = max_by(expr(f"_before.{quote(name)}"), changed_at)
                agg_exprs += [
                    previous_value.alias(col_spec.previous),
                    F.max(changed_at).alias(col_spec.changed_at),
                ]
    return timeline.scan(_before=Lag("_now")).rows.groupBy(*spec.keys).agg(*agg_exprs)


def scd3_before_after(
    dim: DataFrame, spec: DimSpec, column: str, ranking: tuple[str, ...]
) -> DataFrame:
    """Return a Type 3 column's current and previous values, and the ``movement`` between them.

    ``ranking`` lists values from lowest to highest. ``movement`` is ``never_changed``, ``upgrade``,
    ``downgrade``, or ``other`` if the values are equal or either is unranked.
    """
    col_spec = {entry.column: entry for entry in spec.remembered}[column]
    current_rank, previous_rank = (
        nullif(array_position(lit(list(ranking)), col(name)), lit(0))
        for name in (column, col_spec.previous)
    )
    movement = (
        when(isnull(col_spec.changed_at), "never_changed")
        .when(current_rank > previous_rank, "upgrade")
        .when(current_rank < previous_rank, "downgrade")
        .otherwise("other")
    )
    return dim.select(
        *spec.keys,
        column,
        col_spec.previous,
        col_spec.changed_at,
        movement.alias("movement"),
    )
