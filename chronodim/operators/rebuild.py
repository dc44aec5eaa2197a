"""Build Type 2 history from change logs with any number of rows per key, arriving in any order.

Each function builds a timeline of events that either set a key's state or delete the key.
Consecutive duplicate states are dropped, and each remaining state is valid until the next event.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from chronodim.functions.columns import explode_rows_sql, quote
from chronodim.functions.compare import comparable_struct, version_state
from chronodim.functions.time import HAS_DURATION, WINDOW_END, instant
from chronodim.operators.dedupe import last_per_group, filter_valid_rows, with_hashdiff
from chronodim.operators.feeds import extract_state_changes
from chronodim.operators.joins import broadcast_if_small, lookup_join, union_all
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.schema import with_defaults
from chronodim.operators.timeline import (
    Lead,
    PrecedingMax,
    Lag,
    Timeline,
    last_per_timestamp,
)
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec


def scd2_backfill(log: DataFrame, spec: DimSpec) -> DataFrame:
    """Build gapless history from a raw log, keeping the last row by tiebreak per key and timestamp."""
    events = _log_to_events(log, spec)
    return _versions(
        last_per_timestamp(events, spec.keys, "valid_from", spec.tiebreak), spec
    )


def scd2_log_delta(
    dim: DataFrame, log: DataFrame, affected_keys: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return the versions to upsert, or to delete if ``removed``, to sync ``dim`` with ``log``.

    ``dim`` is the backfill of the log before new rows were added. ``affected_keys`` holds the keys
    of those rows, each with its earliest new event time as ``_since``. Only those keys are rebuilt,
    from that time onward, so ``dim`` and ``log`` only need to cover that range.
    """
    time_col = spec.event_time
    affected_rows = checkpoint_rows(
        lookup_join(union_all([dim, log]), affected_keys, spec.keys, "inner").where(
            f"(coalesce({quote(time_col)}, valid_to) < _since) IS NOT TRUE"
        )
    )
    outdated = affected_rows.where("valid_from IS NOT NULL").select(*dim.columns)
    # Seed each key with the version effective just before ``_since`` instead of replaying older rows.
    replay_log = affected_rows.where("valid_from IS NULL OR valid_from < _since")
    rebuilt = scd2_backfill(
        replay_log.withColumn(time_col, coalesce(time_col, "valid_from")), spec
    )

    combined = union_all([rebuilt.withColumn("_kept", lit(True)), outdated])
    content = comparable_struct(combined, [*spec.version_values, "valid_to"])
    is_unchanged = expr("count(*) = 2") & (F.min(content) == F.max(content))
    compared = last_per_group(
        combined, [*spec.keys, "valid_from"], ["_kept"], _same=is_unchanged
    )
    return compared.where("NOT _same").select(
        *dim.columns, expr("_kept IS NULL AS removed")
    )


def scd2_from_feed(
    snapshot: DataFrame, snapshot_ts: datetime, feed: DataFrame, spec: DimSpec
) -> DataFrame:
    """Build history by commit time from an initial snapshot and the subsequent change feed.

    A delete leaves a gap, and a reinsert starts a new version even if the values are unchanged.
    """
    columns = [*spec.keys, *spec.attributes]
    initial_state = snapshot.select(*columns, instant(snapshot_ts).alias("valid_from"))
    changes = extract_state_changes(feed).selectExpr(
        *map(quote, columns),
        "committed_at AS valid_from",
        "change_id",
        "is_deleted AS _deleted",
    )
    events = with_hashdiff(union_all([initial_state, changes]), spec)
    return _versions(
        last_per_timestamp(events, spec.keys, "valid_from", ["change_id"]), spec
    )


def scd2_late_arrival(dim: DataFrame, late_rows: DataFrame, spec: DimSpec) -> DataFrame:
    """Merge late-arriving rows by event time and return the full dimension, without surrogate keys.

    Keys without late rows pass through unchanged. For affected keys, a window end that no other
    stored window covers is treated as a delete, which preserves gaps. On equal timestamps, late
    rows take precedence, then stored versions, then deletes.

    A dimension does not retain no-op updates. With A at 1 and A again at 3, a late B at 2 gives
    A, B here but A, B, A from the full log. Use :func:`scd2_backfill` if the full log is available.
    """
    updates = _log_to_events(late_rows, spec)
    affected, unaffected = _split_by_key(dim, updates, spec)
    stored = affected.select(
        *spec.keys, *spec.version_values, *spec.version_order, "valid_to"
    )
    events = union_all(
        [_versions_to_events(stored), updates.withColumn("_late", lit(True))]
    )
    timeline = last_per_timestamp(
        events,
        spec.keys,
        "valid_from",
        priority=["_late", "_stored", *spec.tiebreak, *spec.surrogates],
        sized_by=union_all([dim, updates]),
        _end=F.max("_end"),
    )
    rebuilt = _versions(_drop_covered_end_events(timeline), spec)
    return rebuilt.unionByName(unaffected.select(*rebuilt.columns))


def scd2_late_arrival_keyed(
    dim: DataFrame, late_rows: DataFrame, spec: DimSpec, run_ts: datetime
) -> DataFrame:
    """Merge late rows like :func:`scd2_late_arrival`, preserving surrogate keys that facts reference.

    Every stored row keeps its key, values and start; only its end may change. A row superseded by
    a late row with the same timestamp is kept with an empty window. Late rows that change the
    state become versions with new surrogate keys, and reloading them is idempotent.
    """
    updates = _log_to_events(late_rows, spec)
    affected, unaffected = _split_by_key(dim.where(HAS_DURATION), updates, spec)
    deduped_updates = last_per_group(updates, [*spec.keys, "valid_from"], spec.tiebreak)
    # Order on equal timestamps: stored versions by surrogate key, then window ends, then the late row.
    rank = expr("CASE WHEN _stored THEN 0 WHEN _deleted THEN 1 ELSE 2 END")
    events = union_all([_versions_to_events(affected), deduped_updates]).withColumn(
        "_rank", rank
    )
    order_by = ["valid_from", "_rank", spec.surrogate]
    size_proxy = union_all([dim, updates]).withColumn("_rank", lit(0))

    state = _event_state(events, spec)
    versions = checkpoint_rows(
        _drop_covered_end_events(
            Timeline.of(events, spec.keys, order_by, sized_by=size_proxy)
        )
        .scan(_before=Lag(state))
        .where(col("_stored") | ~state.eqNullSafe(col("_before")))
        .scan(valid_to=Lead("valid_from"))
        .rows.where("_deleted IS NOT TRUE")
        .withColumn("is_current", expr("valid_to IS NULL"))
        .select(*dim.columns)
    )
    is_new = isnull(spec.surrogate)
    inserts = with_surrogate_keys(
        versions.where(is_new), dim, spec.surrogate, [*spec.keys, "valid_from"]
    )
    audit_timestamps = dict.fromkeys(spec.stamps, run_ts)
    return union_all(
        [
            unaffected,
            dim.where(f"NOT {HAS_DURATION}"),
            versions.where(~is_new),
            with_defaults(inserts.drop(*spec.stamps), dim.schema, audit_timestamps),
        ]
    )


def _log_to_events(log: DataFrame, spec: DimSpec) -> DataFrame:
    columns = dict.fromkeys([*spec.keys, *spec.version_values, *spec.tiebreak])
    hashed = with_hashdiff(filter_valid_rows(log, spec), spec)
    return hashed.select(*columns, col(spec.event_time).alias("valid_from"))


def _versions_to_events(versions: DataFrame) -> DataFrame:
    """Explode each version into a start event carrying its ``_end`` and, if closed, a delete event."""
    boundaries_expr = explode_rows_sql(
        ("_at", "_end", "_stored", "_deleted"),
        ("valid_from", WINDOW_END, "true", "false"),
        ("valid_to", "NULL", "false", "true"),
    )
    events = versions.selectExpr("* EXCEPT (valid_from, valid_to)", boundaries_expr)
    return events.where("_at IS NOT NULL").withColumnRenamed("_at", "valid_from")


def _split_by_key(
    dim: DataFrame, updates: DataFrame, spec: DimSpec
) -> tuple[DataFrame, DataFrame]:
    """Split ``dim`` into versions whose key appears in ``updates`` and all remaining versions."""
    keys = broadcast_if_small(updates.select(*spec.keys).distinct())
    return lookup_join(dim, keys, spec.keys, "left_semi"), lookup_join(
        dim, keys, spec.keys, "left_anti"
    )


def _drop_covered_end_events(timeline: Timeline) -> Timeline:
    """Drop end events that are not true deletes because an earlier window is still open."""
    return timeline.scan(_reach=PrecedingMax("_end")).where(
        "(_deleted AND _reach > valid_from) IS NOT TRUE"
    )


def _event_state(events: DataFrame, spec: DimSpec) -> Column:
    is_deleted = (
        expr("_deleted IS TRUE") if "_deleted" in events.columns else lit(False)
    )
    return struct(
        is_deleted.alias("deleted"), version_state(events, spec).alias("state")
    )


def _versions(timeline: Timeline, spec: DimSpec) -> DataFrame:
    state = _event_state(timeline.rows, spec)
    return (
        timeline.scan(_before=Lag(state))
        .where(~state.eqNullSafe(col("_before")))
        .scan(valid_to=Lead("valid_from"))
        .rows.where(~state["deleted"])
        .selectExpr(
            *map(quote, [*spec.keys, *spec.version_values]),
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
