"""Build, compact and validate change data capture (CDC) feeds.

A feed record is a row image with ``change_action`` (``INSERT`` or ``DELETE``) and ``is_update``.
An update is a pair: a DELETE of the old image and an INSERT of the new, both with ``is_update``.
Delivered feeds also include ``committed_at`` and ``change_id``, which define the change order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from chronodim.functions.columns import explode_rows_sql, pack_struct, quote
from chronodim.functions.compare import comparable_struct, null_safe_change
from chronodim.functions.time import instant
from chronodim.operators.dedupe import last_per_group
from chronodim.operators.joins import lookup_join, union_all
from chronodim.operators.timeline import Lag, Timeline

FEED_ORDER = ("committed_at", "change_id")
_IS_CHANGE_RECORD = "change_action IN ('INSERT', 'DELETE')"


def extract_state_changes(feed: DataFrame) -> DataFrame:
    """Return inserts and deletes with an ``is_deleted`` flag, excluding update pre-images."""
    predicate = (
        "change_action = 'INSERT' OR (change_action = 'DELETE' AND NOT is_update)"
    )
    return feed.where(predicate).withColumn(
        "is_deleted", expr("change_action = 'DELETE'")
    )


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], append_only: bool = False
) -> DataFrame:
    """Return the change records from ``old_df`` to ``new_df``, comparing all columns.

    Both inputs are deduplicated by key. With ``append_only``, only new keys are reported.
    """
    old_df, new_df = last_per_group(old_df, keys, []), last_per_group(new_df, keys, [])
    value_cols = [name for name in new_df.columns if name not in keys]
    if append_only:
        cdc_exprs = (
            lit("INSERT").alias("change_action"),
            lit(False).alias("is_update"),
        )
        return new_df.join(old_df, list(keys), "left_anti").select(
            *keys, *cdc_exprs, *value_cols
        )
    images = old_df.select(*keys, pack_struct(value_cols).alias("_old")).join(
        new_df.select(*keys, pack_struct(value_cols).alias("_new")), list(keys), "full"
    )
    return _images_to_records(images, keys, value_cols, new_df.schema)


def build_snapshot_feed(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    snapshot_times: Sequence[datetime],
    append_only: bool = False,
) -> DataFrame:
    """Build the feed between consecutive snapshots, tagged with the newer one's ``time_col``.

    ``snapshot_times`` lists the snapshots in order. All pairs are compared in one join, by
    relabelling each snapshot as the old side of its successor.
    """
    timestamps = array(*map(instant, snapshot_times)).cast("array<timestamp_ntz>")
    position = array_position(timestamps, col(time_col)).cast("int")
    old_df = snapshots.where(position.between(1, len(snapshot_times) - 1))
    old_df = old_df.withColumn(time_col, get(timestamps, position))
    return build_change_feed(
        old_df, snapshots.where(position > 1), [time_col, *keys], append_only
    )


def feed_net_changes(
    feed: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compact a feed to its net changes: at most one DELETE and one INSERT per key."""
    record = struct("change_action", pack_struct(value_cols).alias("image"))
    sort_key = pack_struct(FEED_ORDER)
    images = (
        feed.where(_IS_CHANGE_RECORD)
        .groupBy(*keys)
        .agg(
            min_by(record, sort_key).alias("_first"),
            max_by(record, sort_key).alias("_last"),
        )
        .selectExpr(
            *map(quote, keys),
            "if(_first.change_action = 'DELETE', _first.image, NULL) AS _old",
            "if(_last.change_action = 'INSERT', _last.image, NULL) AS _new",
        )
    )
    return _images_to_records(images, keys, value_cols, feed.schema)


def _images_to_records(
    images: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Convert each key's ``_old`` and ``_new`` images to feed records. Either may be null."""
    has_changed = null_safe_change("_old", "_new", value_cols, schema)
    return (
        images.where(expr("_old IS NULL OR _new IS NULL") | has_changed)
        .selectExpr(
            *map(quote, keys),
            "_old IS NOT NULL AND _new IS NOT NULL AS is_update",
            explode_rows_sql(
                ("change_action", "_image"), ("'DELETE'", "_old"), ("'INSERT'", "_new")
            ),
        )
        .where("_image IS NOT NULL")
        .select(*keys, "change_action", "is_update", "_image.*")
    )


def check_feed_integrity(
    feed: DataFrame, snapshot: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``change_id``, ``finding`` and keys of records that indicate missing changes.

    Replaying the feed over ``snapshot`` detects ``insert_over_existing``, ``delete_of_absent`` and
    ``stale_image`` (a DELETE whose image differs from the stored row). ``unpaired_update`` marks
    an update whose commit lacks either the pre-image or the post-image.
    """
    records = feed.where(_IS_CHANGE_RECORD)
    findings = _check_feed_replay(records, snapshot, keys, value_cols).unionByName(
        _find_unpaired_updates(records, keys)
    )
    return findings.select("change_id", "finding", *keys)


def _check_feed_replay(
    records: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    image = comparable_struct(records, value_cols).alias("_image")
    events = union_all(
        [
            records.select(*keys, *FEED_ORDER, image, "change_action"),
            # Snapshot rows have a null commit time, so they sort before their key's feed records.
            snapshot.select(*keys, image, lit("INSERT").alias("change_action")),
        ]
    )
    existed = "_before.change_action <=> 'INSERT'"
    finding = expr(
        f"""CASE WHEN change_action = 'INSERT' THEN if({existed}, 'insert_over_existing', NULL)
                 WHEN NOT {existed} THEN 'delete_of_absent'
                 WHEN _before._image != _image THEN 'stale_image' END"""
    )
    return (
        Timeline.of_distinct(events, keys, FEED_ORDER)
        .scan(_before=Lag("struct(change_action, _image)"))
        .rows.select(*keys, "change_id", finding.alias("finding"))
        .where("change_id IS NOT NULL AND finding IS NOT NULL")
    )


def _find_unpaired_updates(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    commit_keys = [*keys, "committed_at"]
    updates = records.where("is_update")
    incomplete_commits = (
        updates.groupBy(*commit_keys)
        .agg(expr("count_if(change_action = 'INSERT') IN (0, count(*)) AS _one_sided"))
        .where("_one_sided")
    )
    unpaired = lookup_join(updates, incomplete_commits, commit_keys, "left_semi")
    return unpaired.select(
        *keys, "change_id", lit("unpaired_update").alias("finding")
    ).distinct()
