"""SCD Type 1: overwrite changed rows without keeping history.

Sources must have one row per key. If needed, deduplicate them with
:func:`~chronodim.operators.dedupe.latest_per_key`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import ChangeTest, null_safe_change
from chronodim.functions.time import instant
from chronodim.operators.joins import broadcast_if_small
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.merge import source_assignments, snapshot_merge
from chronodim.operators.schema import with_defaults
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec


def with_load_time(source: DataFrame, spec: DimSpec, run_ts: datetime) -> DataFrame:
    """Select the source's keys and attributes, and set the audit column to the load time."""
    audit_cols = [instant(run_ts).alias(name) for name in spec.stamps]
    return source.select(*spec.keys, *spec.attributes, *audit_cols)


def scd1_merge(
    dim: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    changed: ChangeTest = null_safe_change,
) -> DataFrame:
    """Upsert the source into the dimension, setting the load time on new and changed rows.

    Unchanged rows and keys missing from the source are left as is.
    """
    return snapshot_merge(
        dim,
        with_load_time(source, spec, run_ts),
        spec.keys,
        update=source_assignments([*spec.tracked, *spec.stamps]),
        update_when=changed("target", "source", spec.tracked, dim.schema),
        surrogate=spec.surrogate,
    )


def filter_since_last_load(
    dim: DataFrame, source: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return source rows newer than the dimension's last load time, or all rows if it is empty."""
    watermark = dim.agg(F.max(spec.loaded_at)).first()[0]
    if watermark is None:
        return source
    return source.where(col(spec.event_time) > instant(watermark))


def scd1_upserts(
    dim: DataFrame, delta: DataFrame, spec: DimSpec, run_ts: datetime
) -> DataFrame:
    """Return only the rows :func:`scd1_merge` would write, labelled ``insert`` or ``update``.

    Intended for a small delta and a large dimension. As long as the delta's keys are small enough
    to broadcast, the dimension is scanned but never shuffled.
    """
    keys = list(spec.keys)
    matched_df = dim.join(broadcast_if_small(delta.select(*keys)), keys, "left_semi")
    is_changed = null_safe_change("target", "source", spec.tracked, dim.schema)
    upserts_df = checkpoint_rows(
        with_load_time(delta, spec, run_ts)
        .alias("source")
        .join(
            matched_df.select(*keys, pack_struct(dim.columns).alias("target")),
            keys,
            "left",
        )
        .where(expr("target IS NULL") | is_changed)
    )
    update_cols = (*spec.tracked, *spec.stamps)
    updates_df = upserts_df.where("target IS NOT NULL").selectExpr(
        "'update' AS operation",
        *(quote(c) if c in update_cols else f"target.{quote(c)}" for c in dim.columns),
    )
    new_rows_df = with_surrogate_keys(
        upserts_df.where("target IS NULL"), dim, spec.surrogate, keys
    )
    inserts_df = with_defaults(new_rows_df, dim.schema).selectExpr(
        "'insert' AS operation", "*"
    )
    return updates_df.unionByName(inserts_df)


def replace_rows(dim: DataFrame, upserts_df: DataFrame, spec: DimSpec) -> DataFrame:
    """Upsert ``upserts_df`` into the dimension, replacing whole rows that match by key."""
    upsert_keys_df = broadcast_if_small(upserts_df.select(*spec.keys))
    unchanged_df = dim.join(upsert_keys_df, list(spec.keys), "left_anti")
    return upserts_df.select(*dim.columns).unionByName(unchanged_df)
