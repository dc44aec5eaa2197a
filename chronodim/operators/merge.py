"""``MERGE`` as a DataFrame transformation that returns the merged target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, expr, first, when

from chronodim.functions.columns import as_column, pack_struct, quote
from chronodim.operators.constraints import require_primary_key
from chronodim.operators.joins import union_all
from chronodim.operators.keys import (
    surrogate_key_bucket,
    surrogate_key_expr,
    with_surrogate_keys,
)
from chronodim.operators.schema import with_defaults


def source_assignments(columns: Sequence[str]) -> dict[str, Column | str]:
    """Return update assignments that copy ``columns`` from the source."""
    return {name: f"source.{quote(name)}" for name in columns}


def keyed_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column | str] | None = None,
    update_when: Column | str = "true",
    insert: bool = True,
    surrogate: str | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Update matched target rows, insert unmatched source rows, or both (upsert).

    Updates and inserts use separate joins, so a small source can be broadcast and a bucketed target
    needs no shuffle. For a source about as large as the target, use :func:`snapshot_merge`.

    Args:
        update: New values by column. Expressions can reference ``target`` and ``source``.
        update_when: Condition that a matched row must meet to be updated.
        insert: Whether to insert unmatched source rows. Missing columns are filled with nulls.
        surrogate: Target column in which inserted rows get new surrogate keys.
        check_keys: Reject a source with null or duplicate keys, which make the merge ambiguous.
            Disable only if the source keys are known to be unique and non-null.
    """
    if check_keys:
        require_primary_key(source, keys)
    merged = target
    if update:
        packed_source = source.select(
            *keys, pack_struct(source.columns).alias("source")
        )
        should_update = expr("source IS NOT NULL") & as_column(update_when)
        update_exprs = {
            name: when(should_update, as_column(value)).otherwise(
                expr(f"target.{quote(name)}")
            )
            for name, value in update.items()
        }
        joined = target.alias("target").join(packed_source, list(keys), "left")
        merged = joined.withColumns(update_exprs).selectExpr(
            *map(quote, target.columns)
        )
    if insert:
        unmatched = source.join(target.select(*keys), list(keys), "left_anti")
        inserts = with_surrogate_keys(unmatched, target, surrogate, keys)
        merged = merged.unionByName(with_defaults(inserts, target.schema))
    return merged


def snapshot_merge(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column | str],
    update_when: Column | str,
    surrogate: str | None,
) -> DataFrame:
    """Upsert like :func:`keyed_merge`, in one shuffle. Source keys must be unique and non-null.

    Both tables are partitioned by surrogate key bucket and sorted by key. The same sort is used
    to match the rows and to number the inserts.
    """
    sides = {"target": target, "source": snapshot}
    combined = union_all(
        [
            df.select(*keys, pack_struct(df.columns).alias(side))
            for side, df in sides.items()
        ]
    )
    key_window = Window.partitionBy("_lane", *keys)
    running_window = (
        Window.partitionBy("_lane")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = (
        combined.withColumn("_lane", surrogate_key_bucket(keys))
        .repartition("_lane")
        .withColumns(
            {
                "source": first("source", ignorenulls=True).over(key_window),
                "_is_new": count("target").over(key_window) == 0,
            }
        )
        .where("_is_new OR target IS NOT NULL")
        .withColumn("_turn", count_if("_is_new").over(running_window))
        .withColumn("_applies", expr("source IS NOT NULL") & as_column(update_when))
    )

    def merge_column(name: str) -> Column:
        value = expr(f"target.{quote(name)}")
        if name in update:
            value = when(col("_applies"), as_column(update[name])).otherwise(value)
        if name == surrogate:
            insert_value = surrogate_key_expr(target, name, col("_lane"), col("_turn"))
        else:
            insert_value = expr(
                f"source.{quote(name)}" if name in snapshot.columns else "NULL"
            )
        return when(col("_is_new"), insert_value).otherwise(value).alias(name)

    return joined.select(*map(merge_column, target.columns))
