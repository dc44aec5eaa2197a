"""Deduplication to one row per key.

These operators use aggregations rather than ranking windows: partial aggregation reduces each
key to one row per task before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.functions.columns import all_not_null, quote
from chronodim.functions.compare import comparable_struct, is_map
from chronodim.functions.hashing import hashdiff
from chronodim.functions.time import instant
from chronodim.spec import DimSpec


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order_by``, with any additional ``aggregates``.

    Nulls sort first. Ties are broken by the remaining columns, so the result does not depend on
    input partitioning. An aggregate with the same name as a column replaces that column.
    """
    return _one_per_group(F.max, df, keys, order_by, aggregates)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return _one_per_group(F.min, df, keys, order_by, {})


def _one_per_group(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_cols = [
        *order_by,
        *(c for c in df.columns if c not in (*keys, *order_by, *aggregates)),
    ]
    deduped = df.groupBy(*keys).agg(
        agg_fn(comparable_struct(df, sort_cols)).alias("_chosen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )

    def unpack_column(name: str) -> str:
        if name not in sort_cols:
            return quote(name)
        field = f"_chosen.{quote(name)}"
        return (
            f"map_from_entries({field}) AS {quote(name)}"
            if is_map(name, df.schema)
            else field
        )

    return deduped.selectExpr(
        *map(unpack_column, dict.fromkeys([*df.columns, *aggregates]))
    )


def filter_valid_rows(source: DataFrame, spec: DimSpec) -> DataFrame:
    """Drop source rows with a null key or event time and select the dimension's columns."""
    columns = dict.fromkeys([*spec.keys, *spec.attributes, *spec.source_order])
    return source.where(all_not_null([*spec.keys, spec.event_time])).selectExpr(
        *map(quote, columns)
    )


def latest_per_key(source: DataFrame, spec: DimSpec) -> DataFrame:
    """Return the latest valid source row per key, without merging values across rows."""
    return last_per_group(filter_valid_rows(source, spec), spec.keys, spec.source_order)


def with_hashdiff(df: DataFrame, spec: DimSpec) -> DataFrame:
    """Compute ``hashdiff`` from the tracked columns, if the dimension stores one."""
    if not spec.hashing:
        return df
    return df.withColumn("hashdiff", hashdiff(spec.tracked, spec.hashing, df.schema))


def stage_source(source: DataFrame, spec: DimSpec, run_ts: datetime) -> DataFrame:
    """Stage the latest row per key, with its hash and ``effective_from``, for reuse by loads."""
    staged = with_hashdiff(latest_per_key(source, spec), spec)
    return staged.withColumn("effective_from", instant(run_ts))
