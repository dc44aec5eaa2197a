"""Skew handling: detect keys too large for one task and range-partition them into slices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from chronodim.functions.columns import quoted

# Session config for the row count above which a key is hot. Defaults to the input's rows per
# shuffle partition, but at least MIN_HOT_ROWS, below which slicing costs more than it saves.
HOT_ROWS_SETTING = "spark.chronodim.hotKeyRows"
MIN_HOT_ROWS = 200_000

# Caps the sample, the range boundaries in the plan and all per-slice tables, at any input size.
MAX_SLICES = 20_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """Expressions that assign a row to a slice based on its key and sort columns.

    Attributes:
        is_hot: Whether the row's key is sliced.
        number: The slice number of a hot key's row, which increases with the sort order.
    """

    is_hot: Column
    number: Column


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Slicing | None:
    """Split each hot key into slices of roughly equal size, or return None if no key is hot.

    Range boundaries come from a bounded sample and are embedded in the plan as a literal, so a
    retried task assigns each row to the same slice. Without keys, the input is one hot key.
    """
    row_count = df.count()
    threshold = _hot_key_threshold(df, row_count, floor=MIN_HOT_ROWS if keys else 1)
    if row_count <= threshold:
        return None

    key_hash = expr(f"xxhash64({quoted(keys) or 0})")
    sort_key = struct(key_hash.alias("_key"), *order_by)
    rows_per_slice = max(threshold / SLICES_PER_TASK, 1)
    fraction = min(SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    sample = df.sample(fraction=fraction, seed=0).select(sort_key.alias("point"))
    hot_keys, boundary_count, boundaries_json = (
        sample.selectExpr(
            "point",
            "row_number() OVER (PARTITION BY point._key ORDER BY point) AS rank",
            "count(*) OVER (PARTITION BY point._key) AS drawn",
        )
        .where(
            f"drawn > {threshold * fraction} AND rank % {int(rows_per_slice * fraction)} = 0"
        )
        .selectExpr(
            "collect_set(point._key)",
            "count(*)",
            "to_json(sort_array(collect_list(point)))",
        )
        .first()
    )
    if not hot_keys:
        return None

    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample.schema["point"].dataType)
    )
    return Slicing(
        key_hash.isin(hot_keys), _bisect_right(boundaries, boundary_count, sort_key)
    )


def _hot_key_threshold(df: DataFrame, row_count: int, floor: int) -> float:
    conf = df.sparkSession.conf
    default_threshold = max(
        row_count / int(conf.get("spark.sql.shuffle.partitions")), floor
    )
    threshold = float(conf.get(HOT_ROWS_SETTING, None) or default_threshold)
    return max(threshold, row_count * SLICES_PER_TASK / MAX_SLICES)


def _bisect_right(ascending: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return when(try_element_at(ascending, candidate) <= value, candidate).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)
