"""Surrogate key generation without a sequence generator.

Both methods derive keys deterministically from row values, so a task that is retried after an
executor failure assigns the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, conv, greatest, lit, row_number, substring

from chronodim.functions.hashing import hashdiff
from chronodim.operators.timeline import RunningCount, Timeline

_KEY_BUCKET_HEX_DIGITS = 4
_NUM_KEY_BUCKETS = 16**_KEY_BUCKET_HEX_DIGITS


def with_surrogate_keys(
    df: DataFrame, target: DataFrame, key_col: str | None, id_cols: Sequence[str]
) -> DataFrame:
    """Add ``key_col`` with unique keys greater than any in ``target``, in a single pass.

    Rows are hashed into 65,536 buckets by ``id_cols``, which must uniquely identify a row. Bucket
    ``i`` uses offsets ``i``, ``i + 65536`` and so on. Buckets need no coordination, at the cost of
    gaps in the keys. If ``key_col`` is None (no surrogate key), ``df`` is returned unchanged.
    """
    if key_col is None:
        return df
    row_num = row_number().over(Window.partitionBy("_lane").orderBy(*id_cols))
    bucketed = df.withColumn("_lane", surrogate_key_bucket(id_cols))
    return bucketed.withColumn(
        key_col, surrogate_key_expr(target, key_col, col("_lane"), row_num)
    ).drop("_lane")


def surrogate_key_bucket(id_cols: Sequence[str]) -> Column:
    """Return the hash bucket in which :func:`with_surrogate_keys` numbers a row."""
    return conv(substring(hashdiff(id_cols), 1, _KEY_BUCKET_HEX_DIGITS), 16, 10).cast(
        "long"
    )


def surrogate_key_expr(
    target: DataFrame, key_col: str, bucket: Column, row_num: Column
) -> Column:
    """Compute a new row's surrogate key from its bucket and its 1-based ``row_num`` within it."""
    return (
        max_stored_key(target, key_col)
        + (row_num.cast("long") - 1) * _NUM_KEY_BUCKETS
        + bucket
        + 1
    )


def with_consecutive_keys(
    df: DataFrame, target: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``key_col`` with consecutive keys, starting after the maximum key in ``target``.

    Duplicate rows are removed. Keys are assigned in ``order_by`` order, which must be unique among
    the remaining rows. Ranges are numbered in parallel and then offset by the row counts of the
    preceding ranges, which takes multiple passes over the data.
    """
    numbered = Timeline.of_distinct(df, [], order_by).scan(_number=RunningCount()).rows
    return numbered.withColumn(
        key_col, max_stored_key(target, key_col) + col("_number")
    ).drop("_number")


def max_stored_key(target: DataFrame, key_col: str) -> Column:
    """Return the maximum key in ``target``, floored at 0, as a scalar subquery."""
    max_key_df = target.select(key_col).orderBy(key_col, ascending=False).limit(1)
    return greatest(max_key_df.scalar(), lit(0)).cast("long")
