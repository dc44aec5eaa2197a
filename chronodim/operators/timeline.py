"""Skew-aware window functions over the ordered rows of each key.

A standard window sends all rows of a key to one task. A :class:`Timeline` first samples the keys.
Keys with fewer rows than an evenly loaded task use the standard window. Hot keys are handled
separately and range-partitioned by sort order into slices distributed across the cluster:

1. Evaluate the window within each slice.
2. Aggregate each slice to one summary row.
3. Run a window over the summaries to compute each slice's carry-over from the other slices.
4. Broadcast the carry-over values and combine them with the results of step 1.

Sampling only determines the slice boundaries. Results are exact for any choice of boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    equal_null,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from chronodim.functions.columns import as_column, pack_struct, quote
from chronodim.functions.compare import comparable_sql
from chronodim.operators.dedupe import first_per_group, last_per_group
from chronodim.operators.hot_keys import slice_hot_keys
from chronodim.session import checkpoint_rows


class WindowMeasure(ABC):
    """A window function that can be evaluated per slice and combined across slices."""

    def __init__(self, value: Column | str):
        self.value = as_column(value)

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute the partial result within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice to the summary value that other slices need."""

    @abstractmethod
    def inherited(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of the same key."""

    def combine(self, partial_result: Column, carryover: Column) -> Column:
        """Combine the partial result and carry-over value into the result for the whole key."""
        return coalesce(partial_result, carryover)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class Lag(WindowMeasure):
    """The previous row's value. Values must be non-null; wrap nullable values in a struct."""

    def within(self, row_window):
        return lag(self.value).over(row_window)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def inherited(self, summary, slice_window):
        return lag(summary).over(slice_window)


class Lead(WindowMeasure):
    """The next row's value. Values must be non-null; wrap nullable values in a struct."""

    def within(self, row_window):
        return lead(self.value).over(row_window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def inherited(self, summary, slice_window):
        return lead(summary).over(slice_window)


class LastNonNull(WindowMeasure):
    """The last non-null value up to and including the current row."""

    def within(self, row_window):
        return last(self.value, ignorenulls=True).over(_running_frame(row_window))

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def inherited(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(_before(slice_window))


class RunningCount(WindowMeasure):
    """The number of rows where the value is true, up to and including the current row."""

    def __init__(self, value: Column | str = "true"):
        super().__init__(value)

    def within(self, row_window):
        return count_if(self.value).over(_running_frame(row_window))

    def summary(self, sort_key):
        return count_if(self.value)

    def inherited(self, summary, slice_window):
        return F.sum(summary).over(_before(slice_window))

    def combine(self, partial_result, carryover):
        return partial_result + coalesce(carryover, lit(0))


class PrecedingMax(WindowMeasure):
    """The maximum value over all rows preceding the current row."""

    frame = staticmethod(_before)

    def within(self, row_window):
        return F.max(self.value).over(self.frame(row_window))

    def summary(self, sort_key):
        return F.max(self.value)

    def inherited(self, summary, slice_window):
        return F.max(summary).over(self.frame(slice_window))

    def combine(self, partial_result, carryover):
        return greatest(partial_result, carryover)


class PartitionMax(PrecedingMax):
    """The maximum value over all rows of the key."""

    frame = staticmethod(_unbounded_frame)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    Chained scans share one shuffle and one sort. Null keys are grouped like any other value. If
    ``keys`` is empty, the whole input is treated as one sequence.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        dedupe: Callable[[DataFrame], DataFrame] | None = None,
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Build a timeline, slicing any hot keys. This counts the input and samples it if large.

        Args:
            dedupe: An aggregation, grouped by the keys and additional columns, that makes the
                sort order unique. For non-hot keys it shares the window's shuffle. Hot keys may
                consist mostly of duplicates, so they are deduplicated before that shuffle.
            sized_by: A cheaper DataFrame to sample when ``df`` is expensive to compute. It must
                have the same key and order columns, with a similar distribution.
        """
        ordinary_df, hot_df = _split_hot_keys(df, keys, order, dedupe, sized_by)
        if dedupe:
            ordinary_df = dedupe(
                ordinary_df.repartition(*keys) if keys else ordinary_df
            )
        return cls(keys, order, ordinary_df, hot_df)

    @classmethod
    def of_distinct(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Build a timeline like :meth:`of`, deduplicating on the key and order columns.

        If duplicates differ, the row that sorts first by the remaining columns is kept, for both
        hot and non-hot keys. Non-hot keys need no aggregation, as sorting makes duplicates adjacent.
        """

        def deduplicate(hot_df: DataFrame) -> DataFrame:
            return first_per_group(hot_df, [*keys, *order], [])

        ordinary_df, hot_df = _split_hot_keys(df, keys, order, deduplicate, sized_by)
        tiebreakers = [
            comparable_sql(c, df.schema) for c in df.columns if c not in (*keys, *order)
        ]
        window = Window.partitionBy(*keys).orderBy(*order, *map(expr, tiebreakers))
        is_first = row_number().over(window) == 1
        matches_previous = (equal_null(name, lag(name).over(window)) for name in order)
        is_duplicate = reduce(and_, matches_previous, ~is_first)
        deduped_df = (
            ordinary_df.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )
        return cls(keys, order, deduped_df, hot_df)

    def regroup(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build a timeline from rows derived from this one, using the same keys or a superset.

        If this timeline has no hot keys, the new one cannot have any, so sampling is skipped.
        """
        if self.hot is None:
            return type(self)(keys, order, df)
        return self.of(checkpoint_rows(df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop("_slice"))

    def where(self, condition: Column | str) -> Self:
        """Filter the timeline. Subsequent scans see only the matching rows."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def scan(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        measure_cols = {
            name: measure.within(window) for name, measure in measures.items()
        }
        hot_df = None if self.hot is None else self._scan_slices(measures)
        return replace(
            self, ordinary=self.ordinary.withColumns(measure_cols), hot=hot_df
        )

    def _scan_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        group_cols = [*self.keys, "_slice"]
        row_window = Window.partitionBy(*group_cols).orderBy(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summary_cols = []
        carryover_cols = []
        measure_cols = {}
        for name, measure in measures.items():
            summary_cols.append(measure.summary(pack_struct(self.order)).alias(name))
            carryover_cols.append(
                measure.inherited(col("_summary")[name], slice_window).alias(name)
            )
            measure_cols[name] = measure.combine(
                measure.within(row_window), col("_inherited")[name]
            )

        # Safe to broadcast: one row per slice, and hot_keys.MAX_SLICES caps the slice count.
        carryover_df = checkpoint_rows(
            self.hot.groupBy(*group_cols)
            .agg(struct(*summary_cols).alias("_summary"))
            .select(
                pack_struct(group_cols).alias("_group"),
                struct(*carryover_cols).alias("_inherited"),
            )
        )
        join_condition = expr(
            " AND ".join(f"{quote(c)} <=> _group.{quote(c)}" for c in group_cols)
        )
        joined_df = self.hot.join(broadcast(carryover_df), join_condition, "left")
        return joined_df.withColumns(measure_cols).drop("_group", "_inherited")


def last_per_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    priority: Sequence[str],
    sized_by: DataFrame | None = None,
    **aggregates: Column,
) -> Timeline:
    """Build a timeline on ``time_col``, keeping the highest-``priority`` row per key and time."""

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return last_per_group(input_df, [*keys, time_col], priority, **aggregates)

    return Timeline.of(df, keys, [time_col], dedupe=deduplicate, sized_by=sized_by)


def _split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    dedupe: Callable[[DataFrame], DataFrame] | None,
    sized_by: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by non-hot and hot keys, adding a ``_slice`` column to the hot-key rows.

    Hot-key rows are checkpointed because every scan reads them twice.
    """
    slicing = slice_hot_keys(df if sized_by is None else sized_by, keys, order)
    if slicing is None:
        return df, None
    hot_df = df.where(slicing.is_hot)
    sliced_df = (dedupe(hot_df) if dedupe else hot_df).withColumn(
        "_slice", slicing.number
    )
    return df.where(~slicing.is_hot), checkpoint_rows(sliced_df)
