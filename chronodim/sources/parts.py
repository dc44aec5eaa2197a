"""Table partitioning, so that a run reads or rewrites only the partitions it needs."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from chronodim.functions.columns import quote
from chronodim.functions.time import instant
from chronodim.operators.joins import union_all

PartitionFilter = Callable[[str], bool]

# Sufficient for small tables. For large tables, use about one bucket per few gigabytes.
KEY_BUCKETS = 8


@dataclass(frozen=True)
class PartitionSpec:
    """A scheme that assigns each row to a numbered partition directory, like ``partitionBy``.

    Attributes:
        name: The partition column name. Directories written under another spec are never pruned.
        number: A SQL expression for a row's partition ID, which is never null.
        order: The sort columns within each file, so that filters on them skip row groups.
    """

    name: str
    number: str
    order: Sequence[str]

    @classmethod
    def by_key(
        cls, keys: Sequence[str], sort_cols: Sequence[str], buckets: int = KEY_BUCKETS
    ) -> Self:
        keys_sql = ", ".join(f"CAST({quote(key)} AS STRING)" for key in keys)
        return cls(
            f"_bucket_of_{buckets}", f"pmod(xxhash64({keys_sql}), {buckets})", sort_cols
        )

    @classmethod
    def by_month(cls, time_col: str, sort_cols: Sequence[str]) -> Self:
        date_sql = f"to_date({quote(time_col)})"
        return cls(
            "_month",
            f"coalesce(year({date_sql}) * 100 + month({date_sql}), 0)",
            sort_cols,
        )

    def write(self, df: DataFrame, location: str) -> None:
        """Write partitioned Parquet, rebalanced to avoid small files and split large partitions."""
        rebalanced_df = df.withColumn(self.name, expr(self.number)).hint(
            "rebalance", self.name
        )
        sorted_df = rebalanced_df.sortWithinPartitions(self.name, *self.order)
        sorted_df.write.partitionBy(self.name).parquet(location)

    def earliest(self, df: DataFrame, time_col: str) -> dict[int, datetime]:
        """Return the minimum ``time_col`` value for each partition ID in ``df``."""
        return dict(df.groupBy(expr(self.number)).agg(F.min(time_col)).collect())

    def holding(
        self, partition_ids: Collection[int], or_unknown: bool = True
    ) -> PartitionFilter:
        """Return a filter that matches the directories of the given partitions.

        With ``or_unknown``, it also matches directories written under another spec.
        """

        def matches_partition(path: str) -> bool:
            name, _, partition_id = path.rpartition("/")[2].partition("=")
            return (
                int(partition_id) in partition_ids if name == self.name else or_unknown
            )

        return matches_partition

    def since(
        self,
        read: Callable[[PartitionFilter], DataFrame],
        time_col: str,
        start_times: Mapping[int, datetime],
    ) -> DataFrame:
        """Read rows whose ``time_col`` is null or at or after their partition's start time.

        The result may also include earlier rows. Partitions with similar start times share a scan,
        so one very old start time widens the scan only for its own partition. Directories written
        under another spec are included in the scan with the longest lookback.
        """
        latest_start = max(start_times.values(), default=None)
        groups_by_age = defaultdict(dict)
        for partition_id, start in start_times.items():
            groups_by_age[(latest_start - start).days.bit_length() // 3][
                partition_id
            ] = start
        scans = [
            read(self.holding(group, or_unknown=age == max(groups_by_age))).where(
                isnull(time_col) | (col(time_col) >= instant(min(group.values())))
            )
            for age, group in groups_by_age.items()
        ]
        return union_all(scans) if scans else read(lambda path: False)
