"""Backlogs of full extracts, stored in one table and identified by extraction time."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, expr, sort_array
from pyspark.sql.types import StructType

from chronodim.functions.columns import quote
from chronodim.functions.time import instant
from chronodim.operators.dedupe import last_per_group, filter_valid_rows
from chronodim.operators.schema import literal_rows
from chronodim.session import checkpoint_rows, new_workspace
from chronodim.sources.files import Folder
from chronodim.spec import DimSpec


def list_extract_times(extracts: DataFrame, time_col: str) -> list[datetime]:
    """Return the distinct extract timestamps, oldest first, one for each load to run."""
    return sorted(row[0] for row in extracts.select(time_col).distinct().collect())


def split_extracts(
    extracts: DataFrame, time_col: str
) -> list[tuple[datetime, DataFrame]]:
    """Return each extract's timestamp and DataFrame, oldest first.

    Each DataFrame filters the full input, which suits a few extracts or a table partitioned by
    ``time_col``. Otherwise, use :func:`stage_extracts`.
    """
    return [
        (ts, extracts.where(col(time_col) == instant(ts)).drop(time_col))
        for ts in list_extract_times(extracts, time_col)
    ]


def stage_extracts(
    extracts: DataFrame, time_col: str, spec: DimSpec
) -> list[tuple[datetime, DataFrame]]:
    """Return each extract's timestamp and latest row per key, oldest first, in a single scan.

    The rows are staged in the shared folder, one partition per extract, so that each load reads
    only its own partition.
    """
    columns = dict.fromkeys([*spec.keys, *spec.attributes, *spec.source_order])
    tagged = extracts.select(*columns, col(time_col).cast("string").alias("_extract"))
    timestamped = tagged.where("_extract IS NOT NULL")
    deduped = last_per_group(timestamped, ["_extract", *spec.keys], spec.source_order)
    folder = Folder(extracts.sparkSession, new_workspace(extracts.sparkSession))
    deduped.write.partitionBy("_extract").parquet(folder.location)

    reader = extracts.sparkSession.read.schema(deduped.drop("_extract").schema)
    partitions = {
        datetime.fromisoformat(
            unquote(name.partition("=")[2])
        ): f"{folder.location}/{name}"
        for name in folder.names("_extract=*")
    }
    return [
        (ts, filter_valid_rows(reader.parquet(partitions[ts]), spec))
        for ts in sorted(partitions)
    ]


def check_completeness(
    extracts: DataFrame, keys: Sequence[str], time_col: str, max_missing_percent: float
) -> DataFrame:
    """Report completeness per extract, so that a truncated one is not mistaken for mass deletion.

    An extract is ``accepted`` unless it lacks more than ``max_missing_percent`` of the keys in its
    baseline, the last accepted extract before it. The other columns are ``baseline_at``,
    ``key_count``, and the ``missing`` and ``arrived`` key counts relative to the baseline.

    Each result depends on earlier ones. The extracts are scanned once to count the keys per
    presence pattern (the set of extracts containing a key). One job compares each extract with its
    predecessor. A baseline reused after a rejected extract needs one more job, which compares it
    with all extracts.
    """
    patterns = checkpoint_rows(
        extracts.groupBy(*keys)
        .agg(sort_array(collect_set(time_col)).alias("seen"))
        .groupBy("seen")
        .agg(expr("count(*) AS holders"))
    )
    presence = patterns.selectExpr(
        "seen", "holders", "posexplode(seen) AS (place, time)"
    )
    extract_stats = presence.groupBy("time").agg(
        F.sum("holders").alias("size"), expr("max(get(seen, place - 1)) AS before")
    )
    overlap = expr("sum(if(get(seen, place - 1) = before, holders, 0))")
    metrics = (
        presence.join(extract_stats, "time")
        .groupBy("time", "size", "before")
        .agg(overlap)
    )

    @cache
    def count_shared_keys(baseline: datetime) -> dict[datetime, int]:
        in_baseline = presence.where(array_contains("seen", instant(baseline)))
        return dict(in_baseline.groupBy("time").sum("holders").collect())

    results, baseline_ts, baseline_size = [], None, 0
    for ts, size, previous_ts, shared_count in sorted(metrics.collect()):
        if baseline_ts != previous_ts:
            shared_count = count_shared_keys(baseline_ts).get(ts, 0)
        missing_count = baseline_size - shared_count
        accepted = 100 * missing_count <= max_missing_percent * baseline_size
        results.append(
            (ts, baseline_ts, size, missing_count, size - shared_count, accepted)
        )
        if accepted:
            baseline_ts, baseline_size = ts, size
    schema_ddl = f"""{quote(time_col)} TIMESTAMP_NTZ, baseline_at TIMESTAMP_NTZ,
        key_count BIGINT, missing BIGINT, arrived BIGINT, accepted BOOLEAN"""
    return literal_rows(extracts.sparkSession, StructType.fromDDL(schema_ddl), results)
