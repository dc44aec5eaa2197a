"""Sketch-based statistics on an update log, for sizing loads and detecting data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    to_date,
    when,
)

from chronodim.functions.columns import all_not_null
from chronodim.functions.time import seconds_between, truncate_to_date

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_LG_REGISTERS = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def approx_distinct_keys(
    log: DataFrame, key: str, received_at: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Return exact ``deliveries`` and approximate rolling distinct key counts per day with data.

    Column ``keys_<n>d`` covers the ``n`` days ending on ``received_date``. The log is scanned once
    to build one HyperLogLog sketch per day, and the sketches are merged for each window.
    """
    daily_sketches = (
        log.where(all_not_null([key, received_at]))
        .groupBy(to_date(received_at).alias("day"))
        .agg(
            expr("count(*) AS deliveries"),
            hll_sketch_agg(key, HLL_LG_REGISTERS).alias("sketch"),
        )
    )
    estimates = []
    for window_size in window_sizes:
        merged = expr(f"hll_union_agg(if(age < {window_size}, sketch, NULL))")
        # The estimate of an unmerged sketch depends on insertion order.
        # Union it with itself so that the estimate depends only on its registers.
        estimate = hll_sketch_estimate(hll_union(merged, merged))
        estimates.append(estimate.alias(f"keys_{window_size}d"))
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_sizes) - 1})) AS age"
        )
        .groupBy(expr("date_add(day, age) AS received_date"))
        .agg(expr("max(if(age = 0, deliveries, NULL)) AS deliveries"), *estimates)
        .where("deliveries IS NOT NULL")
    )


def arrival_lag_percentiles(
    log: DataFrame,
    record_id: str,
    event_time: str,
    received_at: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of event-to-receipt lag, in whole seconds, per week of receipt.

    Redelivered records are deduplicated; ``records`` is the exact count after deduplication.
    """
    lag = floor(seconds_between(col(event_time), col(received_at))).cast("long")
    lag_percentiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        log.where(all_not_null([event_time, received_at]))
        .select(
            record_id,
            truncate_to_date("week", received_at).alias("week_start"),
            lag.alias("lag"),
        )
        .distinct()
        .groupBy("week_start")
        .agg(expr("count(*) AS records"), lag_percentiles.alias("lags"))
        .withColumn("percentiles", lit(list(percentiles)))
        .selectExpr(
            "*", "inline(arrays_zip(percentiles, lags)) AS (percentile, lag_seconds)"
        )
        .select("week_start", "percentile", "records", "lag_seconds")
    )


def find_heavy_hitters(log: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return ``row_count`` and ``total_rows`` for keys with at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives.
    Only candidates are counted individually, so the long tail of rare keys is never shuffled.
    """
    keys = log.where(all_not_null([key])).select(key)
    # One task merges the sketches, so their number must not grow with the number of input files.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = keys.coalesce(num_partitions).freqItems([key], min_share / 2).toDF("items")
    candidates = sketch.select(
        explode("items").alias(key), lit(True).alias("_candidate")
    )
    counts = (
        keys.join(broadcast(candidates), key, "left")
        .groupBy(when(col("_candidate"), col(key)).alias(key))
        .agg(expr("count(*) AS row_count"))
    )
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS counts", "sum(row_count) AS total_rows"
        )
        .select(inline("counts"), "total_rows")
        .where(all_not_null([key]) & expr(f"row_count >= {min_share} * total_rows"))
    )
