"""Capacity planning estimates based on the update log."""

from pyspark.sql import DataFrame, SparkSession

from chronodim.analytics import sizing
from chronodim.customers.model import read

LOAD_INTERVAL_DAYS = (1, 7, 30)
LAG_PERCENTILES = (50, 90, 95, 99)
VOLATILE_SHARE = 0.003


def approx_touched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, estimate the distinct customer count of a daily, weekly or 30-day load."""
    updates = read(spark, data_dir, "src_customer_updates")
    counts = sizing.approx_distinct_keys(
        updates, "customer_id", "received_at", LOAD_INTERVAL_DAYS
    )
    return counts.withColumnsRenamed(
        {f"keys_{n}d": f"customers_{n}d" for n in LOAD_INTERVAL_DAYS}
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly arrival lag percentiles, used to size the lookback window for late data."""
    updates = read(spark, data_dir, "src_customer_updates")
    lags = sizing.arrival_lag_percentiles(
        updates, "update_id", "updated_at", "received_at", LAG_PERCENTILES
    )
    return lags.withColumnRenamed("records", "updates")


def approx_volatile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: customers with a disproportionate share of the update log."""
    updates = read(spark, data_dir, "src_customer_updates")
    heavy_hitters = sizing.find_heavy_hitters(updates, "customer_id", VOLATILE_SHARE)
    return heavy_hitters.withColumnRenamed("row_count", "estimated_rows")
