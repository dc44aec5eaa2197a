"""Jobs that derive, compact, validate and consume the change feed."""

from pyspark.sql import DataFrame, SparkSession

from chronodim.customers.model import (
    ATTRIBUTES,
    CUSTOMER,
    KEY,
    SNAPSHOT_TIME,
    publish_table,
    read,
)
from chronodim.operators import feeds, rebuild
from chronodim.operators.extracts import list_extract_times
from chronodim.operators.keys import with_consecutive_keys

ROW_IMAGE = (*ATTRIBUTES, "updated_at")


def change_feed(
    spark: SparkSession, data_dir: str, append_only: bool = False
) -> DataFrame:
    """Derive inserts, deletes and update pairs by comparing consecutive daily extracts."""
    extracts = read(spark, data_dir, "src_customers_daily")
    extract_times = list_extract_times(extracts, "extracted_at")
    return feeds.build_snapshot_feed(
        extracts, KEY, "extracted_at", extract_times, append_only
    )


def feed_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the unconsumed feed to at most one delete and one insert per customer."""
    return feeds.feed_net_changes(
        read(spark, data_dir, "src_customers_stream"), KEY, ROW_IMAGE
    )


def feed_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records that conflict with the preceding state, indicating missing records."""
    feed = read(spark, data_dir, "src_customers_stream")
    return feeds.check_feed_integrity(
        feed, read(spark, data_dir, "src_customers"), KEY, ROW_IMAGE
    )


def scd2_from_feed(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Build Type 2 history from the snapshot and subsequent feed, with deletes and reinserts."""
    snapshot = read(spark, data_dir, "src_customers")
    feed = read(spark, data_dir, "src_customers_stream")
    versions = rebuild.scd2_from_feed(snapshot, SNAPSHOT_TIME, feed, CUSTOMER)
    return publish_table(versions, "scd2", target, run_id)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to feed inserts in commit order, after the highest stored key."""
    history = read(spark, data_dir, "dim_customer_scd4_history")
    inserts = (
        read(spark, data_dir, "src_customers_stream")
        .where("change_action = 'INSERT'")
        .select("change_id", *KEY, "committed_at")
    )
    return with_consecutive_keys(inserts, history, "history_key", feeds.FEED_ORDER)
