"""Streaming jobs that replay a source table and return the final target table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from chronodim.customers.model import (
    ATTRIBUTES,
    CHARGE,
    CHARGE_COLUMNS,
    CUSTOMER,
    CUSTOMER_LINE_FORMAT,
    KEY,
    LOG_LOAD_TIME,
    SNAPSHOT_TIME,
    STACKED_TYPE4_NAMES,
    TYPE2,
    TYPE3,
    TYPE4,
    get_source,
    with_update_tiebreaker,
    open_store,
    read,
    seed_dimensions,
)
from chronodim.customers.reports.revenue import REVENUE
from chronodim.operators.joins import labelled_union
from chronodim.plans.enrichment import PeriodTable
from chronodim.plans.incremental import version_table
from chronodim.session import new_workspace
from chronodim.streaming import dimensions, totals
from chronodim.streaming.feed_load import FeedLoad
from chronodim.streaming.followers import FeedHistory, FeedReplica
from chronodim.streaming.replay import batch_by_hash, batch_by_time, replay


def stream_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update log into the snapshot. An older update never overwrites a newer one."""
    updates = read(spark, data_dir, "src_customer_updates")
    store = open_store(spark)
    spec = with_update_tiebreaker(CUSTOMER)
    table = dimensions.latest_record_table("customers", spec)
    snapshot = read(spark, data_dir, "src_customers").withColumn(
        "update_id", lit(None).cast("long")
    )
    store.run_once("snapshot", SNAPSHOT_TIME, lambda run: table.reset(run, snapshot))
    replay(
        updates,
        batch_by_time(updates, "received_at"),
        lambda stream: dimensions.stream_scd1_upsert(stream, store, table, spec),
    )
    return table.read(store.latest())


def stream_scd2_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event-time history from the update log, whose rows can arrive years late."""
    updates = read(spark, data_dir, "src_customer_updates")
    store = open_store(spark)
    spec = with_update_tiebreaker(CUSTOMER)
    table = version_table("versions", spec)
    replay(
        updates,
        batch_by_time(updates, "received_at"),
        lambda stream: dimensions.stream_scd2_late_updates(stream, store, table, spec),
    )
    return table.read(store.latest())


def stream_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily extracts to the Type 3 dimension as they arrive."""
    extracts = read(spark, data_dir, "src_customers_daily")
    store = seed_dimensions(open_store(spark), data_dir, "scd3")
    replay(
        extracts,
        batch_by_time(extracts, "extracted_at"),
        lambda stream: dimensions.stream_scd3_extracts(
            stream, store, "scd3", TYPE3, "extracted_at"
        ),
    )
    return store.read("scd3")


def stream_scd4_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every inserted row image in the change feed to an empty Type 4 history table."""
    history_path = f"{new_workspace(spark)}/history"
    replay(
        read(spark, data_dir, "src_customers_stream"),
        batch_by_hash("change_id"),
        lambda stream: dimensions.stream_scd4_history(
            stream, history_path, TYPE4, LOG_LOAD_TIME
        ),
    )
    return spark.read.parquet(history_path)


def stream_scd4_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both Type 4 tables from an out-of-order change feed and return their union."""
    feed = read(spark, data_dir, "src_customers_stream")
    store = open_store(spark)
    load = FeedLoad("scd4", TYPE4)
    seed_source = get_source(data_dir, "dim_customer_scd4_current")
    store.run_once("adopt", None, lambda run: load.start_from(run, seed_source))
    replay(
        feed,
        batch_by_hash("change_id"),
        lambda stream: load.follow(stream, store, LOG_LOAD_TIME),
    )

    tables = store.latest()
    dfs_by_table = {"current": load.current(tables), "history": load.history(tables)}
    renamed = {
        name: df.withColumnsRenamed(STACKED_TYPE4_NAMES)
        for name, df in dfs_by_table.items()
    }
    return labelled_union("table_name", renamed).select(
        "table_name",
        "row_key",
        "change_id",
        *KEY,
        *ATTRIBUTES,
        "stamped_at",
        "changed_by",
    )


def stream_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the CRM table from its out-of-order change feed."""
    snapshot = read(spark, data_dir, "src_customers")
    store = open_store(spark)
    replica = FeedReplica("customers", KEY)
    store.run_once(
        "snapshot", SNAPSHOT_TIME, lambda run: replica.start_from(run, snapshot)
    )
    replay(
        read(spark, data_dir, "src_customers_stream"),
        batch_by_hash("change_id"),
        lambda stream: replica.follow(stream, store),
    )
    return replica.read(store.latest())


def stream_scd2_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain Type 2 history from an out-of-order change feed, including deletes and reinserts."""
    snapshot = read(spark, data_dir, "src_customers")
    store = open_store(spark)
    history = FeedHistory("versions", CUSTOMER)
    store.run_once(
        "snapshot", SNAPSHOT_TIME, lambda run: history.start_from(run, snapshot)
    )
    replay(
        read(spark, data_dir, "src_customers_stream"),
        batch_by_hash("change_id"),
        lambda stream: history.follow(stream, store),
    )
    return history.read(store.latest())


def stream_landed_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON export files incrementally, quarantining invalid lines and upserting the rest."""
    store = open_store(spark)
    spec = replace(CUSTOMER, tiebreak=("line_id", "file_name"))
    table = dimensions.latest_record_table("customers", spec)
    replay(
        read(spark, data_dir, "src_customer_lines"),
        batch_by_hash("file_name"),
        lambda stream: dimensions.stream_landed_lines(
            stream, store, table, "quarantine", CUSTOMER_LINE_FORMAT, spec
        ),
    )
    return table.read(store.latest())


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of inserted, updated and deleted customers from the change feed."""
    store = open_store(spark)
    replay(
        read(spark, data_dir, "src_customers_stream"),
        batch_by_hash("change_id"),
        lambda stream: totals.stream_feed_activity(stream, store, "activity"),
    )
    return store.read("activity")


def stream_charge_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue totals by the customer's plan and status at charge time."""
    charges = read(spark, data_dir, "usage_charges")
    store = open_store(spark)
    group_cols = ["charge_date", "plan_tier", "account_status"]
    dim = read(spark, data_dir, "dim_customer_scd2")
    periods = PeriodTable(
        "periods", TYPE2, ["customer_key", "plan_tier", "account_status"]
    )
    store.run_once("periods", None, lambda run: periods.store(run, dim))
    tables = store.latest()

    def sum_daily_revenue(batch: DataFrame) -> DataFrame:
        return (
            periods.enrich(tables, batch, CHARGE)
            .withColumn("charge_date", to_date("charged_at"))
            .groupBy(*group_cols)
            .agg(
                expr("count(*) AS charges"),
                expr("count_if(customer_key IS NULL) AS unmatched"),
                expr(REVENUE),
            )
        )

    replay(
        charges,
        batch_by_time(charges, "posted_at"),
        lambda stream: totals.stream_totals(
            stream.select(*CHARGE_COLUMNS),
            store,
            "revenue",
            CHARGE.id,
            sum_daily_revenue,
            group_cols,
        ),
    )
    return store.read("revenue")
