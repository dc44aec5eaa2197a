"""One-off maintenance jobs for stored dimensions: repairs, migrations and key assignment."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from chronodim.customers.model import (
    AUDIT_TIME,
    CHARGE,
    KEY,
    LOG_LOAD_TIME,
    SNAPSHOT_TIME,
    TYPE2,
    TYPE4,
    open_store,
    publish_table,
    read,
    seed_dimensions,
)
from chronodim.functions.text import ascii_fold
from chronodim.operators import maintenance, type4
from chronodim.operators.identity import assign_durable_keys
from chronodim.operators.joins import union_all
from chronodim.plans.late_records import add_inferred_members
from chronodim.sources.store import Store
from chronodim.spec import WINDOW_COLUMNS

# An email address used by more than this many customers is treated as a placeholder.
MAX_EMAIL_HOLDERS = 20
# Loads run daily, so a duplicate entry within 12 hours indicates a retry.
RETRY_WINDOW = timedelta(hours=12)


def scd2_repair(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "repair",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Rewrite the Type 2 table to fix overlaps, redundant versions, and wrong flags and hashes."""
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    _rewrite_scd2(
        store, run_id, load_time, lambda dim: maintenance.scd2_repair(dim, TYPE2)
    )
    return store.read("scd2").drop(*TYPE2.stamps)


def scd2_rollback(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "rollback",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Roll back every Type 2 load made after the audit time."""
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    _rewrite_scd2(
        store,
        run_id,
        load_time,
        lambda dim: maintenance.scd2_rollback(dim, TYPE2, AUDIT_TIME),
    )
    return store.read("scd2")


def scd2_rehash(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "rehash",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Migrate the Type 2 table to the collision-safe hash; return old and new hashes by version."""
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    _rewrite_scd2(
        store,
        run_id,
        load_time,
        lambda dim: maintenance.scd2_rehash(dim, TYPE2, "safe"),
    )
    return maintenance.rehash_report(
        read(spark, data_dir, "dim_customer_scd2"), TYPE2, "safe"
    )


def _rewrite_scd2(
    store: Store,
    run_id: str,
    load_time: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    store.run_once(
        run_id, load_time, lambda run: run.replace("scd2", transform(run.read("scd2")))
    )


def scd4_drop_retries(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Write a copy of the Type 4 history without the duplicates caused by retried loads."""
    history = read(spark, data_dir, "dim_customer_scd4_history")
    deduplicated = type4.scd4_deduplicate_retries(history, TYPE4, RETRY_WINDOW)
    return publish_table(deduplicated, "scd4_history", target, run_id)


def scd4_to_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Convert the Type 4 tables into Type 2 versions with validity windows."""
    current = read(spark, data_dir, "dim_customer_scd4_current")
    history = read(spark, data_dir, "dim_customer_scd4_history")
    versions = type4.scd4_to_scd2(current, history, TYPE4)
    return publish_table(versions, "scd2", target, run_id)


def inferred_members(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "placeholders",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Insert and return inferred members (placeholder versions) for early-arriving charges."""
    charges = read(spark, data_dir, "usage_charges")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    store.run_once(
        run_id,
        load_time,
        lambda run: add_inferred_members(run, "scd2", charges, TYPE2, CHARGE),
    )
    return store.read("scd2_changes").selectExpr(
        "customer_key", *KEY, *WINDOW_COLUMNS, "early_facts AS early_charges"
    )


def customer_durable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to each group of customer IDs linked by shared email addresses."""
    normalized_email = nullif(ascii_fold("email"), lit("")).alias("address")
    customer_emails = union_all(
        [
            read(spark, data_dir, table).select(*KEY, normalized_email)
            for table in ("dim_customer_scd2", "src_customers")
        ]
    )
    return assign_durable_keys(
        customer_emails, "customer_id", "address", MAX_EMAIL_HOLDERS
    )
