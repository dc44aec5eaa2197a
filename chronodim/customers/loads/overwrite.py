"""Load jobs for the tables with one row per key: SCD Types 1, 3 and 4."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronodim.customers.model import (
    AUDIT_TIME,
    LOG_LOAD_TIME,
    SNAPSHOT_TIME,
    STACKED_TYPE4_NAMES,
    SUBSCRIPTION,
    TYPE1,
    TYPE3,
    TYPE4,
    with_update_tiebreaker,
    open_store,
    read,
    seed_dimensions,
)
from chronodim.functions.compare import loose_change, null_safe_change
from chronodim.functions.time import instant
from chronodim.operators import merge, type3
from chronodim.operators.constraints import require_primary_key
from chronodim.operators.dedupe import latest_per_key
from chronodim.operators.joins import labelled_union
from chronodim.operators.type1 import filter_since_last_load
from chronodim.plans.steps import load_type1, load_type3, load_type4, upsert_type1
from chronodim.sources.store import Run


def scd1_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge the snapshot into the Type 1 dimension and return the updated table."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd1")
    store.run_once(
        run_id, load_time, lambda run: load_type1(run, "scd1", snapshot, TYPE1)
    )
    return store.read("scd1")


def scd1_dedup_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "updates",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Load Type 1 from each customer's latest update, detecting changes with ``loose_change``."""
    updates = read(spark, data_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE1)
    store = seed_dimensions(open_store(spark, target), data_dir, "scd1")
    store.run_once(
        run_id,
        load_time,
        lambda run: load_type1(
            run, "scd1", updates, spec, changed=loose_change, repeats="newest"
        ),
    )
    return store.read("scd1")


def scd1_upsert_on_conflict(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "delta",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert only the customers updated since the last load and return the rows written."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd1")

    def upsert_delta(run: Run) -> None:
        upsert_type1(
            run,
            "scd1",
            filter_since_last_load(run.read("scd1"), snapshot, TYPE1),
            TYPE1,
        )

    store.run_once(run_id, load_time, upsert_delta)
    return store.read("scd1_changes")


def scd3_insert_new(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "newcomers",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Insert the snapshot's new customers into the Type 3 table without updating existing rows."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd3")

    def insert_new_customers(run: Run) -> None:
        require_primary_key(snapshot, TYPE3.keys)
        run.replace(
            "scd3", type3.scd3_insert_new(run.read("scd3"), snapshot, TYPE3, run.at)
        )

    store.run_once(run_id, load_time, insert_new_customers)
    return store.read("scd3")


def scd3_shift_on_any_change(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load Type 3 from the snapshot, updating the previous plan on any tracked change."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd3")
    store.run_once(
        run_id,
        load_time,
        lambda run: load_type3(run, "scd3", snapshot, TYPE3, shift="any_change"),
    )
    return store.read("scd3")


def scd3_shift_on_column_change(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "updates",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Load Type 3 from the latest updates, updating the previous plan only on a plan change."""
    updates = read(spark, data_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE3)
    store = seed_dimensions(open_store(spark, target), data_dir, "scd3")
    store.run_once(
        run_id,
        load_time,
        lambda run: load_type3(run, "scd3", updates, spec, repeats="newest"),
    )
    return store.read("scd3")


def scd4_history_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive and overwrite changed customers' old values; return the union of both tables."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(
        open_store(spark, target), data_dir, "scd4_current", "scd4_history"
    )
    store.run_once(
        run_id,
        load_time,
        lambda run: load_type4(run, "scd4_current", "scd4_history", snapshot, TYPE4),
    )
    tables = store.latest()
    dfs_by_table = {
        name: tables.read(f"scd4_{name}").withColumnsRenamed(STACKED_TYPE4_NAMES)
        for name in ("current", "history")
    }
    return labelled_union("table_name", dfs_by_table)


def keyed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this year's subscription revisions into last year's state, in each of three modes.

    A subscription is updated only if its seats or fee changed. Its renewal date is preserved.
    """
    revisions = read(spark, data_dir, "src_subscriptions")
    spec = replace(SUBSCRIPTION, tracked=("seats", "monthly_fee", "renews_on"))
    before_cutoff = col("updated_at") < instant(AUDIT_TIME)
    target = latest_per_key(revisions.where(before_cutoff), spec).drop("revision_id")
    delta = latest_per_key(revisions.where(~before_cutoff), spec).drop("revision_id")
    require_primary_key(delta, spec.keys)
    update_args = {
        "update": merge.source_assignments(["seats", "monthly_fee", "updated_at"]),
        "update_when": null_safe_change("target", "source", ["seats", "monthly_fee"]),
    }
    modes = {
        "upsert": update_args,
        "update_only": {**update_args, "insert": False},
        "insert_only": {},
    }
    merged = {
        mode: merge.keyed_merge(target, delta, spec.keys, check_keys=False, **clauses)
        for mode, clauses in modes.items()
    }
    return labelled_union("merge_mode", merged)
