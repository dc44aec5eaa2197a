"""Load jobs for the SCD Type 2 dimension, covering each change detection and delete strategy."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronodim.customers.model import (
    ATTRIBUTES,
    CUSTOMER,
    KEY,
    LOG_LOAD_TIME,
    PROFILE,
    SNAPSHOT_TIME,
    TYPE2,
    get_source,
    with_update_tiebreaker,
    open_store,
    read,
    seed_dimensions,
)
from chronodim.operators import type2
from chronodim.operators.dedupe import stage_source
from chronodim.operators.joins import labelled_union
from chronodim.operators.schema import versioned_schema
from chronodim.operators.type2 import CLOSE_MISSING, KEEP_MATCHING, Type2Rules
from chronodim.plans.steps import (
    load_split_type2,
    load_type2,
    stage_table,
    store_split_type2,
)
from chronodim.sources.store import Run

TOMBSTONE_MISSING = Type2Rules(
    on_missing="tombstone", tombstone={"account_status": "deleted"}
)
EMAIL_OVERWRITE_SPEC = replace(
    CUSTOMER, tracked=PROFILE, overwritten=("email",), surrogate="customer_key"
)


def change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning snapshot rows that are new or differ from the current version."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    snapshot = read(spark, data_dir, "src_customers")
    changes = type2.scd2_changes(dim, snapshot, TYPE2)
    return changes.select(*KEY, "change_type", *ATTRIBUTES, "updated_at", "hashdiff")


def scd2_hashdiff_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Version changed customers by hashdiff, insert new ones and expire missing ones."""
    return _load_snapshot(spark, data_dir, target, run_id, load_time, CLOSE_MISSING)


def scd2_tombstone(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the snapshot, adding a ``deleted`` tombstone version for each missing customer."""
    return _load_snapshot(spark, data_dir, target, run_id, load_time, TOMBSTONE_MISSING)


def _load_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_id: str,
    load_time: datetime,
    rules: Type2Rules,
) -> DataFrame:
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    store.run_once(
        run_id, load_time, lambda run: load_type2(run, "scd2", snapshot, TYPE2, rules)
    )
    return store.read("scd2")


def scd2_dedup_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "updates",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Stage each customer's latest update, then expire changed versions and insert new ones."""
    updates = read(spark, data_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE2)
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")

    def stage_and_merge(run: Run) -> None:
        staged = stage_table(run, "staged", stage_source(updates, spec, run.at))
        load_type2(run, "scd2", staged, spec, KEEP_MATCHING, repeats="none")

    store.run_once(run_id, load_time, stage_and_merge)
    return store.read("scd2")


def scd2_expire_then_insert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Split the dimension into current and expired rows, then load it without rewriting history.

    Returns the new current rows and the rows expired by this load.
    """
    dim = read(spark, data_dir, "dim_customer_scd2")
    snapshot = read(spark, data_dir, "src_customers")
    store = open_store(spark, target)
    store.run_once(
        "split",
        None,
        lambda run: store_split_type2(run, "current", "closed", dim, TYPE2),
    )
    store.run_once(
        run_id,
        load_time,
        lambda run: load_split_type2(
            run, "current", "closed", snapshot, TYPE2, KEEP_MATCHING
        ),
    )
    tables = store.latest()
    outputs = {
        "current": tables.read("current"),
        "closed": tables.read_last_write("closed"),
    }
    return labelled_union("destination", outputs)


def scd2_soft_delete(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "deletions",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Expire the current versions of customers missing from the source, with no other changes."""
    return _close_missing(spark, data_dir, target, run_id, load_time, flag=False)


def scd2_delete_flag(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "deletions",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Expire the current versions of customers missing from the source and set ``is_deleted``."""
    return _close_missing(spark, data_dir, target, run_id, load_time, flag=True)


def _close_missing(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_id: str,
    load_time: datetime,
    flag: bool,
) -> DataFrame:
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")

    def apply_soft_deletes(run: Run) -> None:
        stage_table(
            run,
            "scd2",
            type2.scd2_soft_delete(run.read("scd2"), snapshot, TYPE2, run.at, flag),
        )

    store.run_once(run_id, load_time, apply_soft_deletes)
    return store.read("scd2")


def scd2_mixed_tracking(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the snapshot, overwriting email in all versions and versioning the other attributes.

    The table omits the stored hashdiff, which includes email and would become stale.
    """
    snapshot = read(spark, data_dir, "src_customers")
    store = open_store(spark, target)
    dim_path = get_source(data_dir, "dim_customer_scd2").location
    schema = versioned_schema(snapshot.schema, EMAIL_OVERWRITE_SPEC)
    store.run_once("adopt", None, lambda run: run.adopt("scd2", dim_path, schema))
    store.run_once(
        run_id,
        load_time,
        lambda run: load_type2(
            run, "scd2", snapshot, EMAIL_OVERWRITE_SPEC, KEEP_MATCHING
        ),
    )
    return store.read("scd2")
