"""History versioned by event time (when a change took effect) rather than load time."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chronodim.customers.model import (
    CHARGE,
    CUSTOMER,
    HASHED_CUSTOMER,
    LOG_LOAD_TIME,
    PREVIOUS_PLAN,
    PROFILE,
    SNAPSHOT_TIME,
    SUBSCRIPTION,
    TYPE2,
    with_update_tiebreaker,
    open_store,
    publish_table,
    read,
    read_charges,
    seed_dimensions,
)
from chronodim.operators import event_time, rebuild, type3
from chronodim.operators.extracts import stage_extracts
from chronodim.operators.facts import scd2_point_in_time_join
from chronodim.operators.joins import lookup_join
from chronodim.plans.backlog import catch_up
from chronodim.plans.incremental import (
    full_refresh,
    incremental_materialize,
    version_table,
)
from chronodim.plans.late_records import merge_late_records, fact_partitioning
from chronodim.plans.steps import stage_table
from chronodim.sources.store import Run
from chronodim.spec import Remembered


def scd2_full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "refresh",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Discard the Type 2 table's history, leaving one current version per snapshot row."""
    snapshot = read(spark, data_dir, "src_customers")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")
    table = version_table("scd2", HASHED_CUSTOMER)
    store.run_once(
        run_id,
        load_time,
        lambda run: full_refresh(run, table, snapshot, HASHED_CUSTOMER),
    )
    return table.read(store.latest())


def scd2_incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the rows that an event-time load of the snapshot needs to write."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    return event_time.scd2_incremental_delta(
        dim, read(spark, data_dir, "src_customers"), TYPE2
    )


def scd2_incremental_materialize(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a table from the first extract, then merge each later one, including backdated rows.

    Nothing is written unless every file's columns and types exactly match the declared schema.
    """
    extracts = read(spark, data_dir, "src_customers_daily", exact=True)
    store = open_store(spark, target)
    table = version_table("versions", HASHED_CUSTOMER)

    def load_extract(run: Run, extract: DataFrame) -> None:
        incremental_materialize(run, table, extract, HASHED_CUSTOMER, repeats="none")

    backlog = stage_extracts(extracts, "extracted_at", HASHED_CUSTOMER)
    if not backlog:
        return event_time.scd2_initial_load(extracts, HASHED_CUSTOMER)
    catch_up(store, backlog, load_extract)
    return table.read(store.latest())


def scd2_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Rebuild complete Type 2 history from the update log alone."""
    updates = read(spark, data_dir, "src_customer_updates")
    versions = rebuild.scd2_backfill(updates, with_update_tiebreaker(HASHED_CUSTOMER))
    return publish_table(versions, "scd2", target, run_id)


def scd2_composite_key(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Build Type 2 subscription history with a composite key and array and struct attributes."""
    revisions = read(spark, data_dir, "src_subscriptions")
    versions = rebuild.scd2_backfill(revisions, SUBSCRIPTION)
    return publish_table(versions, "subscriptions", target, run_id)


def scd3_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Build a Type 3 table from the update log, tracking the previous city, plan and status."""
    previous_value_specs = (
        Remembered("city", "prev_city", "city_changed_at"),
        PREVIOUS_PLAN,
        Remembered("account_status", "prev_account_status", "status_changed_at"),
    )
    spec = replace(
        with_update_tiebreaker(CUSTOMER),
        tracked=PROFILE,
        remembered=previous_value_specs,
    )
    updates = read(spark, data_dir, "src_customer_updates")
    dim = type3.scd3_backfill(updates, spec)
    return publish_table(dim, "scd3", target, run_id)


def scd2_late_arrival(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "updates",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Merge the update log into the stored history by event time, preserving deletion gaps."""
    updates = read(spark, data_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE2)
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")

    def merge_updates(run: Run) -> None:
        stage_table(
            run, "scd2", rebuild.scd2_late_arrival(run.read("scd2"), updates, spec)
        )

    store.run_once(run_id, load_time, merge_updates)
    return store.read("scd2")


def late_arrival_rekey_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "updates",
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Merge the update log into the dimension, preserving surrogate keys, and rekey the charges.

    Charges are first assigned keys from the stored dimension. A single run then publishes both
    corrected tables. Returns each charge with its ``previous_key``, a ``repointed`` flag and the
    version it now references.
    """
    updates = read(spark, data_dir, "src_customer_updates")
    charges = read_charges(spark, data_dir)
    spec = with_update_tiebreaker(TYPE2)
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")

    def load_charges(run: Run) -> None:
        keyed_charges = scd2_point_in_time_join(
            charges, CHARGE, run.read("scd2"), spec, ["customer_key"]
        )
        run.replace("charges", keyed_charges, fact_partitioning(CHARGE, spec))

    store.run_once("book", None, load_charges)
    store.run_once(
        run_id,
        load_time,
        lambda run: merge_late_records(run, "scd2", "charges", updates, spec, CHARGE),
    )
    tables = store.latest()
    version_columns = ["customer_key", "plan_tier", "valid_from", "valid_to"]
    versions = tables.read("scd2").select(*version_columns)
    key_changes = tables.read("charges_changes").selectExpr(
        "charge_id", "struct(previous_key) AS move"
    )
    joined_charges = lookup_join(tables.read("charges"), key_changes, ["charge_id"])
    return lookup_join(joined_charges, versions, ["customer_key"]).select(
        *charges.columns,
        expr("if(move IS NULL, customer_key, move.previous_key) AS previous_key"),
        expr("move IS NOT NULL AS repointed"),
        *version_columns,
    )
