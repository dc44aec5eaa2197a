"""Lookups, exports and joins against the stored dimensions."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chronodim.customers.model import (
    ATTRIBUTES,
    AUDIT_TIME,
    CHARGE,
    KEY,
    PLAN_TIERS,
    PREVIOUS_PLAN,
    PROFILE,
    SUBSCRIPTION,
    TYPE2,
    TYPE3,
    TYPE4,
    publish_table,
    read,
    read_charges,
)
from chronodim.operators import facts, reads, type3, type4
from chronodim.operators.joins import overlap_join
from chronodim.operators.rebuild import scd2_backfill
from chronodim.session import checkpoint_rows, new_workspace
from chronodim.sources.layout import LookupTable, choose_bucket_count
from chronodim.spec import WINDOW_COLUMNS


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that were valid at the audit time."""
    versions = reads.scd2_as_of(read(spark, data_dir, "dim_customer_scd2"), AUDIT_TIME)
    return versions.select("customer_key", *KEY, *ATTRIBUTES, "valid_from", "valid_to")


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all versions as a globally sorted audit trail and return the exported rows."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    path = f"{new_workspace(spark)}/history"
    history = reads.scd2_history(
        dim, TYPE2, ["customer_key", "plan_tier", *WINDOW_COLUMNS]
    )
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def scd2_diff_between_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each customer's attributes between one year before the audit time and the audit time."""
    year_before = AUDIT_TIME.replace(year=AUDIT_TIME.year - 1)
    dim = read(spark, data_dir, "dim_customer_scd2")
    return reads.scd2_diff(dim, TYPE2, year_before, AUDIT_TIME)


def scd2_hybrid_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its plan, the previous plan and the customer's current plan."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    plans = dim.select("customer_key", *KEY, *WINDOW_COLUMNS, "plan_tier")
    view = reads.scd2_hybrid_view(plans, TYPE2, PREVIOUS_PLAN, "current_plan_tier")
    return view.drop("is_current")


def scd3_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current and previous plan, identifying upgrades and downgrades."""
    dim = read(spark, data_dir, "dim_customer_scd3")
    return type3.scd3_before_after(dim, TYPE3, "plan_tier", PLAN_TIERS)


def scd4_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest change as of the audit time, with the values it replaced."""
    history = read(spark, data_dir, "dim_customer_scd4_history")
    changes = type4.scd4_last_change(history, TYPE4, AUDIT_TIME)
    return changes.select(*KEY, "history_key", *PROFILE, "changed_at", "changed_by")


def scd4_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each customer's state as of the audit time from the Type 4 tables."""
    current = read(spark, data_dir, "dim_customer_scd4_current")
    history = read(spark, data_dir, "dim_customer_scd4_history")
    return type4.scd4_as_of(current, history, TYPE4, AUDIT_TIME)


def dim_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bucketed Type 2 table and look up the current rows for the snapshot's customers."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    table = LookupTable(
        name=f"customer_versions_{uuid.uuid4().hex}",
        location=f"{new_workspace(spark)}/scd2",
        spec=TYPE2,
        buckets=choose_bucket_count(dim),
    )
    bucketed = table.write(dim)
    lookup_keys = read(spark, data_dir, "src_customers").select(*KEY)
    return (
        reads.current_rows(bucketed)
        .join(lookup_keys, list(KEY), "left_semi")
        .select(*bucketed.columns)
    )


def scd2_point_in_time_join(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "build"
) -> DataFrame:
    """Join each charge to the customer version valid at charge time and write the result."""
    charges = read_charges(spark, data_dir)
    dim = read(spark, data_dir, "dim_customer_scd2")
    enriched = facts.scd2_point_in_time_join(
        charges, CHARGE, dim, TYPE2, ["customer_key", *PROFILE]
    )
    return publish_table(enriched, "charges", target, run_id)


def scd2_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping validity periods of subscription revisions and customer versions."""
    # Track revision_id so that each revision gets its own validity period.
    revision_spec = replace(
        SUBSCRIPTION, tracked=("revision_id", "seats", "monthly_fee")
    )
    revisions = scd2_backfill(read(spark, data_dir, "src_subscriptions"), revision_spec)
    versions = read(spark, data_dir, "dim_customer_scd2").select(
        "customer_key", *KEY, "plan_tier", "account_status", "valid_from", "valid_to"
    )
    periods = overlap_join(checkpoint_rows(revisions.drop("is_current")), versions, KEY)
    return periods.select(
        *dict.fromkeys(["revision_id", "customer_key", *periods.columns])
    )
