"""Data quality jobs for the customer sources, stored dimensions and load rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chronodim.customers.model import (
    INVOICE,
    KEY,
    MAX_LENGTHS,
    PROFILE,
    SNAPSHOT_TIME,
    TYPE1,
    TYPE2,
    read,
)
from chronodim.functions.compare import loose_change
from chronodim.operators import audits, constraints, facts
from chronodim.operators.joins import labelled_union
from chronodim.operators.type1 import scd1_merge
from chronodim.operators.type2 import KEEP_MATCHING, scd2_merge
from chronodim.session import run_concurrently

_CUSTOMER_TESTS = {
    "customer_id": ("not_null", "unique"),
    "email": ("not_null",),
    "updated_at": ("not_null",),
}
SOURCE_TESTS = {
    "src_customers": _CUSTOMER_TESTS,
    "src_customer_updates": _CUSTOMER_TESTS,
}

# The timestamp column that should form a unique key with customer_id in each table.
KEY_TIME_COLUMNS = {
    "dim_customer_scd2": "valid_from",
    "dim_customer_scd4_history": "changed_at",
    "src_customer_updates": "updated_at",
}


def source_tests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the declared not-null and unique tests. With ``strict``, raise on any failure."""
    reports = {
        source: constraints.check_columns(read(spark, data_dir, source), tests, strict)
        for source, tests in SOURCE_TESTS.items()
    }
    return labelled_union("source_name", reports)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (customer, timestamp) keys that make merges or deduplication ambiguous."""
    duplicates = {
        table: constraints.check_unique(
            read(spark, data_dir, table).withColumnRenamed(time_col, "key_time"),
            [*KEY, "key_time"],
            compare=PROFILE,
        )
        for table, time_col in KEY_TIME_COLUMNS.items()
    }
    return labelled_union("table_name", duplicates)


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the update log that exceed the dimensions' maximum lengths."""
    return constraints.check_max_length(
        read(spark, data_dir, "src_customer_updates"), MAX_LENGTHS
    )


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Type 2 versions per customer and in total."""
    return audits.count_versions(read(spark, data_dir, "dim_customer_scd2"), TYPE2)


def check_multiple_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple current versions. This post-load check needs no source."""
    return audits.check_multiple_current(
        read(spark, data_dir, "dim_customer_scd2"), TYPE2
    )


def check_exactly_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple current versions and source customers with none."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    return audits.check_exactly_one_current(
        dim, read(spark, data_dir, "src_customers"), TYPE2
    )


def scd2_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit Type 2 for overlaps, gaps, empty windows, incorrect flags and redundant versions."""
    findings = audits.scd2_window_audit(
        read(spark, data_dir, "dim_customer_scd2"), TYPE2
    )
    return findings.select("customer_key", "finding", *KEY)


def dimension_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Type 1, 3 and 4 tables against the current Type 2 rows.

    Email is excluded because Types 3 and 4 never update it.
    """
    dim = read(spark, data_dir, "dim_customer_scd2")
    findings = {
        table: audits.reconcile(dim, TYPE2, read(spark, data_dir, table), PROFILE)
        for table in (
            "dim_customer_scd1",
            "dim_customer_scd3",
            "dim_customer_scd4_current",
        )
    }
    return labelled_union("table_name", findings)


def change_detection_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers for whom null-safe, loose and hash-based change detection disagree."""
    dim = read(spark, data_dir, "dim_customer_scd1")
    return audits.compare_change_detection(
        dim, read(spark, data_dir, "src_customers"), TYPE1
    )


def check_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two loads of the same snapshot, a day apart, for each change detection method."""
    snapshot = read(spark, data_dir, "src_customers")
    type1, type2 = (
        read(spark, data_dir, f"dim_customer_scd{scd_type}") for scd_type in (1, 2)
    )
    scenarios = {
        "null_safe": (lambda dim, ts: scd1_merge(dim, snapshot, TYPE1, ts), type1),
        "loose": (
            lambda dim, ts: scd1_merge(dim, snapshot, TYPE1, ts, loose_change),
            type1,
        ),
        "hashdiff": (
            lambda dim, ts: scd2_merge(dim, snapshot, TYPE2, ts, KEEP_MATCHING),
            type2,
        ),
    }
    load_times = (SNAPSHOT_TIME, SNAPSHOT_TIME + timedelta(days=1))
    results = run_concurrently(
        spark,
        lambda scenario: audits.check_idempotent(*scenario, *load_times),
        scenarios.values(),
    )
    return labelled_union("load_rule", dict(zip(scenarios, results)))


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose ``customer_key`` does not match the version valid at invoice time."""
    invoices = read(spark, data_dir, "fct_invoices").select(
        "invoice_id", *KEY, "customer_key", "invoiced_at", "amount"
    )
    dim = read(spark, data_dir, "dim_customer_scd2")
    findings = facts.fact_key_audit(invoices, INVOICE, dim, TYPE2)
    return findings.replace("wrong_entity", "wrong_customer", subset="finding")
