"""Jobs that turn raw files, JSON lines and update logs into validated load inputs."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chronodim.customers.model import (
    TABLE_SCHEMAS,
    CUSTOMER_LINE_FORMAT,
    HASHED_CUSTOMER,
    KEY,
    LOG_LOAD_TIME,
    SNAPSHOT_TIME,
    with_update_tiebreaker,
    open_store,
    read,
)
from chronodim.operators import dedupe
from chronodim.operators.joins import labelled_union, union_all
from chronodim.plans.backlog import validate_extracts
from chronodim.plans.ingest import ingest_lines, ingest_loadable_files
from chronodim.plans.steps import stage_table
from chronodim.session import run_concurrently, new_workspace
from chronodim.sources.declared import Source

EXCHANGE_FORMATS = ("csv", "json", "parquet")
MAX_MISSING_PERCENT = 5


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as CSV, JSON lines and Parquet, and read each back as a declared source.

    All values round-trip unchanged, including nulls, empty strings, padding, quotes and newlines.
    """
    snapshot = read(spark, data_dir, "src_customers")
    export_dir = new_workspace(spark)
    sources = [
        Source(f"{export_dir}/{fmt}", TABLE_SCHEMAS["src_customers"], fmt)
        for fmt in EXCHANGE_FORMATS
    ]
    run_concurrently(spark, lambda source: source.export(snapshot), sources)
    return labelled_union(
        "source_format", {source.format: source.read(spark) for source in sources}
    )


def source_lines_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "ingest",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Parse raw JSON lines into typed and quarantine tables, and return each line's status."""
    lines = read(spark, data_dir, "src_customer_lines")
    store = open_store(spark, target)
    store.run_once(
        run_id,
        load_time,
        lambda run: ingest_lines(
            run,
            "customers",
            "quarantine",
            lines,
            CUSTOMER_LINE_FORMAT,
            refuse_drift=False,
        ),
    )
    tables = store.latest()
    accepted = tables.read("customers").withColumn("verdict", lit("accepted"))
    return union_all([tables.read("quarantine").drop("raw_line"), accepted])


def source_schema_drift(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "ingest",
    load_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load raw files that have the declared columns and return a per-file schema drift report.

    Files with schema drift are skipped entirely. With ``strict``, any drift fails the whole load.
    """
    lines = read(spark, data_dir, "src_customer_lines")
    store = open_store(spark, target)
    store.run_once(
        run_id,
        load_time,
        lambda run: ingest_loadable_files(
            run,
            "customers",
            "quarantine",
            "files",
            lines,
            CUSTOMER_LINE_FORMAT,
            strict=strict,
        ),
    )
    return store.read("files")


def stage_source(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str | None = None,
    load_time: datetime = LOG_LOAD_TIME,
) -> DataFrame:
    """Write each customer's latest update, with a hash and timestamp, to a shared staging table.

    Every call overwrites the table unless it reuses a ``run_id``.
    """
    updates = read(spark, data_dir, "src_customer_updates")
    store = open_store(spark, target)
    staged = dedupe.stage_source(
        updates, with_update_tiebreaker(HASHED_CUSTOMER), load_time
    )
    store.run_once(
        run_id or uuid.uuid4().hex, None, lambda run: stage_table(run, "staged", staged)
    )
    return store.read("staged").select(
        *KEY,
        "update_id",
        *HASHED_CUSTOMER.attributes,
        "updated_at",
        "hashdiff",
        "effective_from",
    )


def extract_completeness_guard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "guard",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Accept complete daily extracts, block truncated ones and return the validation results."""
    extracts = read(spark, data_dir, "src_customers_daily")
    store = open_store(spark, target)
    store.run_once(
        run_id,
        load_time,
        lambda run: validate_extracts(
            run, extracts, KEY, "extracted_at", MAX_MISSING_PERCENT
        ),
    )
    return store.read("verdicts").withColumnRenamed("key_count", "customers")
