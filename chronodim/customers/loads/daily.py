"""Jobs that load all five customer tables in a single run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronodim.customers.model import (
    ATTRIBUTES,
    CUSTOMER_CONSTRAINTS,
    KEY,
    SNAPSHOT_TIME,
    WAREHOUSE,
    get_source,
    read,
)
from chronodim.operators.joins import labelled_union
from chronodim.plans.daily import DIMENSION_TABLES, Warehouse, daily_load
from chronodim.plans.gated import validate_and_load
from chronodim.session import new_workspace
from chronodim.sources.declared import Source


def dimensions_first_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "first",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Create the five tables in an empty location, load the snapshot and return their union."""
    snapshot = read(spark, data_dir, "src_customers")
    warehouse = Warehouse(spark, target or new_workspace(spark), WAREHOUSE)
    warehouse.load(snapshot, run_id, load_time)
    column_renames = dict.fromkeys(
        ["dbt_updated_at", "valid_from", "changed_at"], "loaded_at"
    )
    tables = {
        table: warehouse.read(table).withColumnsRenamed(column_renames)
        for names in DIMENSION_TABLES.values()
        for table in names
    }
    return labelled_union("table_name", tables).select(
        "table_name",
        "customer_key",
        *KEY,
        *ATTRIBUTES,
        "hashdiff",
        "is_current",
        "loaded_at",
    )


def daily_load_all_types(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the snapshot into all stored dimensions and return a per-table load report."""
    snapshot = read(spark, data_dir, "src_customers")
    location = target or new_workspace(spark)
    return daily_load(
        snapshot, location, run_id, load_time, WAREHOUSE, _stored_tables(data_dir)
    )


def daily_load_gated(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Validate the snapshot, quarantine invalid rows and load the rest into all stored dimensions.

    Returns the load outcome for each customer and table. With ``strict``, any invalid row fails
    the whole run.
    """
    source = get_source(data_dir, "src_customers")
    location = target or new_workspace(spark)
    warehouse = Warehouse(spark, location, WAREHOUSE, _stored_tables(data_dir))
    return validate_and_load(
        source, warehouse, run_id, load_time, CUSTOMER_CONSTRAINTS, strict
    )


def _stored_tables(data_dir: str) -> dict[str, Source]:
    tables = (table for names in DIMENSION_TABLES.values() for table in names)
    return {table: get_source(data_dir, f"dim_customer_{table}") for table in tables}
