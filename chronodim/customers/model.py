"""Table schemas, dimension specs and reference timestamps for the customer warehouse."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronodim.operators.facts import FactSpec
from chronodim.plans.daily import WarehouseSpec
from chronodim.plans.gated import QualityRules
from chronodim.session import new_workspace
from chronodim.sources.declared import Source
from chronodim.sources.lines import LineFormat
from chronodim.sources.store import Run, Store
from chronodim.spec import DimSpec, Remembered

KEY = ("customer_id",)
PROFILE = ("city", "plan_tier", "account_status")
ATTRIBUTES = ("email", *PROFILE)
MAX_LENGTHS = {"email": 200, "city": 100, "plan_tier": 50, "account_status": 20}

# Available plan tiers, from lowest to highest.
PLAN_TIERS = ("free", "starter", "professional", "enterprise")

# Extract and load time of src_customers, load time of the logs, and as-of time for audits.
SNAPSHOT_TIME = datetime(2024, 4, 7, 12)
LOG_LOAD_TIME = datetime(2024, 7, 1, 12)
AUDIT_TIME = datetime(2024, 1, 1, 12)

_PROFILE_DDL = "city STRING, plan_tier STRING, account_status STRING"
_CUSTOMER_DDL = f"customer_id BIGINT, email STRING, {_PROFILE_DDL}"
_SOURCE_DDL = f"{_CUSTOMER_DDL}, updated_at TIMESTAMP_NTZ"
_TYPE1_DDL = f"customer_key BIGINT, {_CUSTOMER_DDL}, dbt_updated_at TIMESTAMP_NTZ"

TABLE_SCHEMAS = {
    "src_customers": _SOURCE_DDL,
    "src_customers_daily": f"{_SOURCE_DDL}, extracted_at TIMESTAMP_NTZ",
    "src_customer_updates": f"update_id BIGINT, {_SOURCE_DDL}, received_at TIMESTAMP_NTZ",
    "src_customers_stream": f"""change_id BIGINT, {_SOURCE_DDL},
        change_action STRING, is_update BOOLEAN, committed_at TIMESTAMP_NTZ""",
    "src_customer_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "src_subscriptions": """revision_id BIGINT, customer_id BIGINT, product_code STRING, seats INT,
        monthly_fee DECIMAL(12, 2), renews_on DATE, auto_renew BOOLEAN, add_ons ARRAY<STRING>,
        billing STRUCT<cadence: STRING, currency: STRING, net_days: INT>,
        updated_at TIMESTAMP_NTZ""",
    "usage_charges": """charge_id BIGINT, customer_id BIGINT, charge_type STRING,
        amount DECIMAL(12, 2), charged_at TIMESTAMP_NTZ, posted_at TIMESTAMP_NTZ""",
    "fct_invoices": """invoice_id BIGINT, customer_id BIGINT, customer_key BIGINT,
        amount DECIMAL(12, 2), invoiced_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ""",
    "dim_customer_scd1": _TYPE1_DDL,
    "dim_customer_scd2": f"""customer_key BIGINT, {_CUSTOMER_DDL}, hashdiff STRING,
        valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN,
        dbt_created_at TIMESTAMP_NTZ""",
    "dim_customer_scd3": """customer_key BIGINT, customer_id BIGINT, email STRING, city STRING,
        plan_tier STRING, prev_plan_tier STRING, account_status STRING,
        dbt_updated_at TIMESTAMP_NTZ, plan_changed_at TIMESTAMP_NTZ""",
    "dim_customer_scd4_current": _TYPE1_DDL,
    "dim_customer_scd4_history": f"""history_key BIGINT, customer_id BIGINT, {_PROFILE_DDL},
        changed_at TIMESTAMP_NTZ, changed_by STRING""",
}

PREVIOUS_PLAN = Remembered(
    "plan_tier", previous="prev_plan_tier", changed_at="plan_changed_at"
)

# Base customer spec with no surrogate key, audit column or hashdiff.
CUSTOMER = DimSpec(keys=KEY, tracked=ATTRIBUTES)
HASHED_CUSTOMER = replace(CUSTOMER, hashing="plain")

# Specs for the stored dimensions. Email is insert-only in Types 3 and 4.
TYPE1 = replace(CUSTOMER, surrogate="customer_key", loaded_at="dbt_updated_at")
TYPE2 = replace(HASHED_CUSTOMER, surrogate="customer_key", loaded_at="dbt_created_at")
TYPE4 = replace(TYPE1, tracked=PROFILE, insert_only=("email",))
TYPE3 = replace(TYPE4, remembered=(PREVIOUS_PLAN,))
WAREHOUSE = WarehouseSpec(TYPE1, TYPE2, TYPE3, TYPE4)

# Column renames that align the Type 4 current and history tables for a union.
STACKED_TYPE4_NAMES = {
    "customer_key": "row_key",
    "history_key": "row_key",
    "dbt_updated_at": "stamped_at",
    "changed_at": "stamped_at",
}

SUBSCRIPTION = DimSpec(
    keys=("customer_id", "product_code"),
    tracked=("seats", "monthly_fee", "renews_on", "auto_renew", "add_ons", "billing"),
    tiebreak=("revision_id",),
)
CHARGE = FactSpec(id="charge_id", time="charged_at")
INVOICE = FactSpec(id="invoice_id", time="invoiced_at")
CHARGE_COLUMNS = ("charge_id", "customer_id", "charged_at", "amount")
CUSTOMER_CONSTRAINTS = QualityRules(
    not_null=("email", "updated_at"), max_lengths=MAX_LENGTHS
)
CUSTOMER_LINE_FORMAT = LineFormat(
    columns=TABLE_SCHEMAS["src_customers"],
    required=("customer_id", "updated_at"),
    defaults={"updated_at": SNAPSHOT_TIME},
    max_lengths=MAX_LENGTHS,
)


def with_update_tiebreaker(spec: DimSpec) -> DimSpec:
    """Return a copy of ``spec`` for the update log, breaking timestamp ties by ``update_id``."""
    return replace(spec, tiebreak=("update_id",))


def get_source(data_dir: str, table: str) -> Source:
    """Return the Parquet source in ``data_dir`` for a table in :data:`TABLE_SCHEMAS`."""
    return Source(f"{data_dir}/{table}.parquet", TABLE_SCHEMAS[table])


def read(
    spark: SparkSession, data_dir: str, table: str, exact: bool = False
) -> DataFrame:
    """Read a table, validating every file against the declared schema.

    Raises on missing columns and type mismatches, and also on extra columns if ``exact`` is set.
    """
    return get_source(data_dir, table).read_checked(spark, exact)


def read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the charge columns used by revenue reports, without deduplicating redelivered rows."""
    return read(spark, data_dir, "usage_charges").select(*CHARGE_COLUMNS)


def open_store(spark: SparkSession, target: str | None = None) -> Store:
    """Open the store at ``target``, or create an empty one in a new shared directory."""
    return Store(spark, target or new_workspace(spark))


def seed_dimensions(store: Store, data_dir: str, *tables: str) -> Store:
    """Seed ``tables``, such as ``scd2``, from the stored dimensions without copying data."""

    def register_tables(run: Run) -> None:
        for table in tables:
            source = get_source(data_dir, f"dim_customer_{table}")
            run.adopt(table, source.location, source.read_checked(store.spark).schema)

    store.run_once("adopt", None, register_tables)
    return store


def publish_table(
    df: DataFrame, table: str, target: str | None, run_id: str
) -> DataFrame:
    """Write ``df`` to a single-table store and return the stored table."""
    store = open_store(df.sparkSession, target)
    store.run_once(run_id, None, lambda run: run.replace(table, df))
    return store.read(table)
