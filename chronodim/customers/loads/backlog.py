"""Process the backlog of daily extracts, one run per extract.

The two ``resume`` jobs exercise failure recovery. They simulate an application crash by abandoning
a run after it has written files, then restart using only the store's persisted state.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronodim.customers.model import (
    ATTRIBUTES,
    CUSTOMER,
    KEY,
    SNAPSHOT_TIME,
    TYPE2,
    TYPE4,
    open_store,
    read,
    seed_dimensions,
)
from chronodim.functions.time import instant
from chronodim.operators.extracts import stage_extracts
from chronodim.operators.joins import union_all
from chronodim.operators.keys import max_stored_key
from chronodim.operators.schema import overwrite_schema, versioned_schema
from chronodim.operators.type2 import CLOSE_MISSING
from chronodim.plans.backlog import Backlog, ExtractStep, catch_up, extract_run_id
from chronodim.plans.steps import (
    append_history,
    load_split_type2,
    load_type1,
    load_type4,
    read_split_type2,
)
from chronodim.sources.store import Run, Store
from chronodim.spec import WINDOW_COLUMNS

# Closed Type 2 rows go in a separate table so that each is written only once across runs.
SPLIT_TABLES = ("scd2", "scd2_closed")
TIME_TRAVEL_READS = (datetime(2024, 4, 3), datetime(2024, 4, 5, 12))


def scd2_snapshot_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build forward-only history from the extracts, comparing columns and closing deleted keys."""
    extracts = read(spark, data_dir, "src_customers_daily")
    store = open_store(spark, target)
    spec = replace(CUSTOMER, insert_only=("updated_at",))
    schema = versioned_schema(extracts.schema, spec)

    def load_extract(run: Run, extract: DataFrame) -> None:
        load_split_type2(
            run, *SPLIT_TABLES, extract, spec, CLOSE_MISSING, repeats="none"
        )

    store.run_once("create", None, lambda run: run.create("scd2", schema))
    catch_up(store, stage_extracts(extracts, "extracted_at", spec), load_extract)
    versions = read_split_type2(store.latest(), *SPLIT_TABLES)
    return versions.select(*KEY, *ATTRIBUTES, "updated_at", *WINDOW_COLUMNS)


def table_as_of(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each extract into a Type 1 table, then read it as of two past timestamps."""
    extracts = read(spark, data_dir, "src_customers_daily")
    store = open_store(spark, target)
    spec = replace(TYPE4, surrogate=None)
    schema = overwrite_schema(extracts.schema, spec)

    def load_extract(run: Run, extract: DataFrame) -> None:
        load_type1(run, "current", extract, spec, repeats="none")

    def read_as_of(timestamp: datetime) -> DataFrame:
        table = store.as_of(timestamp, now=SNAPSHOT_TIME).read("current")
        return table.select(instant(timestamp).alias("as_of"), "*")

    store.run_once("create", None, lambda run: run.create("current", schema))
    catch_up(store, stage_extracts(extracts, "extracted_at", spec), load_extract)
    return union_all([read_as_of(timestamp) for timestamp in TIME_TRAVEL_READS])


def scd2_catch_up_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all extracts into Type 2, resuming after a simulated crash; return the final table."""
    extracts = read(spark, data_dir, "src_customers_daily")
    store = seed_dimensions(open_store(spark, target), data_dir, "scd2")

    def load_extract(run: Run, extract: DataFrame) -> None:
        load_split_type2(
            run, *SPLIT_TABLES, extract, TYPE2, CLOSE_MISSING, repeats="none"
        )

    backlog = stage_extracts(extracts, "extracted_at", TYPE2)
    _catch_up_with_restart(store, backlog, load_extract, done_before_stop=load_extract)
    return read_split_type2(store.latest(), *SPLIT_TABLES)


def scd4_catch_up_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all extracts into Type 4, simulating a crash between its writes; return new history."""
    extracts = read(spark, data_dir, "src_customers_daily")
    tables = ("scd4_current", "scd4_history")
    store = seed_dimensions(open_store(spark, target), data_dir, *tables)
    last_stored_key = max_stored_key(
        read(spark, data_dir, "dim_customer_scd4_history"), "history_key"
    )

    def load_extract(run: Run, extract: DataFrame) -> None:
        load_type4(run, *tables, extract, TYPE4, repeats="none")

    def write_history_only(run: Run, extract: DataFrame) -> None:
        append_history(run, *tables, extract, TYPE4)

    backlog = stage_extracts(extracts, "extracted_at", TYPE4)
    _catch_up_with_restart(
        store, backlog, load_extract, done_before_stop=write_history_only
    )
    return store.read("scd4_history").where(col("history_key") > last_stored_key)


def _catch_up_with_restart(
    store: Store,
    backlog: Backlog,
    load_extract: ExtractStep,
    done_before_stop: ExtractStep,
) -> None:
    """Process half the backlog, leave the next run uncommitted, then rerun the full backlog."""
    if backlog:
        midpoint = len(backlog) // 2
        catch_up(store, backlog[:midpoint], load_extract)
        extract_time, extract = backlog[midpoint]
        if not store.finished(extract_run_id(extract_time)):
            done_before_stop(
                store.begin(extract_run_id(extract_time), extract_time), extract
            )
    catch_up(Store(store.spark, store.location), backlog, load_extract)
