"""Daily load with database-style constraints and data quality checks.

A table-level violation in the source or a target fails the run before anything is written. A
row-level violation quarantines that row and leaves its key unchanged in the targets: it is neither
updated nor treated as deleted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    when,
)

from chronodim.functions.columns import pack_struct
from chronodim.functions.compare import null_safe_change
from chronodim.functions.time import instant
from chronodim.operators.constraints import refuse, require_primary_key
from chronodim.operators.joins import labelled_union
from chronodim.plans.daily import Warehouse
from chronodim.session import run_concurrently
from chronodim.sources.declared import Source
from chronodim.sources.store import Store
from chronodim.spec import DimSpec

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class QualityRules:
    """Row-level data quality checks. Lengths are in code points; an empty string is not null."""

    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def failed_tests(self) -> Column:
        """Return an array of failed checks, as ``not_null:COLUMN`` or ``too_long:COLUMN``."""
        null_checks = [when(isnull(name), f"not_null:{name}") for name in self.not_null]
        limits = self.max_lengths.items()
        length_checks = [
            when(length(name) > limit, f"too_long:{name}") for name, limit in limits
        ]
        return array_compact(array(*null_checks, *length_checks).cast("array<string>"))


def get_quarantine_store(warehouse: Warehouse) -> Store:
    """Return the store whose ``QUARANTINE`` table holds all rejected rows with ``failed_tests``."""
    return Store(warehouse.spark, f"{warehouse.location}/{QUARANTINE}")


def validate_and_load(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    load_time: datetime,
    rules: QualityRules,
    strict: bool = False,
) -> DataFrame:
    """Load the valid rows of a full snapshot and return the result of :func:`read_run_outcomes`.

    The run fails on source schema drift, null or duplicate source keys, duplicate keys in a target
    that should have one row per key, or, with ``strict``, any invalid row. To resume an interrupted
    run, retry with the same ``run_id``: only the remaining steps run, with the original load time.
    """
    quarantine = get_quarantine_store(warehouse)
    pending_stores = [
        s for s in (quarantine, *warehouse.stores.values()) if not s.finished(run_id)
    ]
    if not pending_stores:
        return read_run_outcomes(warehouse, run_id)
    if quarantine_run := quarantine.finished(run_id):
        load_time = quarantine_run.at
    for store in pending_stores:
        store.require_in_order(run_id, load_time)

    source_df = source.read_checked(warehouse.spark, exact=True)
    keys = warehouse.specs.type1.keys
    keyed_dfs = [
        t
        for t in (source_df, *map(warehouse.read, _overwrite_table_specs(warehouse)))
        if t is not None
    ]
    run_concurrently(
        warehouse.spark, lambda table: require_primary_key(table, keys), keyed_dfs
    )
    checked_df = source_df.withColumn("failed_tests", rules.failed_tests())
    invalid_df = checked_df.where("size(failed_tests) > 0")
    if strict:
        refuse(invalid_df.select(*keys, "failed_tests"), "rows that fail their tests")

    quarantine_df = invalid_df.withColumns(
        {"run_id": lit(run_id), "quarantined_at": instant(load_time)}
    )
    quarantine.run_once(
        run_id, load_time, lambda run: run.append(QUARANTINE, quarantine_df)
    )
    valid_df = checked_df.where("size(failed_tests) = 0").drop("failed_tests")
    warehouse.load_checked(
        valid_df, run_id, load_time, spared=_read_quarantined_rows(warehouse, run_id)
    )
    return read_run_outcomes(warehouse, run_id)


def read_run_outcomes(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return ``table_name``, keys and ``outcome`` from the stored output of a completed run.

    The outcome is ``inserted``, ``updated`` or ``closed``. Quarantined rows have one outcome per
    failed check.
    """
    keys = warehouse.specs.type1.keys
    quarantine_df = _read_quarantined_rows(warehouse, run_id)
    changes_df = warehouse.around("scd2", run_id)[1].read("scd2_changes")
    history_df = warehouse.around("scd4_history", run_id)[1].read_last_write(
        "scd4_history"
    )
    scd2_outcomes_sql = """CASE change_type WHEN 'new' THEN array('inserted')
        WHEN 'missing' THEN array('closed') ELSE array('closed', 'inserted') END"""
    tables = {
        QUARANTINE: quarantine_df.withColumn("outcome", explode("failed_tests")),
        "scd2": changes_df.withColumn("outcome", explode(expr(scd2_outcomes_sql))),
        "scd4_history": history_df.withColumn("outcome", lit("inserted")),
    }
    for table, spec in _overwrite_table_specs(warehouse).items():
        tables[table] = _read_overwrite_outcomes(warehouse, table, spec, run_id)
    return labelled_union(
        "table_name", {n: t.select(*keys, "outcome") for n, t in tables.items()}
    )


def _overwrite_table_specs(warehouse: Warehouse) -> dict[str, DimSpec]:
    specs = warehouse.specs
    return {"scd1": specs.type1, "scd3": specs.type3, "scd4_current": specs.type4}


def _read_quarantined_rows(warehouse: Warehouse, run_id: str) -> DataFrame:
    store = get_quarantine_store(warehouse)
    return store.around(store.finished(run_id))[1].read_last_write(QUARANTINE)


def _read_overwrite_outcomes(
    warehouse: Warehouse, table: str, spec: DimSpec, run_id: str
) -> DataFrame:
    before, after, load_time = warehouse.around(table, run_id)
    loaded_df = after.read(table).where(col(spec.loaded_at) == instant(load_time))
    old_df, new_df = (
        df.select(*spec.keys, pack_struct(spec.tracked).alias(alias))
        for df, alias in ((before.read(table), "_old"), (loaded_df, "_new"))
    )
    has_changed = null_safe_change("_old", "_new", spec.tracked, loaded_df.schema)
    return (
        new_df.join(old_df, list(spec.keys), "left")
        .where(expr("_old IS NULL") | has_changed)
        .withColumn("outcome", expr("if(_old IS NULL, 'inserted', 'updated')"))
    )
