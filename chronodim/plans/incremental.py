"""Full refresh and incremental loads for an event-time Type 2 table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from chronodim.operators.constraints import refuse
from chronodim.operators.event_time import scd2_initial_load, scd2_slot_delta
from chronodim.operators.schema import require_schema
from chronodim.plans.steps import DuplicatePolicy, ensure_unique_keys
from chronodim.sources.store import Run
from chronodim.sources.upserts import UpsertTable
from chronodim.spec import DimSpec


def version_table(name: str, spec: DimSpec) -> UpsertTable:
    """Return a Type 2 table keyed by the business key and ``valid_from``."""
    return UpsertTable(name, (*spec.keys, "valid_from"))


def full_refresh(
    run: Run,
    table: UpsertTable,
    source: DataFrame,
    spec: DimSpec,
    *,
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Overwrite the table, loading every source row as a current version."""
    table.reset(run, scd2_initial_load(_prepare_source(source, spec, repeats), spec))


def incremental_materialize(
    run: Run,
    table: UpsertTable,
    source: DataFrame,
    spec: DimSpec,
    *,
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Upsert only the changed versions, or run a full refresh if the table does not exist.

    Corrections and backdated rows are merged into history, and keys missing from the source stay
    open. The run fails before writing if the source's columns or types differ from the table's.
    """
    if table.name not in run:
        full_refresh(run, table, source, spec, repeats=repeats)
        return
    source_cols = [
        c
        for c in (*spec.keys, *spec.attributes, spec.event_time)
        if c in source.columns
    ]
    target_df = run.read(table.name).withColumnRenamed("valid_from", spec.event_time)
    require_schema(
        source.select(*source_cols).schema,
        target_df.drop("hashdiff", "valid_to", "is_current").schema,
        table.name,
    )
    delta = scd2_slot_delta(
        table.read(run), _prepare_source(source, spec, repeats), spec
    )
    table.upsert(run, delta, removed="removed")


def _prepare_source(
    source: DataFrame, spec: DimSpec, repeats: DuplicatePolicy
) -> DataFrame:
    if repeats == "refuse":
        null_time_keys = source.where(isnull(spec.event_time)).select(*spec.keys)
        refuse(null_time_keys, f"rows without {spec.event_time}")
    return ensure_unique_keys(source, spec, repeats)
