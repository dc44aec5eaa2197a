"""Apply late-arriving records to a Type 2 dimension that facts already reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chronodim.functions.columns import pack_struct, quote
from chronodim.operators.facts import (
    FactSpec,
    build_inferred_members,
    find_facts_to_rekey,
)
from chronodim.operators.joins import lookup_join
from chronodim.operators.rebuild import scd2_late_arrival_keyed
from chronodim.plans.steps import stage_table
from chronodim.sources.parts import PartitionSpec
from chronodim.sources.store import Run
from chronodim.spec import DimSpec


def fact_partitioning(fact_spec: FactSpec, spec: DimSpec) -> PartitionSpec:
    """Return a monthly partition spec, since late records mostly rekey recent facts."""
    return PartitionSpec.by_month(fact_spec.time, spec.keys)


def merge_late_records(
    run: Run,
    dim_table: str,
    fact_table: str,
    late_df: DataFrame,
    spec: DimSpec,
    fact_spec: FactSpec,
) -> None:
    """Merge ``late_df`` into the dimension and rekey facts that now map to a different version.

    Both tables are committed in the same run, so readers never see new facts with the old
    dimension. If the fact table uses :func:`fact_partitioning`, only months containing rekeyed
    facts are rewritten. ``<fact_table>_changes`` lists those facts.
    """
    old_dim = run.read(dim_table)
    new_dim = run.replace(
        dim_table, scd2_late_arrival_keyed(old_dim, late_df, spec, run.at)
    )
    changes = find_facts_to_rekey(
        run.read(fact_table), fact_spec, old_dim, new_dim, spec
    )
    changes = stage_table(run, f"{fact_table}_changes", changes)

    partitioning = fact_partitioning(fact_spec, spec)
    key = quote(spec.surrogate)
    if months := partitioning.earliest(changes, fact_spec.time):
        key_updates = changes.select(
            fact_spec.id, fact_spec.time, pack_struct(spec.surrogates).alias("_move")
        )
        rekeyed_df = (
            lookup_join(
                run.read(fact_table, partitioning.holding(months)),
                key_updates,
                [fact_spec.id, fact_spec.time],
            )
            .withColumn(spec.surrogate, expr(f"if(_move IS NULL, {key}, _move.{key})"))
            .drop("_move")
        )
        run.replace(
            fact_table, rekeyed_df, partitioning, only=partitioning.holding(months)
        )


def add_inferred_members(
    run: Run, dim_table: str, facts: DataFrame, spec: DimSpec, fact_spec: FactSpec
) -> None:
    """Append inferred members for early-arriving facts. ``<dim_table>_changes`` lists them."""
    members = build_inferred_members(
        facts, fact_spec, run.read(dim_table), spec, run.at
    )
    run.append(
        dim_table, stage_table(run, f"{dim_table}_changes", members).drop("early_facts")
    )
