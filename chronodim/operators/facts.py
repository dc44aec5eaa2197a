"""Point-in-time joins from facts to the dimension versions valid at their event time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from chronodim.functions.columns import all_not_null, pack_struct, quote
from chronodim.functions.compare import null_safe_change
from chronodim.operators.dedupe import last_per_group, with_hashdiff
from chronodim.operators.joins import (
    as_of_join,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.periods import effective_periods
from chronodim.operators.schema import with_defaults
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec


@dataclass(frozen=True)
class FactSpec:
    """Specification of a fact table that contains a dimension's business key.

    Attributes:
        id: A non-null column that identifies a fact. Redelivered facts are deduplicated.
        time: The fact's event time column.
    """

    id: str
    time: str


def scd2_point_in_time_join(
    facts: DataFrame,
    fact_spec: FactSpec,
    dim: DataFrame,
    spec: DimSpec,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Return one row per fact, with the ``columns`` of the version in effect at its event time.

    Unmatched facts get nulls, or are dropped if ``how`` is ``inner``.
    """
    periods = effective_periods(dim, spec, columns)
    return join_periods(
        facts, fact_spec, periods, spec.keys, columns, how, sized_by=dim
    )


def join_periods(
    facts: DataFrame,
    fact_spec: FactSpec,
    periods: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a point-in-time join against precomputed effective periods."""
    if how not in ("left", "inner"):
        raise ValueError(f"a point-in-time join is 'left' or 'inner', not {how!r}")
    if conflicting_cols := [name for name in columns if name in facts.columns]:
        raise ValueError(f"the facts already have columns {conflicting_cols}")
    sizing_dfs = None if sized_by is None else [sized_by]
    joined = as_of_join(
        facts, {"_period": periods}, keys, fact_spec.time, fact_spec.id, sizing_dfs
    )
    joined = joined.selectExpr("*", f"{_effective_version_expr(fact_spec)} AS _version")
    if how == "inner":
        joined = joined.where("_version IS NOT NULL")
    return joined.selectExpr(
        *map(quote, facts.columns), *(f"_version.{quote(name)}" for name in columns)
    )


def prune_periods(
    facts: DataFrame, fact_spec: FactSpec, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the periods a small batch of facts can match, to avoid shuffling the rest."""
    bounds = facts.groupBy(*keys).agg(
        F.min(fact_spec.time).alias("_from"), F.max(fact_spec.time).alias("_to")
    )
    return (
        lookup_join(periods, broadcast_if_small(bounds), keys, "inner")
        .where("valid_from <= _to AND (valid_to IS NULL OR valid_to > _from)")
        .select(*periods.columns)
    )


def _effective_version_expr(fact_spec: FactSpec) -> str:
    return f"if(_period.valid_to <= {quote(fact_spec.time)}, NULL, _period.version)"


def find_restated_facts(
    facts: DataFrame,
    fact_spec: FactSpec,
    dim: DataFrame,
    log: DataFrame,
    spec: DimSpec,
    column: str,
) -> DataFrame:
    """Return the facts whose ``column`` would change if ``log`` were applied to the dimension.

    Adds two structs: ``booked``, the version in effect, and ``restated``, the latest log row
    between that version's start and the fact's event time.
    """
    valid_from = col(spec.event_time).alias("valid_from")
    changes = log.select(*spec.keys, *spec.tiebreak, column, valid_from)
    histories = {
        "_period": effective_periods(dim, spec, [column]),
        "restated": last_per_group(changes, [*spec.keys, "valid_from"], spec.tiebreak),
    }
    return (
        as_of_join(
            facts,
            histories,
            spec.keys,
            fact_spec.time,
            fact_spec.id,
            sized_by=[dim, changes],
        )
        .selectExpr("*", f"{_effective_version_expr(fact_spec)} AS booked")
        .where("restated.valid_from >= booked.valid_from")
        .where(null_safe_change("booked", "restated", [column]))
        .drop("_period")
    )


def build_inferred_members(
    facts: DataFrame,
    fact_spec: FactSpec,
    dim: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
) -> DataFrame:
    """Build inferred members for facts that precede their key's first version, or have none.

    These placeholder versions have the dimension's columns with null attributes, plus an
    ``early_facts`` count. Each is valid from the key's first fact to its first stored version.
    """
    first_versions = dim.groupBy(*spec.keys).agg(expr("min(valid_from) AS valid_to"))
    valid_facts = facts.where(all_not_null([*spec.keys, fact_spec.time])).select(
        *spec.keys, fact_spec.id, fact_spec.time
    )
    gaps = (
        lookup_join(valid_facts, first_versions, spec.keys)
        .where(f"valid_to IS NULL OR {quote(fact_spec.time)} < valid_to")
        .groupBy(*spec.keys, "valid_to")
        .agg(
            F.min(fact_spec.time).alias("valid_from"),
            count_distinct(fact_spec.id).alias("early_facts"),
        )
        .withColumn("is_current", expr("valid_to IS NULL"))
    )
    members = with_surrogate_keys(gaps, dim, spec.surrogate, spec.keys)
    schema = dim.withColumn("early_facts", lit(0).cast("long")).schema
    return with_hashdiff(
        with_defaults(members, schema, dict.fromkeys(spec.stamps, run_ts)), spec
    )


def find_facts_to_rekey(
    facts: DataFrame,
    fact_spec: FactSpec,
    old_dim: DataFrame,
    new_dim: DataFrame,
    spec: DimSpec,
) -> DataFrame:
    """Return the facts keyed against ``old_dim`` whose surrogate key changes under ``new_dim``.

    Only facts from the first added or changed version of their key onwards are looked up again.
    Each row has the fact's id, keys and time, its ``previous_key`` and its new surrogate key.
    """
    version_cols = [*spec.keys, spec.surrogate, "valid_from", "valid_to"]
    changed = checkpoint_rows(
        union_all([old_dim.select(*version_cols), new_dim.select(*version_cols)])
        .groupBy(*version_cols)
        .count()
        .where("count = 1")
        .groupBy(*spec.keys)
        .agg(expr("min(valid_from) AS _since"))
    )
    changed = broadcast_if_small(changed)
    fact_keys = facts.select(
        fact_spec.id,
        *spec.keys,
        fact_spec.time,
        col(spec.surrogate).alias("previous_key"),
    )
    affected = lookup_join(fact_keys, changed, spec.keys, "inner").where(
        f"{quote(fact_spec.time)} >= _since"
    )
    versions = checkpoint_rows(
        lookup_join(new_dim.select(*version_cols), changed, spec.keys, "left_semi")
    )
    return scd2_point_in_time_join(
        checkpoint_rows(affected.drop("_since")),
        fact_spec,
        versions,
        spec,
        [spec.surrogate],
    ).where(f"{quote(spec.surrogate)} IS DISTINCT FROM previous_key")


def fact_key_audit(
    facts: DataFrame, fact_spec: FactSpec, dim: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return the facts whose surrogate key is not the ``expected_key`` for their event time.

    The ``finding`` says whether the stored key is null (``unkeyed``), is not in the dimension
    (``unknown_key``), belongs to another entity (``wrong_entity``), or refers to a version not
    valid at that time (``outside_window``) or overridden by an overlapping one (``superseded``).
    """
    key = spec.surrogate
    mismatched = (
        scd2_point_in_time_join(
            facts.withColumnRenamed(key, "_held"), fact_spec, dim, spec, [key]
        )
        .withColumnRenamed(key, "expected_key")
        .where("_held IS DISTINCT FROM expected_key")
    )
    version_struct = pack_struct([*spec.keys, "valid_from", "valid_to"])
    versions = dim.select(col(key).alias("_held"), version_struct.alias("_version"))
    same_entity = " AND ".join(
        f"{quote(name)} = _version.{quote(name)}" for name in spec.keys
    )
    finding_sql = f"""CASE
        WHEN _held IS NULL THEN 'unkeyed'
        WHEN _version IS NULL THEN 'unknown_key'
        WHEN ({same_entity}) IS NOT TRUE THEN 'wrong_entity'
        WHEN (_version.valid_from <= {quote(fact_spec.time)}) IS NOT TRUE
            OR _version.valid_to <= {quote(fact_spec.time)} THEN 'outside_window'
        ELSE 'superseded' END"""
    return (
        lookup_join(mismatched, versions, ["_held"])
        .withColumn("finding", expr(finding_sql))
        .withColumnRenamed("_held", key)
        .drop("_version")
    )
