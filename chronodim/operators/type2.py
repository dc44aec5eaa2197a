"""SCD Type 2 by processing time: close a changed key's current version and insert a new one.

A load has two phases. :func:`scd2_changes` compares the source with a narrow summary of the
current rows, and :func:`scd2_apply` then needs only the resulting change set. If the change set is
materialized and small enough to broadcast, the dimension's attributes are never shuffled. Closed
rows bypass the joins.

Sources must have one row per key. The dimension may be inconsistent: current rows are identified
by ``is_current``, and a key may have any number of them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import version_state
from chronodim.functions.time import timestamp_literal
from chronodim.operators.dedupe import with_hashdiff
from chronodim.operators.joins import lookup_join, union_all
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.reads import current_rows, latest_versions
from chronodim.operators.schema import literal, with_defaults
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec


@dataclass(frozen=True)
class Type2Rules:
    """Rules for handling deleted keys and keys with multiple current rows.

    Attributes:
        on_missing: How to handle a current key that is missing from the source. All options except
            ``ignore`` require a full snapshot. ``close`` expires its versions, ``flag`` also sets
            ``is_deleted`` on them, and ``tombstone`` supersedes them with a current tombstone row.
        tombstone: The tracked column values that identify a tombstone row.
        keep_matching: If a key has conflicting current rows, keep those that match the source
            open instead of closing them all and inserting a new version.
        correct_in_place: If a change occurs exactly at the current version's ``valid_from``,
            update that version in place instead of leaving a zero-length validity interval.
    """

    on_missing: Literal["ignore", "close", "flag", "tombstone"] = "ignore"
    tombstone: Mapping[str, object] = field(default_factory=dict)
    keep_matching: bool = False
    correct_in_place: bool = False

    def __post_init__(self) -> None:
        if self.on_missing not in ("ignore", "close", "flag", "tombstone"):
            raise ValueError(f"unknown on_missing rule {self.on_missing!r}")
        if bool(self.tombstone) != (self.on_missing == "tombstone"):
            raise ValueError("on_missing='tombstone' and tombstone values go together")


IGNORE_MISSING = Type2Rules()
CLOSE_MISSING = Type2Rules(on_missing="close")
FLAG_MISSING = Type2Rules(on_missing="flag")
KEEP_MATCHING = Type2Rules(keep_matching=True)


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    rules: Type2Rules = IGNORE_MISSING,
) -> DataFrame:
    """Merge ``source`` at ``run_ts`` and return the full updated dimension.

    The change set is computed eagerly and checkpointed, as it is read both to close and to open
    versions.
    """
    changes_df = checkpoint_rows(scd2_changes(dim, source, spec, rules))
    if changes_df.isEmpty():
        # limit(0) lets the optimizer eliminate the joins and avoid shuffling the current rows.
        changes_df = changes_df.limit(0)
    return overwrite_history(
        scd2_apply(dim, changes_df, spec, run_ts, rules), source, spec
    )


def scd2_changes(
    dim: DataFrame, source: DataFrame, spec: DimSpec, rules: Type2Rules = IGNORE_MISSING
) -> DataFrame:
    """Return one row per affected key, with its source values, hash and ``change_type``.

    A key is ``new`` if it has no current row and ``changed`` if any current row differs. If the
    rules close keys absent from the source, they are labelled ``missing`` and have null values.
    """
    if rules.on_missing == "tombstone":
        source = union_all(
            [source, _build_tombstones(dim, source, spec, rules.tombstone)]
        )
    state = version_state(dim, spec)
    current_state_df = (
        current_rows(dim)
        .groupBy(*spec.keys)
        .agg(F.min(state).alias("_least"), F.max(state).alias("_greatest"))
    )
    join_type = "full" if rules.on_missing in ("close", "flag") else "left"
    joined_df = source.withColumn("_in_source", lit(True)).join(
        current_state_df, list(spec.keys), join_type
    )
    # Hashes do not compress, so compute the source hash after the shuffle.
    incoming_df = with_hashdiff(joined_df, spec)
    if spec.hashing:
        incoming_df = incoming_df.withColumn(
            "hashdiff", expr("if(_in_source, hashdiff, NULL)")
        )
    change_type = expr("""CASE WHEN _in_source IS NULL THEN 'missing'
                WHEN _least IS NULL THEN 'new'
                WHEN _least != _state OR _greatest != _state THEN 'changed' END""")
    return (
        incoming_df.withColumn("_state", version_state(incoming_df, spec))
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .drop("_in_source", "_state", "_least", "_greatest")
    )


def scd2_apply(
    dim: DataFrame,
    changes_df: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    rules: Type2Rules = IGNORE_MISSING,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Apply ``changes_df`` to the dimension, closing old versions and inserting new ones.

    If closed rows are stored separately from ``dim``, pass their surrogate keys (or just the
    maximum) as ``archive`` to prevent key reuse.
    """
    if rules.on_missing == "flag":
        dim = _with_delete_flag(dim)
    existing_df = dim if archive is None else union_all([dim, archive])
    if rules.correct_in_place:
        dim, changes_df = _correct_in_place(dim, changes_df, spec, run_ts)
    inserts_df = with_surrogate_keys(
        _versions_to_open(dim, changes_df, spec, rules),
        existing_df,
        spec.surrogate,
        spec.keys,
    )
    defaults = {"is_current": True, "is_deleted": False}
    defaults |= dict.fromkeys(["valid_from", *spec.stamps], run_ts)
    return (
        dim.where("NOT is_current")
        .unionByName(
            _expire_versions(current_rows(dim), changes_df, spec, run_ts, rules)
        )
        .unionByName(with_defaults(inserts_df, dim.schema, defaults))
    )


def _correct_in_place(
    dim: DataFrame, changes_df: DataFrame, spec: DimSpec, run_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Update current versions starting at ``run_ts``; return the dimension and remaining changes."""
    starts_at_run_ts = f"is_current AND valid_from = {timestamp_literal(run_ts)}"
    corrections_df = (
        changes_df.where("change_type = 'changed'")
        .join(
            dim.where(starts_at_run_ts).select(*spec.keys), list(spec.keys), "left_semi"
        )
        .select(*spec.keys, pack_struct(spec.version_values).alias("_source"))
    )
    assignments = {
        c: expr(
            f"if({starts_at_run_ts} AND _source IS NOT NULL, _source.{quote(c)}, {quote(c)})"
        )
        for c in spec.version_values
    }
    return (
        lookup_join(dim, corrections_df, spec.keys)
        .withColumns(assignments)
        .drop("_source"),
        lookup_join(changes_df, corrections_df, spec.keys, "left_anti"),
    )


def _expire_versions(
    current_df: DataFrame,
    changes_df: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    rules: Type2Rules,
) -> DataFrame:
    """Return all of ``current_df``, closing rows superseded by ``changes_df`` at ``run_ts``."""
    change_lookup_df = changes_df.select(
        *spec.keys,
        col("change_type").alias("_change"),
        version_state(changes_df, spec).alias("_state"),
    )
    should_close = expr("_change IS NOT NULL")
    if rules.keep_matching:
        should_close &= expr("_change = 'missing'") | (
            col("_state") != version_state(current_df, spec)
        )
    marked_df = lookup_join(current_df, change_lookup_df, spec.keys).withColumn(
        "_closes", should_close
    )
    return _close_marked_rows(marked_df, run_ts, rules).drop("_change", "_state")


def _versions_to_open(
    dim: DataFrame, changes_df: DataFrame, spec: DimSpec, rules: Type2Rules
) -> DataFrame:
    """Return the keys and values of the new versions to insert for ``changes_df``."""
    inserts_df = changes_df.where("change_type != 'missing'").select(
        *spec.keys, *spec.version_values
    )
    if not rules.keep_matching:
        return inserts_df
    new_state_df, current_state_df = (
        df.select(*spec.keys, version_state(df, spec).alias("_state"))
        for df in (inserts_df, current_rows(dim))
    )
    matched_keys_df = (
        current_state_df.join(new_state_df, new_state_df.columns, "left_semi")
        .select(*spec.keys)
        .distinct()
    )
    return inserts_df.join(matched_keys_df, list(spec.keys), "left_anti")


def scd2_soft_delete(
    dim: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    run_ts: datetime,
    flag: bool = False,
) -> DataFrame:
    """Close the current rows of keys missing from a full snapshot, leaving other rows unchanged.

    If ``flag`` is true, also set ``is_deleted`` on those rows, adding the column if needed.
    """
    dim = _with_delete_flag(dim) if flag else dim
    # Use a plain equi-join with no aggregation to avoid shuffling a bucketed dimension.
    matched_df, missing_df = (
        current_rows(dim)
        .join(source.select(*spec.keys), list(spec.keys), join_type)
        .select(*dim.columns)
        for join_type in ("left_semi", "left_anti")
    )
    marked_df = missing_df.withColumns(
        {"_closes": lit(True), "_change": lit("missing")}
    )
    closed_df = _close_marked_rows(
        marked_df, run_ts, FLAG_MISSING if flag else CLOSE_MISSING
    ).drop("_change")
    return union_all([dim.where("NOT is_current"), matched_df, closed_df])


def overwrite_history(dim: DataFrame, source: DataFrame, spec: DimSpec) -> DataFrame:
    """Copy the ``overwritten`` columns from the source into every version of each matching key."""
    if not spec.overwritten:
        return dim
    corrections_df = source.select(
        *spec.keys, pack_struct(spec.overwritten).alias("_source")
    )
    assignments = {
        name: expr(f"if(_source IS NULL, {quote(name)}, _source.{quote(name)})")
        for name in spec.overwritten
    }
    return (
        lookup_join(dim, corrections_df, spec.keys)
        .withColumns(assignments)
        .drop("_source")
    )


def _close_marked_rows(
    marked_df: DataFrame, run_ts: datetime, rules: Type2Rules
) -> DataFrame:
    assignments = {
        "valid_to": expr(f"if(_closes, {timestamp_literal(run_ts)}, valid_to)"),
        "is_current": expr("NOT _closes"),
    }
    if rules.on_missing == "flag":
        assignments["is_deleted"] = expr(
            "is_deleted OR (_closes AND _change = 'missing')"
        )
    return marked_df.withColumns(assignments).drop("_closes")


def _with_delete_flag(dim: DataFrame) -> DataFrame:
    return (
        dim if "is_deleted" in dim.columns else dim.withColumn("is_deleted", lit(False))
    )


def _build_tombstones(
    dim: DataFrame,
    source: DataFrame,
    spec: DimSpec,
    tombstone_values: Mapping[str, object],
) -> DataFrame:
    """Build source rows from each missing key's latest version, with ``tombstone_values`` set."""
    if untracked_cols := [
        name for name in tombstone_values if name not in spec.tracked
    ]:
        raise ValueError(
            f"tombstone values must be set in tracked columns: {untracked_cols}"
        )
    missing_df = lookup_join(
        current_rows(dim), source.select(*spec.keys), spec.keys, "left_anti"
    )
    assignments = {name: literal(value) for name, value in tombstone_values.items()}
    needs_tombstone = lit(False)
    for name, value in assignments.items():
        needs_tombstone |= ~col(name).eqNullSafe(value)
    latest_df = latest_versions(missing_df, spec, spec.attributes)
    return (
        latest_df.where(needs_tombstone)
        .withColumns(assignments)
        .select(*spec.keys, *spec.attributes)
    )
