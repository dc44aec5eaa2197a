"""Steps that load a single dimension, for each SCD type.

``repeats`` controls how duplicate source keys are handled: ``refuse`` fails before writing,
``newest`` keeps the latest row per key, and ``none`` assumes keys are unique without checking.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from chronodim.functions.compare import ChangeTest, null_safe_change
from chronodim.operators import type1, type2, type3, type4
from chronodim.operators.constraints import require_primary_key
from chronodim.operators.dedupe import latest_per_key
from chronodim.operators.joins import union_all
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.type2 import IGNORE_MISSING, Type2Rules
from chronodim.sources.parts import PartitionSpec
from chronodim.sources.store import Run, StoreSnapshot
from chronodim.spec import DimSpec

DuplicatePolicy = Literal["refuse", "newest", "none"]


def ensure_unique_keys(
    source: DataFrame, spec: DimSpec, repeats: DuplicatePolicy
) -> DataFrame:
    """Apply the duplicate policy to the source, since loaders require unique, non-null keys."""
    if repeats == "newest":
        return latest_per_key(source, spec)
    if repeats != "none":
        require_primary_key(source, spec.keys)
    return source


def stage_table(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table's data and schema with ``df``, then read it back."""
    run.drop(table)
    return run.replace(table, df)


def load_type1(
    run: Run,
    table: str,
    source: DataFrame,
    spec: DimSpec,
    *,
    changed: ChangeTest = null_safe_change,
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Merge a snapshot into a Type 1 table."""
    source = ensure_unique_keys(source, spec, repeats)
    run.replace(table, type1.scd1_merge(run.read(table), source, spec, run.at, changed))


def upsert_type1(
    run: Run,
    table: str,
    delta: DataFrame,
    spec: DimSpec,
    *,
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Upsert a small delta into a large Type 1 table. ``<table>_changes`` lists the upserts."""
    dim = run.read(table)
    delta = ensure_unique_keys(delta, spec, repeats)
    upserts = stage_table(
        run, f"{table}_changes", type1.scd1_upserts(dim, delta, spec, run.at)
    )
    run.replace(table, type1.replace_rows(dim, upserts, spec))


def load_type2(
    run: Run,
    table: str,
    source: DataFrame,
    spec: DimSpec,
    rules: Type2Rules = IGNORE_MISSING,
    *,
    repeats: DuplicatePolicy = "refuse",
    spared: DataFrame | None = None,
) -> None:
    """Load a Type 2 table. ``<table>_changes`` stores the applied change set.

    Staging the change set lets Spark determine its size and broadcast it if it is small. Keys in
    ``spared`` are left unchanged, even if they are missing from the source.
    """
    dim = run.read(table)
    source = ensure_unique_keys(source, spec, repeats)
    changes = type2.scd2_changes(dim, source, spec, rules)
    if spared is not None:
        changes = changes.join(spared, list(spec.keys), "left_anti")
    changes = stage_table(run, f"{table}_changes", changes)
    merged_df = type2.scd2_apply(dim, changes, spec, run.at, rules)
    _allow_delete_flag(run, table, rules)
    run.replace(table, type2.overwrite_history(merged_df, source, spec))


def load_split_type2(
    run: Run,
    current_table: str,
    closed_table: str,
    source: DataFrame,
    spec: DimSpec,
    rules: Type2Rules = IGNORE_MISSING,
    *,
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Load a Type 2 dimension that stores current and closed rows in separate tables.

    Existing history is neither read nor rewritten, so cost scales only with the number of keys.
    ``current_table`` may start as a full dimension; the first load archives its closed rows.
    """
    if spec.overwritten:
        raise ValueError(
            "overwritten columns need closed rows rewritten; use load_type2"
        )
    current_df = run.read(current_table)
    source = ensure_unique_keys(source, spec, repeats)
    archived_keys = _read_archived_keys(run, closed_table, spec)
    changes = type2.scd2_changes(current_df, source, spec, rules)
    changes = stage_table(run, f"{current_table}_changes", changes)
    merged_df = type2.scd2_apply(
        current_df, changes, spec, run.at, rules, archived_keys
    )
    _allow_delete_flag(run, current_table, rules)
    store_split_type2(run, current_table, closed_table, merged_df, spec)


def store_split_type2(
    run: Run, current_table: str, closed_table: str, versions: DataFrame, spec: DimSpec
) -> None:
    """Overwrite ``current_table`` with current versions; append closed ones to ``closed_table``."""
    existing_keys = _read_archived_keys(run, closed_table, spec)
    run.replace_and_archive(
        current_table, closed_table, versions, done=~versions.is_current
    )
    if spec.surrogate:
        run.note_highest(closed_table, spec.surrogate, existing_keys)


def _read_archived_keys(run: Run, closed_table: str, spec: DimSpec) -> DataFrame | None:
    has_keys = spec.surrogate and closed_table in run
    return run.read_keys(closed_table, spec.surrogate) if has_keys else None


def _allow_delete_flag(run: Run, table: str, rules: Type2Rules) -> None:
    """Let the first soft-delete load add ``is_deleted`` without failing on schema drift."""
    if rules.on_missing == "flag" and "is_deleted" not in run.schema(table).names:
        run.drop(table)


def read_split_type2(
    snapshot: StoreSnapshot, current_table: str, closed_table: str
) -> DataFrame:
    """Union the current and closed rows of a dimension maintained by :func:`load_split_type2`."""
    table_names = [name for name in (current_table, closed_table) if name in snapshot]
    return union_all([snapshot.read(name) for name in table_names])


def load_type3(
    run: Run,
    table: str,
    source: DataFrame,
    spec: DimSpec,
    *,
    shift: type3.ShiftPolicy = "own_change",
    repeats: DuplicatePolicy = "refuse",
) -> None:
    """Merge a snapshot into a Type 3 table."""
    source = ensure_unique_keys(source, spec, repeats)
    run.replace(table, type3.scd3_merge(run.read(table), source, spec, run.at, shift))


def load_type4(
    run: Run,
    current_table: str,
    history_table: str,
    source: DataFrame,
    spec: DimSpec,
    *,
    repeats: DuplicatePolicy = "refuse",
    parts: PartitionSpec | None = None,
) -> None:
    """Append the values a snapshot replaces to the history table, then overwrite the current table.

    With ``parts`` from :meth:`PartitionSpec.by_key`, a key's history can be read from one bucket.
    """
    source = ensure_unique_keys(source, spec, repeats)
    if repeats == "newest":
        source = stage_table(run, f"{current_table}_source", source)
    append_history(run, current_table, history_table, source, spec, parts)
    run.replace(
        current_table, type1.scd1_merge(run.read(current_table), source, spec, run.at)
    )


def append_history(
    run: Run,
    current_table: str,
    history_table: str,
    source: DataFrame,
    spec: DimSpec,
    parts: PartitionSpec | None = None,
) -> None:
    """Append replaced values to history for :func:`load_type4`. Source keys must be unique."""
    history_df = type4.scd4_history_log(run.read(current_table), source, spec, run.at)
    append_with_surrogate_keys(
        run, history_table, history_df, "history_key", spec.keys, parts
    )


def append_with_surrogate_keys(
    run: Run,
    table: str,
    df: DataFrame,
    key_col: str,
    unique_cols: Sequence[str],
    parts: PartitionSpec | None = None,
) -> None:
    """Append rows unique on ``unique_cols``, with ``key_col`` values above the table's maximum."""
    existing_keys = run.read_keys(table, key_col)
    run.append(
        table, with_surrogate_keys(df, existing_keys, key_col, unique_cols), parts
    )
    run.note_highest(table, key_col, existing_keys)
