"""Data quality checks for dimension tables and the loads that maintain them.

Each check returns its findings as a DataFrame; pass that to
:func:`~chronodim.operators.constraints.refuse` to raise them as an error.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, when

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import (
    changed_columns,
    comparable_struct,
    loose_change,
    null_safe_change,
    version_state,
)
from chronodim.functions.hashing import fingerprint, hashdiff
from chronodim.functions.time import HAS_DURATION, WINDOW_END
from chronodim.operators.joins import union_all
from chronodim.operators.reads import current_rows, latest_versions, version_timeline
from chronodim.operators.timeline import PrecedingMax, Lag
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec


def count_versions(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """Count versions per key, plus a grand total row with null keys, even for an empty table."""
    agg_exprs = [
        expr("count(*) AS versions"),
        expr("count_if(is_current) AS current_versions"),
        expr("min(valid_from) AS first_valid_from"),
        expr("max(valid_from) AS last_valid_from"),
    ]
    return union_all([dim.groupBy(*spec.keys).agg(*agg_exprs), dim.agg(*agg_exprs)])


def check_multiple_current(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """Return keys with more than one current row, with the count in ``current_rows``."""
    counts = current_rows(dim).groupBy(*spec.keys).agg(expr("count(*) AS current_rows"))
    return counts.where("current_rows > 1")


def check_exactly_one_current(
    dim: DataFrame, source: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return keys with ``multiple_current`` rows and source keys with ``no_current`` row."""
    tagged_keys = union_all(
        [
            current_rows(dim).select(*spec.keys, expr("false AS in_source")),
            source.select(*spec.keys, expr("true AS in_source")),
        ]
    )
    return (
        tagged_keys.groupBy(*spec.keys)
        .agg(
            expr("any(in_source) AS in_source"),
            expr("count_if(!in_source) AS current_rows"),
        )
        .where("current_rows != 1")
        .withColumn(
            "violation", expr("if(current_rows = 0, 'no_current', 'multiple_current')")
        )
    )


def scd2_window_audit(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """Audit SCD2 validity windows, returning one row per version and ``finding``.

    Each version is checked individually for ``flag_mismatch`` and ``empty_window``. Comparing it
    with its key's earlier non-empty windows detects ``overlap``, ``gap`` (also caused by deletes)
    and ``redundant`` (contiguous with the previous version and unchanged).
    """
    id_cols = [*spec.keys, *spec.version_order]

    def apply_checks(df: DataFrame, **conditions: str) -> DataFrame:
        labels = ", ".join(
            f"if({cond}, '{name}', NULL)" for name, cond in conditions.items()
        )
        exploded = df.selectExpr(
            *map(quote, id_cols), f"explode(array({labels})) AS finding"
        )
        return exploded.where("finding IS NOT NULL")

    non_empty_versions = dim.where(HAS_DURATION).select(
        *id_cols, "valid_to", version_state(dim, spec).alias("_state")
    )
    timeline = version_timeline(non_empty_versions, spec).scan(
        _reach=PrecedingMax(WINDOW_END), _before=Lag("struct(valid_to, _state)")
    )
    row_findings = apply_checks(
        dim,
        flag_mismatch="is_current != (valid_to IS NULL)",
        empty_window="valid_to <= valid_from",
    )
    sequence_findings = apply_checks(
        timeline.rows,
        overlap="valid_from < _reach",
        gap="valid_from > _reach",
        redundant="_before.valid_to = valid_from AND _before._state = _state",
    )
    return row_findings.unionByName(sequence_findings)


def reconcile(
    dim: DataFrame, spec: DimSpec, table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return mismatches between a one-row-per-key table and the current rows of SCD2 ``dim``.

    The ``finding`` is ``missing`` (absent from ``table``), ``not_current`` (no current row in
    ``dim``) or ``differs`` (mismatched columns are listed in ``differing_columns``).
    """
    expected = latest_versions(current_rows(dim), spec, columns)
    joined = expected.select(*spec.keys, pack_struct(columns).alias("_expected")).join(
        table.select(*spec.keys, pack_struct(columns).alias("_found")),
        list(spec.keys),
        "full",
    )
    diff_expr = when(expr("_expected IS NULL OR _found IS NULL"), array()).otherwise(
        changed_columns("_expected", "_found", columns, dim.schema)
    )
    finding_sql = """CASE WHEN _found IS NULL THEN 'missing'
                      WHEN _expected IS NULL THEN 'not_current'
                      WHEN size(differing_columns) > 0 THEN 'differs' END"""
    return (
        joined.withColumn("differing_columns", diff_expr)
        .selectExpr(
            *map(quote, spec.keys), f"{finding_sql} AS finding", "differing_columns"
        )
        .where("finding IS NOT NULL")
    )


def compare_change_detection(
    dim: DataFrame, source: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return keys where null-safe, loose and plain-hash change detection disagree."""

    def pack_and_hash(df: DataFrame, alias: str) -> DataFrame:
        digest = hashdiff(spec.tracked).alias(f"{alias}_hash")
        return df.select(*spec.keys, pack_struct(spec.tracked).alias(alias), digest)

    results = (
        pack_and_hash(dim, "_old")
        .join(pack_and_hash(source, "_new"), list(spec.keys))
        .select(
            *spec.keys,
            null_safe_change("_old", "_new", spec.tracked, dim.schema).alias(
                "null_safe_changed"
            ),
            loose_change("_old", "_new", spec.tracked, dim.schema).alias(
                "loose_changed"
            ),
            expr("_old_hash != _new_hash AS hash_changed"),
        )
    )
    return results.where(
        "null_safe_changed != loose_changed OR null_safe_changed != hash_changed"
    )


def check_idempotent(
    load_fn: Callable[[DataFrame, datetime], DataFrame],
    dim: DataFrame,
    first_run_ts: datetime,
    second_run_ts: datetime,
) -> DataFrame:
    """Run ``load_fn`` twice, compare the results row by row and return one summary row.

    ``load_fn`` takes a dimension and a load time, and applies the same source each time. Full rows
    are compared, including audit timestamps and duplicates, but only fingerprints are shuffled.
    """
    first_run = checkpoint_rows(load_fn(dim, first_run_ts))
    second_run = load_fn(first_run, second_run_ts)
    row_struct = comparable_struct(first_run, first_run.columns).alias("row")
    combined = union_all(
        [
            first_run.select(row_struct, expr("true AS in_first")),
            second_run.select(row_struct, expr("false AS in_first")),
        ]
    )
    return (
        combined.groupBy(*fingerprint("row", combined.schema["row"].dataType))
        .agg(
            expr("count_if(in_first) AS firsts"), expr("count_if(!in_first) AS seconds")
        )
        .selectExpr(
            "coalesce(sum(firsts), 0) AS rows_after_first",
            "coalesce(sum(seconds), 0) AS rows_after_second",
            "coalesce(sum(greatest(seconds - firsts, 0)), 0) AS rows_changed",
        )
        .selectExpr(
            "*",
            "rows_after_first = rows_after_second AND rows_changed = 0 AS idempotent",
        )
    )
