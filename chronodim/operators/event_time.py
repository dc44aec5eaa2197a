"""Event-time SCD Type 2 loads from snapshots with one row per key.

A version starts at its row's event time and is identified by its key and ``valid_from``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from chronodim.functions.columns import explode_rows_sql, pack_struct, quote
from chronodim.functions.compare import version_state
from chronodim.operators.dedupe import with_hashdiff
from chronodim.operators.joins import lookup_join
from chronodim.operators.reads import current_rows, latest_versions
from chronodim.spec import DimSpec


def scd2_initial_load(source: DataFrame, spec: DimSpec) -> DataFrame:
    """Convert each source row to an open version that starts at its event time."""
    return with_hashdiff(source, spec).selectExpr(
        *map(quote, [*spec.keys, *spec.version_values]),
        f"{quote(spec.event_time)} AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
        "true AS is_current",
    )


def scd2_incremental_delta(
    dim: DataFrame, source: DataFrame, spec: DimSpec
) -> DataFrame:
    """Return the upserts for a forward-only load: new versions and the versions they close.

    A change whose event time equals the current version's start updates it in place. Earlier
    changes are ignored; use :func:`scd2_slot_delta` to apply such late-arriving rows too.
    """
    latest = latest_versions(
        current_rows(dim), spec, [*spec.version_values, "valid_to"]
    )
    changed = (
        _packed(scd2_initial_load(source, spec), spec, "_new")
        .join(_packed(latest, spec, "_old"), list(spec.keys), "left")
        .where(
            "_old IS NULL OR (_new.state != _old.state AND _new.valid_from >= _old.valid_from)"
        )
    )
    delta = changed.selectExpr(
        *map(quote, spec.keys),
        explode_rows_sql(
            ("_version", "valid_to"),
            ("_new", "NULL"),
            ("if(_old.valid_from < _new.valid_from, _old, NULL)", "_new.valid_from"),
        ),
    )
    return _unpack_versions(delta, spec)


def scd2_slot_delta(dim: DataFrame, source: DataFrame, spec: DimSpec) -> DataFrame:
    """Return the upserts and deletes that merge each source row into history at its event time.

    ``dim`` must have no gaps or identical adjacent versions; the delta preserves both invariants.
    A row that matches the state at its event time is a no-op. Any other row starts a version,
    replacing one with the same start and merging with an identical adjacent one, so it affects
    at most three versions. Versions to delete have ``removed`` set.
    """
    incoming = _packed(scd2_initial_load(source, spec), spec, "_new")
    event_times = incoming.select(*spec.keys, expr("_new.valid_from AS _at"))
    adjacent_versions = (
        lookup_join(_packed(dim, spec, "_old"), event_times, spec.keys, "inner")
        .where("_old.valid_to IS NULL OR _old.valid_to >= _at")
        .groupBy(*spec.keys)
        .agg(
            expr(
                "max_by(_old, if(_old.valid_from < _at, _old.valid_from, NULL)) AS _before"
            ),
            expr("max(if(_old.valid_from = _at, _old.state, NULL)) AS _replaced_state"),
            expr(
                "min_by(_old, if(_old.valid_from > _at, _old.valid_from, NULL)) AS _after"
            ),
        )
    )
    changed = (
        incoming.join(adjacent_versions, list(spec.keys), "left")
        .where("_new.state IS DISTINCT FROM coalesce(_replaced_state, _before.state)")
        .selectExpr(
            "*",
            "_new.state <=> _before.state AS _joins_before",
            "_new.state <=> _after.state AS _joins_after",
            "if(_joins_after, _after.valid_to, _after.valid_from) AS _end",
        )
    )
    delta = changed.selectExpr(
        *map(quote, spec.keys),
        explode_rows_sql(
            ("_version", "valid_to", "removed"),
            ("_before", "if(_joins_before, _end, _new.valid_from)", "false"),
            ("_new", "_end", "_joins_before"),
            ("if(_joins_after, _after, NULL)", "_end", "true"),
        ),
    )
    return _unpack_versions(delta, spec, "removed")


def _packed(versions: DataFrame, spec: DimSpec, alias: str) -> DataFrame:
    version_struct = struct(
        version_state(versions, spec).alias("state"),
        pack_struct(spec.version_values).alias("content"),
        "valid_from",
        "valid_to",
    )
    return versions.select(*spec.keys, version_struct.alias(alias))


def _unpack_versions(delta: DataFrame, spec: DimSpec, *extra_cols: str) -> DataFrame:
    return delta.where("_version IS NOT NULL").selectExpr(
        *map(quote, spec.keys),
        "_version.content.*",
        "_version.valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *extra_cols,
    )
