"""Type 2 table maintenance: repair, rollback, rehashing and rollup to a coarser grain."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import comparable_struct
from chronodim.functions.hashing import hashdiff
from chronodim.functions.time import HAS_DURATION, timestamp_literal
from chronodim.operators.dedupe import with_hashdiff
from chronodim.operators.reads import version_timeline
from chronodim.operators.timeline import (
    Lead,
    Lag,
    RunningCount,
    Timeline,
    last_per_timestamp,
)
from chronodim.spec import DimSpec, HashEncoding


def scd2_repair(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """Repair validity windows, current flags and hashes, preserving gaps. This is idempotent.

    Empty and inverted windows are dropped. Among versions with the same start, the latest is kept.
    Overlapping windows are truncated at the next version's start, and adjacent versions with equal
    values are merged under the first one's surrogate key.
    """
    versions = dim.where(HAS_DURATION).drop("hashdiff", "is_current")
    timeline = last_per_timestamp(versions, spec.keys, "valid_from", spec.surrogates)
    spells = _number_spells(timeline.scan(_next_start=Lead("valid_from")), spec.tracked)
    payload = pack_struct(
        name for name in versions.columns if name not in (*spec.keys, "valid_to")
    )
    merged = (
        spells.groupBy(*spec.keys, "spell_no")
        .agg(
            min_by(payload, "valid_from").alias("_first"),
            expr("max_by(least(valid_to, _next_start), valid_from) AS valid_to"),
        )
        .select(
            *spec.keys, "_first.*", "valid_to", expr("valid_to IS NULL AS is_current")
        )
    )
    return with_hashdiff(merged, spec).select(*dim.columns)


def scd2_spells(dim: DataFrame, spec: DimSpec, columns: Sequence[str]) -> DataFrame:
    """Collapse history into spells: contiguous periods in which ``columns`` are unchanged.

    Each spell has ``spell_no``, ``spell_from``, ``spell_to`` and a ``versions`` count.
    """
    versions = dim.where(HAS_DURATION).select(
        *spec.keys, *spec.version_order, "valid_to", *columns
    )
    return (
        _number_spells(version_timeline(versions, spec), columns)
        .groupBy(*spec.keys, "spell_no", *columns)
        .agg(
            expr("min(valid_from) AS spell_from"),
            max_by("valid_to", pack_struct(spec.version_order)).alias("spell_to"),
            expr("count(*) AS versions"),
        )
    )


def _number_spells(timeline: Timeline, columns: Sequence[str]) -> DataFrame:
    """Add ``spell_no``, which increments after a gap or a change in ``columns`` (gaps and islands)."""
    state = comparable_struct(timeline.rows, columns)
    is_new_spell = ~state.eqNullSafe(col("_before.state")) | expr(
        "valid_from > _before.valid_to"
    )
    return (
        timeline.scan(_before=Lag(struct(state.alias("state"), "valid_to")))
        .scan(spell_no=RunningCount(is_new_spell))
        .rows
    )


def scd2_rollback(dim: DataFrame, spec: DimSpec, to_ts: datetime) -> DataFrame:
    """Undo all loads after ``to_ts``: remove the rows they created and reopen those they closed."""
    should_reopen = f"valid_to > {timestamp_literal(to_ts)}"
    reopened_values = {"valid_to": "NULL", "is_current": "true", "is_deleted": "false"}
    return dim.where(
        f"{quote(spec.loaded_at or 'valid_from')} <= {timestamp_literal(to_ts)}"
    ).withColumns(
        {
            name: expr(f"if({should_reopen}, {value}, {name})")
            for name, value in reopened_values.items()
            if name in dim.columns
        }
    )


def scd2_rehash(dim: DataFrame, spec: DimSpec, encoding: HashEncoding) -> DataFrame:
    """Recompute ``hashdiff`` after a change to the hash encoding or the tracked columns.

    Run this before the first load with the new spec, or that load creates a version for every key.
    """
    return dim.withColumn("hashdiff", hashdiff(spec.tracked, encoding, dim.schema))


def rehash_report(dim: DataFrame, spec: DimSpec, encoding: HashEncoding) -> DataFrame:
    """Report each version's stored hash, whether it matches the data, and its hash in ``encoding``."""
    expected_hash = hashdiff(spec.tracked, spec.hashing, dim.schema)
    return dim.select(
        *(spec.surrogates or ["valid_from"]),
        *spec.keys,
        col("hashdiff").alias("old_hashdiff"),
        col("hashdiff").eqNullSafe(expected_hash).alias("old_hash_valid"),
        hashdiff(spec.tracked, encoding, dim.schema).alias("new_hashdiff"),
    )
