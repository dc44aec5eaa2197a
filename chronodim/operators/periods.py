"""Resolve the effective version over time, even when stored validity windows overlap.

At any timestamp, the effective version is the one with the latest start whose window contains it.
Resolving this once on the dimension side ensures that no fact or report date matches multiple rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.time import END_OF_TIME, HAS_DURATION, WINDOW_END
from chronodim.operators.reads import version_timeline
from chronodim.operators.timeline import (
    Lead,
    PrecedingMax,
    PartitionMax,
    RunningCount,
    Timeline,
)
from chronodim.spec import DimSpec


def effective_periods(
    dim: DataFrame, spec: DimSpec, columns: Sequence[str]
) -> DataFrame:
    """Compute disjoint, non-empty periods per key, each with its effective ``version``.

    Returns the keys, the period as ``valid_from`` and ``valid_to``, and ``version``: a struct of
    ``columns`` and the version's own start and surrogate key. In a well-formed table, the periods
    equal the stored validity windows.
    """
    version = pack_struct(dict.fromkeys([*spec.version_order, *columns]))
    versions = dim.where(HAS_DURATION).select(
        *spec.keys,
        *spec.version_order,
        expr(f"{WINDOW_END} AS _end"),
        version.alias("version"),
    )
    timeline = version_timeline(versions, spec).scan(
        _next=Lead("struct(valid_from, _end)"), _reach=PrecedingMax("_end")
    )
    truncated_periods = timeline.rows.select(
        *spec.keys,
        "valid_from",
        expr("least(_end, _next.valid_from) AS valid_to"),
        "version",
    ).where("valid_from < valid_to")
    periods = truncated_periods.unionByName(_resumed_periods(timeline, spec))
    return periods.withColumn("valid_to", expr(f"nullif(valid_to, {END_OF_TIME})"))


def _resumed_periods(timeline: Timeline, spec: DimSpec) -> DataFrame:
    """Return the periods in which an older version is effective again after a newer one ends.

    This requires a gap (``_is_hole``) between one version's end and the next one's start, and an
    enclosing version that ends after its successor. Well-formed tables have no such rows, so there
    is nothing further to process.

    Joining gaps to enclosing versions could be quadratic, so they are matched with a segment tree.
    Their boundaries split a key's timeline into numbered segments. Each version is stored in the
    few nodes (aligned blocks of 2 ** level segments) that exactly cover its window. Each segment in
    a gap probes the one node per level that contains it and takes the latest version found.
    """
    keys = list(spec.keys)
    segments = _number_boundaries(timeline, spec)
    nodes = (
        segments.selectExpr(
            "*", "explode(sequence(0, length(bin(_last_step)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(_step - 1, _level) + 1 AS _first",
            "shiftright(_last_step, _level) AS _beyond",
        )
        .selectExpr(
            "*",
            """stack(3,
                true,  if(NOT _is_hole AND _first < _beyond AND _first % 2 = 1, _first, NULL),
                true,  if(NOT _is_hole AND _first < _beyond AND _beyond % 2 = 1, _beyond - 1, NULL),
                false, if(_in_hole, shiftright(_step, _level), NULL)
            ) AS (_claims, _block)""",
        )
        .where("_block IS NOT NULL")
        .selectExpr(
            *map(quote, keys),
            *("_level", "_block", "_step", "_claims", "_at", "_until"),
            "if(_claims, version, NULL) AS _claim",
        )
    )
    return (
        timeline.regroup(nodes, [*keys, "_level", "_block"], ["_step", "_claims"])
        .scan(_newest=PartitionMax("_claim"))
        .rows.where("NOT _claims AND _newest IS NOT NULL")
        .groupBy(*keys, expr("_at AS valid_from"), expr("_until AS valid_to"))
        .agg(expr("max(_newest) AS version"))
    )


def _number_boundaries(timeline: Timeline, spec: DimSpec) -> DataFrame:
    """Number the boundaries of gaps and enclosing versions. Each starts a segment ``[_at, _until)``."""
    next_start = f"coalesce(_next.valid_from, {END_OF_TIME})"
    is_gap = f"(_end < {next_start} AND _end < _reach) IS TRUE"
    boundaries = (
        timeline.rows.selectExpr("*", f"{is_gap} AS _is_hole")
        .where("_is_hole OR _end > _next._end")
        .selectExpr(
            *map(quote, [*spec.keys, *spec.version_order]),
            "version",
            "_is_hole",
            f"""posexplode(if(_is_hole, array(_end, {next_start}), array(valid_from, _end)))
                AS (_edge, _at)""",
        )
    )
    version_window = Window.partitionBy(*spec.keys, *spec.version_order)
    return (
        timeline.regroup(boundaries, spec.keys, ["_at", *spec.version_order])
        .scan(
            _step=RunningCount(),
            _until=Lead("_at"),
            _holes_begun=RunningCount("_is_hole AND _edge = 0"),
            _holes_ended=RunningCount("_is_hole AND _edge = 1"),
        )
        .rows.withColumns(
            {
                "_last_step": F.max("_step").over(version_window),
                "_in_hole": expr("_holes_begun > _holes_ended AND _at < _until"),
            }
        )
    )
