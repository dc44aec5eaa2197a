"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from chronodim.functions.columns import all_not_null, pack_struct, quote
from chronodim.functions.time import HAS_DURATION, WINDOW_END
from chronodim.operators.timeline import (
    LastNonNull,
    PartitionMax,
    RunningCount,
    Timeline,
)
from chronodim.session import checkpoint_rows

BROADCAST_BYTES = 50 * 1024 * 1024

# Up to this many validity windows per key, pairwise comparison is cheaper than a segment tree.
FEW_WINDOWS = 256
# The set of hot keys (over FEW_WINDOWS windows) is broadcast up to this size, and shuffled above it.
CROWDED_KEYS_BYTES = 1024 * 1024


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits in ``max_bytes``.

    Larger inputs are returned without a hint and use a shuffle join. Size is measured by
    serializing the rows to JSON, which approximates their size in memory.
    """
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    size_bytes = df.selectExpr(f"coalesce(sum(octet_length({json_expr})), 0)").first()[
        0
    ]
    return broadcast(df) if size_bytes <= max_bytes else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, which is not the case when ``lookup_df`` is aggregated on the join
    keys. Null-safe equality gives the join its own shuffle keys, which enables the split.
    """
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    right = lookup_df.where(all_not_null(keys)).withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(right, expr(join_condition), how).drop(*key_aliases.values())


def as_of_join(
    facts: DataFrame,
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    at: str,
    fact_id_col: str,
    sized_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join each fact to its key's latest row in each history that starts at or before ``at``.

    Facts and history rows are sorted into one timeline and the history rows are forward-filled,
    so the cost scales with the sum of the row counts rather than their product.

    Args:
        facts: Rows identified by the non-null ``fact_id_col``. Redeliveries with the same
            timestamp are deduplicated.
        histories: DataFrames by name, each with one row per key and ``valid_from``. Each becomes
            a struct column of that name, null where no row has started yet.
        sized_by: Cheap proxies for expensive histories, used only to detect hot keys.
    """

    def to_events(
        df: DataFrame, time_col: str, rank: int, *columns: Column | str
    ) -> DataFrame:
        return df.select(*columns, col(time_col).alias("_at"), lit(rank).alias("_turn"))

    # History rows sort before facts with the same timestamp.
    events = [to_events(facts, at, len(histories), "*")]
    proxies = events + [
        to_events(h, "valid_from", 0, *keys) for h in sized_by or histories.values()
    ]
    for rank, (name, history) in enumerate(histories.items()):
        payload = pack_struct(c for c in history.columns if c not in keys).alias(name)
        valid_history = history.where(all_not_null([*keys, "valid_from"]))
        events.append(to_events(valid_history, "valid_from", rank, *keys, payload))
    order_by = ["_at", "_turn", fact_id_col]
    return (
        Timeline.of_distinct(
            union_all(events), keys, order_by, sized_by=union_all(proxies)
        )
        .scan(**{name: LastNonNull(quote(name)) for name in histories})
        .rows.where(f"_turn = {len(histories)}")
        .drop("_at", "_turn")
    )


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows with the same key whose validity windows overlap for a positive duration.

    Both sides need ``valid_from`` and ``valid_to``; in the result, these hold the intersection.
    Other non-key columns must have distinct names. Each side is read three times, so persist
    expensive inputs.

    Joining on the key alone compares all pairs within a key, which is linear as long as one side
    has at most ``FEW_WINDOWS`` rows for it. Keys with more on both sides are joined through a
    segment tree, which produces no false candidates: the cost is the output size plus a
    logarithmic number of rows per window.
    """
    validity_cols = ("valid_from", "valid_to")
    output_cols = [
        *(f"_left.{quote(c)}" for c in left.columns if c not in validity_cols),
        *(
            f"_right.{quote(c)}"
            for c in right.columns
            if c not in (*validity_cols, *keys)
        ),
        "greatest(_left.valid_from, _right.valid_from) AS valid_from",
        "least(_left.valid_to, _right.valid_to) AS valid_to",
    ]
    can_overlap = all_not_null([*keys, "valid_from"]) & expr(HAS_DURATION)
    left, right = left.where(can_overlap), right.where(can_overlap)
    left_hot_keys = _find_hot_keys(left, keys)
    hot_keys = _find_hot_keys(
        lookup_join(right, left_hot_keys, keys, "left_semi"), keys
    )
    cold_left, cold_right = (
        lookup_join(df, hot_keys, keys, "left_anti") for df in (left, right)
    )
    hot_left, hot_right = (
        lookup_join(df, hot_keys, keys, "left_semi") for df in (left, right)
    )
    cold_df = cold_left.alias("_left").join(cold_right.alias("_right"), list(keys))
    hot_df = _overlapping(hot_left, hot_right, keys)
    return (
        cold_df.selectExpr(*output_cols)
        .where(HAS_DURATION)
        .union(hot_df.selectExpr(*output_cols))
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than ``FEW_WINDOWS`` rows."""
    counts = df.groupBy(*keys).agg(expr("count(*) AS _windows"))
    hot_keys = checkpoint_rows(counts.where(f"_windows > {FEW_WINDOWS}").select(*keys))
    return broadcast_if_small(hot_keys, CROWDED_KEYS_BYTES)


def _overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return overlapping pairs as ``_left`` and ``_right``, using an equi-join on segment tree nodes.

    All windows have a positive duration, so two overlap if and only if one starts within the other.

    A key's window boundaries split its timeline into numbered segments. Each window is stored in
    the few nodes (aligned blocks of 2 ** level segments) that exactly cover it, and its start
    probes the one node per level that contains it. ``_host`` names the side being probed. When two
    windows start at the same time, the right probes the left.
    """
    sides = [
        df.select(
            *keys,
            "valid_from",
            expr(f"{WINDOW_END} AS _end"),
            pack_struct(df.columns).alias(side),
        )
        for side, df in (("_left", left), ("_right", right))
    ]
    windows = checkpoint_rows(union_all(sides))
    boundaries = windows.select(
        *keys, explode(array("valid_from", "_end")).alias("_at")
    )
    timeline = Timeline.of_distinct(boundaries, keys, ["_at"]).scan(
        _step=RunningCount()
    )
    segments = timeline.scan(_steps=PartitionMax("_step")).rows
    starts = segments.withColumnsRenamed({"_at": "valid_from", "_step": "_from"})
    ends = segments.drop("_steps").withColumnsRenamed({"_at": "_end", "_step": "_to"})
    with_start_index = lookup_join(windows, starts, [*keys, "valid_from"], "inner")
    indexed_windows = checkpoint_rows(
        lookup_join(with_start_index, ends, [*keys, "_end"], "inner")
    )

    def to_nodes(side: str, other_side: str, start_expr: str) -> DataFrame:
        return (
            indexed_windows.where(f"{side} IS NOT NULL")
            .selectExpr("*", "explode(sequence(0, length(bin(_steps)) - 1)) AS _level")
            .selectExpr(
                "*",
                f"shiftright({start_expr} - 1, _level) + 1 AS _first",
                "shiftright(_to, _level) AS _beyond",
            )
            .selectExpr(
                *map(quote, [*keys, side, "_level"]),
                f"""stack(3,
                    '{side}', if(_first < _beyond AND _first % 2 = 1, _first, NULL),
                    '{side}', if(_first < _beyond AND _beyond % 2 = 1, _beyond - 1, NULL),
                    '{other_side}', shiftright(_from, _level)
                ) AS (_host, _block)""",
            )
        )

    join_keys = [*keys, "_host", "_level", "_block"]
    return to_nodes("_left", "_right", "_from").join(
        to_nodes("_right", "_left", "_from + 1"), join_keys
    )
