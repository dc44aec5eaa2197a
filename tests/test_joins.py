import random

import pytest

from chronodim import DimSpec
from chronodim.operators import joins
from chronodim.operators.facts import FactSpec, scd2_point_in_time_join
from chronodim.operators.joins import broadcast_if_small, lookup_join, overlap_join
from chronodim.operators.periods import effective_periods
from chronodim.session import settings
from tests.support import to_multiset, day, frame, get_physical_plan

SPEC = DimSpec(keys=("id",), tracked=("v",), surrogate="sk")
FACT = FactSpec(id="fact", time="at")
VALIDITY_SCHEMA = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


def windows(rows, id_column="sk"):
    """Build validity intervals from (key, start day, end day) tuples, with row IDs starting at 0."""
    indexed_rows = [
        (n, key, day(start), day(end)) for n, (key, start, end) in enumerate(rows)
    ]
    return frame(f"{id_column} BIGINT, id INT, {VALIDITY_SCHEMA}", indexed_rows)


def facts(rows):
    indexed_rows = [(n, key, day(event_day)) for n, (key, event_day) in enumerate(rows)]
    return frame("fact INT, id INT, at TIMESTAMP_NTZ", indexed_rows * 2)


def periods(rows):
    periods_df = effective_periods(windows(rows), SPEC, [])
    return to_multiset(periods_df.select("version.sk", "valid_from", "valid_to"))


def test_effective_periods_preserves_non_overlapping_intervals():
    intervals = [(1, 0, 2), (1, 2, 3), (1, 5, None)]
    assert periods(intervals) == to_multiset(windows(intervals).drop("id"))


def test_older_version_is_effective_again_after_newer_version_expires():
    expected_days = [(0, 0, 1), (1, 1, 2), (2, 2, 3), (1, 3, 6), (0, 6, None)]
    expected = [
        (version, day(start), day(end)) for version, start, end in expected_days
    ]
    assert periods(
        [(1, 0, None), (1, 1, 6), (1, 2, 3), (1, 4, 4), (1, 5, 2)]
    ) == to_multiset(expected)


def test_point_in_time_join_selects_latest_valid_version_despite_overlaps(small_slices):
    choice = random.Random(0).choice
    nested_intervals = [(1, n, 100 - n) for n in range(45)]
    random_intervals = [
        (choice([2, 2, 2, 3, None]), start, start + choice([-1, 0, 1, 1, 2, 9, 40]))
        for start in [choice(range(100)) for _ in range(80)]
    ]
    versions = [*nested_intervals, *random_intervals, (2, 3, None)]
    events = [(key, as_of) for key in (1, 2, 3, 4, None) for as_of in range(-1, 142)]

    def lookup_version(key, as_of):
        valid_versions = [
            (start, n)
            for n, (version_key, start, end) in enumerate(versions)
            if key is not None
            and version_key == key
            and start <= as_of
            and (end is None or as_of < end)
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = scd2_point_in_time_join(
        facts(events), FACT, windows(versions), SPEC, ["sk"]
    )
    assert to_multiset(joined_df.drop("fact")) == to_multiset(
        (key, day(as_of), lookup_version(key, as_of)) for key, as_of in events
    )


def test_inner_join_drops_facts_in_gaps_or_with_null_timestamps():
    dim_df = windows([(1, 0, 2), (1, 3, None)])
    facts_df = facts([(1, 1), (1, 2), (1, 3), (1, None)])
    joined_df = scd2_point_in_time_join(
        facts_df, FACT, dim_df, SPEC, ["sk"], how="inner"
    )
    assert to_multiset(joined_df.select("fact", "sk")) == to_multiset([(0, 0), (2, 1)])


@pytest.mark.parametrize("few", [0, 40, 120], ids=["tree", "mixed", "by key"])
def test_overlap_join_finds_each_overlap_once_from_microseconds_to_decades(
    monkeypatch, few
):
    monkeypatch.setattr(joins, "FEW_WINDOWS", few)
    rng = random.Random(0)

    def generate_interval():
        scale = 10 ** rng.randint(-11, 4)
        start = rng.randint(-4, 4) * scale
        end = rng.choice([None, *(start + n * scale for n in range(-1, 6))])
        return rng.choice([1, 1, 1, 2]), start, end

    left, right = ([generate_interval() for _ in range(120)] for _ in range(2))
    expected = []
    for a, (left_key, *left_bounds) in enumerate(left):
        for b, (right_key, *right_bounds) in enumerate(right):
            start = max(day(left_bounds[0]), day(right_bounds[0]))
            end = min(
                filter(None, [day(left_bounds[1]), day(right_bounds[1])]), default=None
            )
            if left_key == right_key and (end is None or start < end):
                expected.append((a, left_key, b, start, end))
    assert to_multiset(
        overlap_join(windows(left, "a"), windows(right, "b"), ["id"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("few", [0, 100], ids=["tree", "by key"])
def test_overlap_join_keeps_duplicates_and_skips_null_keys_and_invalid_intervals(
    monkeypatch, few
):
    monkeypatch.setattr(joins, "FEW_WINDOWS", few)
    invalid_rows = [(None, 0, 9), (1, None, 9), (1, None, None), (1, 2, 2), (1, 3, 1)]
    left_df = windows([(1, 0, 4), *invalid_rows, (2, 0, None)], "a")
    right_df = windows([(1, 1, None), (1, 4, 5), *invalid_rows], "b")
    duplicated_df = left_df.union(left_df)
    assert to_multiset(overlap_join(duplicated_df, right_df, ["id"])) == to_multiset(
        [(0, 1, 0, day(1), day(4))] * 2
    )
    assert overlap_join(left_df, windows([], "b"), ["id"]).isEmpty()


def test_interval_tree_is_used_only_for_keys_hot_on_both_sides(monkeypatch):
    def build_history(id_column, counts):
        return windows(
            [(key, n, n + 1) for key in counts for n in range(counts[key])], id_column
        )

    tree_keys = set()
    original_overlapping = joins._overlapping

    def spy_overlapping(left_df, right_df, keys):
        tree_keys.update(row.id for df in (left_df, right_df) for row in df.collect())
        return original_overlapping(left_df, right_df, keys)

    monkeypatch.setattr(joins, "_overlapping", spy_overlapping)
    left_df = build_history("a", {1: 3, 2: 500, 3: 3, 4: 500})
    right_df = build_history("b", {1: 3, 2: 3, 3: 500, 4: 500})
    assert overlap_join(left_df, right_df, ["id"]).count() == 3 + 3 + 3 + 500
    assert tree_keys == {4}


def test_large_hot_key_list_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_WINDOWS", 1)
    monkeypatch.setattr(joins, "CROWDED_KEYS_BYTES", 10)
    rows = [(0, 0, 1), *((key, n, n + 1) for key in (1, 2, 3) for n in (0, 1))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = overlap_join(windows(rows, "a"), windows(rows, "b"), ["id"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert to_multiset(joined_df.select("a", "b")) == to_multiset(
            (n, n) for n in range(len(rows))
        )


def test_overlap_join_avoids_all_pairs_comparison_for_hot_key(spark):
    def build_history(id_column, offset):
        start = f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id) * 10 + {offset})"
        return spark.range(50_000).selectExpr(
            f"id AS {id_column}",
            "xxhash64(id < 0) AS key",
            f"{start} AS valid_from",
            f"{start} + INTERVAL 10 MINUTES AS valid_to",
        )

    assert (
        overlap_join(build_history("a", 0), build_history("b", 5), ["key"]).count()
        == 99_999
    )


@pytest.mark.parametrize("end", [350, None], ids=["long", "open"])
def test_long_intervals_are_join_candidates_only_if_they_overlap(end):
    earlier_df = windows(
        [*((1, n / 100, 150 + n / 100) for n in range(1000)), (1, 0, 300)], "a"
    )
    later_df = windows([(1, 200 + n / 100, end) for n in range(1000)], "b")
    candidates_df = joins._overlapping(earlier_df, later_df, ["id"])
    assert candidates_df.count() == 1000


def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "nullif(greatest(id, 40000), 0) k", "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(spark, size, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(5000).join(
            broadcast_if_small(spark.range(size), max_bytes=1000), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
