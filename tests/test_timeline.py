import random
from collections import defaultdict

import pytest

from chronodim.functions.time import END_OF_TIME
from chronodim.operators import hot_keys
from chronodim.operators.timeline import (
    Lead,
    LastNonNull,
    PrecedingMax,
    PartitionMax,
    Lag,
    RunningCount,
    Timeline,
)
from chronodim.session import settings
from tests.support import to_multiset, day, frame, get_physical_plan

SCHEMA = "region STRING, id INT, at TIMESTAMP_NTZ, seq INT, value INT"
KEYS, ORDER = ["region", "id"], ["at", "seq"]


@pytest.fixture(scope="module")
def events():
    """Return skewed events with two hot keys (one null), tied timestamps and sparse values."""
    choice = random.Random(0).choice
    keys = [("north", 1)] * 10 + [(None, None)] * 8 + [("south", n) for n in range(12)]
    values = [*range(5), *[None] * 60]
    return [
        (*choice(keys), day(choice(range(3)) / 1e9), seq, choice(values))
        for seq in range(400)
    ]


def by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[2:4]):
        groups[row[:2]].append(row)
    return groups.values()


def test_window_functions_are_exact_across_slices(events, small_slices):
    expected = []
    for rows in by_key(events):
        seqs = [None, *(row[3] for row in rows), None]

        def get_non_null_values(end):
            return [row[4] for row in rows[:end] if row[4] is not None]

        for n, row in enumerate(rows):
            running_values = get_non_null_values(n + 1)
            last_value = running_values[-1] if running_values else None
            maxima = [
                max(get_non_null_values(end), default=None) for end in (n, len(rows))
            ]
            expected.append(
                (*row, seqs[n], seqs[n + 2], last_value, len(running_values), *maxima)
            )

    timeline = Timeline.of(frame(SCHEMA, events), KEYS, ORDER)
    assert timeline.hot.select(*KEYS).distinct().count() == 2
    scanned = timeline.scan(
        before=Lag("seq"),
        after=Lead("seq"),
        last=LastNonNull("value"),
        seen=RunningCount("value >= 0"),
        best_before=PrecedingMax("value"),
        best=PartitionMax("value"),
    )
    assert to_multiset(scanned.rows) == to_multiset(expected)


def test_lead_skips_slices_emptied_by_filter(events, small_slices):
    non_null_rows = [row for row in events if row[4] is not None]
    expected = [
        (*row, next_row[3])
        for rows in by_key(non_null_rows)
        for row, next_row in zip(rows, [*rows[1:], [None] * 4])
    ]
    timeline = Timeline.of(frame(SCHEMA, events), KEYS, ORDER).where(
        "value IS NOT NULL"
    )
    assert to_multiset(timeline.scan(after=Lead("seq")).rows) == to_multiset(expected)


def test_deduplicates_before_slicing(events, small_slices):
    duplicated_df = frame(SCHEMA, events[:20] * 2 + events[:1] * 500)
    timeline = Timeline.of_distinct(duplicated_df, KEYS, ORDER)
    assert timeline.hot.count() < 20
    assert to_multiset(timeline.rows) == to_multiset(events[:20])


@pytest.mark.parametrize("hot_rows", [30, 10_000], ids=["sliced", "unsliced"])
def test_deduplicates_conflicting_rows_with_map_columns(spark, hot_rows):
    duplicated_df = spark.range(200).selectExpr(
        "1 AS key", "id DIV 2 AS seq", "map('copy', id % 2) AS m"
    )
    with settings(spark, {hot_keys.HOT_ROWS_SETTING: str(hot_rows)}):
        timeline = Timeline.of_distinct(duplicated_df, ["key"], ["seq"])
    assert (timeline.hot is not None) == (hot_rows == 30)
    assert to_multiset(timeline.rows) == to_multiset(
        (1, seq, {"copy": 0}) for seq in range(100)
    )


def test_slice_boundaries_support_null_and_end_of_time(spark, small_slices):
    df = spark.range(200).selectExpr("id", f"if(id < 100, NULL, {END_OF_TIME}) AS at")
    timeline = Timeline.of(df, [], ["at", "id"])
    assert timeline.hot.groupBy("_slice").count().where("count > 30").isEmpty()
    numbered_df = timeline.scan(number=RunningCount()).rows.drop("at")
    assert to_multiset(numbered_df) == to_multiset((n, n + 1) for n in range(200))


def test_chained_operations_share_one_shuffle_and_sort_without_hot_keys(events):
    timeline = Timeline.of(
        frame(SCHEMA, events), KEYS, ORDER, dedupe=lambda df: df.distinct()
    )
    chained = timeline.scan(a=Lag("seq")).where("a > 5").scan(b=Lead("seq"))
    plan = get_physical_plan(chained.rows)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_hot_key_is_split_into_slices_of_bounded_size(spark):
    df = spark.range(1_200_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key", "id")
    slicing = hot_keys.slice_hot_keys(df, ["key"], ["id"])
    slice_counts = (
        df.where(slicing.is_hot)
        .groupBy("key", slicing.number.alias("n"))
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts} == {-1}
    assert max(row["count"] for row in slice_counts) < 1_200_000 / 8


def test_number_of_slices_is_bounded(spark, small_slices, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_SLICES", 40)
    df = spark.range(50_000)
    slicing = hot_keys.slice_hot_keys(df, [], ["id"])
    assert df.select(slicing.number).distinct().count() == pytest.approx(40, abs=5)
