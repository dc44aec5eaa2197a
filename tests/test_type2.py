from dataclasses import replace

import pytest

from chronodim import DimSpec
from chronodim.customers.model import LOG_LOAD_TIME, TYPE2, read
from chronodim.operators import audits, maintenance
from chronodim.operators.schema import literal_rows, versioned_schema
from chronodim.operators.type2 import (
    CLOSE_MISSING,
    FLAG_MISSING,
    IGNORE_MISSING,
    KEEP_MATCHING,
    Type2Rules,
    scd2_changes,
    scd2_merge,
    scd2_soft_delete,
)
from chronodim.session import checkpoint_rows
from tests.support import to_multiset, day, frame, plain_hash, get_physical_plan, spans

SOURCE_SCHEMA = "id INT, v STRING"
SPEC = DimSpec(keys=("id",), tracked=("v",), hashing="plain")
TOMBSTONE = Type2Rules(on_missing="tombstone", tombstone={"v": "gone"})
ABSENT = object()


def load_daily_states(states, rules=IGNORE_MISSING, spec=SPEC):
    """Merge one state per day for a single key, starting on day 1, and return the dimension."""
    empty_df = frame(SOURCE_SCHEMA)
    dim_df = literal_rows(
        empty_df.sparkSession, versioned_schema(empty_df.schema, spec)
    )
    for load_day, state in enumerate(states, start=1):
        source_df = empty_df if state is ABSENT else frame(SOURCE_SCHEMA, [(1, state)])
        dim_df = checkpoint_rows(
            scd2_merge(dim_df, source_df, spec, day(load_day), rules)
        )
    return dim_df


def test_reverted_value_creates_new_version():
    assert spans(load_daily_states("ABA")) == [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]


@pytest.mark.parametrize(
    ("hashing", "versions"), [("plain", 1), ("safe", 2), (None, 2)]
)
def test_only_plain_hash_misses_null_to_empty_string_change(hashing, versions):
    assert (
        load_daily_states([None, ""], spec=replace(SPEC, hashing=hashing)).count()
        == versions
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (IGNORE_MISSING, [("A", 1, None)]),
        (CLOSE_MISSING, [("A", 1, 2), ("A", 4, None)]),
        (TOMBSTONE, [("A", 1, 2), ("gone", 2, 4), ("A", 4, None)]),
    ],
    ids=["ignore", "close", "tombstone"],
)
def test_key_reappears_after_missing_from_two_loads(rules, expected):
    assert spans(load_daily_states(["A", ABSENT, ABSENT, "A"], rules)) == expected


def test_merge_compares_once_and_skips_join_when_unchanged():
    dim_df = load_daily_states("AB")
    changed_df, unchanged_df = (
        scd2_merge(dim_df, frame(SOURCE_SCHEMA, [(1, v)]), SPEC, day(3), KEEP_MATCHING)
        for v in "CB"
    )
    assert "_greatest" not in get_physical_plan(changed_df)
    assert "Join" not in get_physical_plan(
        unchanged_df
    ) and "Exchange" not in get_physical_plan(unchanged_df)
    assert to_multiset(unchanged_df) == to_multiset(dim_df)


def test_merge_inserts_version_per_duplicate_source_row_and_null_key():
    source_df = frame(SOURCE_SCHEMA, [(1, "A"), (2, None), (2, None), (None, "N")])
    first_merge_df = scd2_merge(
        load_daily_states("A"), source_df, SPEC, day(2), KEEP_MATCHING
    )
    second_merge_df = scd2_merge(first_merge_df, source_df, SPEC, day(3), KEEP_MATCHING)
    open_versions = [
        (1, "A", 1),
        (2, None, 2),
        (2, None, 2),
        (None, "N", 2),
        (None, "N", 3),
    ]
    expected = [(key, v, day(start_day), True) for key, v, start_day in open_versions]
    assert to_multiset(
        second_merge_df.select("id", "v", "valid_from", "is_current")
    ) == to_multiset(expected)


def test_changes_are_hashed_after_join_and_missing_keys_have_null_hash():
    source_df = frame(SOURCE_SCHEMA, [(2, None), (2, None), (None, "N")])
    changes_df = scd2_changes(
        load_daily_states("A"), checkpoint_rows(source_df), SPEC, CLOSE_MISSING
    )
    above_join, _, below_join = get_physical_plan(changes_df).partition("Join")
    assert "md5" in above_join and "md5" not in below_join
    new_rows = [(key, v, plain_hash(v), "new") for key, v in source_df.collect()]
    assert to_multiset(changes_df) == to_multiset(
        [(1, None, None, "missing"), *new_rows]
    )


def test_only_versions_closed_by_delete_are_flagged():
    dim_df = load_daily_states(["A", "B", ABSENT, "C"], FLAG_MISSING)
    assert to_multiset(dim_df.select("v", "is_deleted")) == to_multiset(
        [("A", False), ("B", True), ("C", False)]
    )


def test_soft_delete_is_idempotent():
    deleted_df = scd2_soft_delete(
        load_daily_states("A"), frame(SOURCE_SCHEMA), SPEC, day(2), flag=True
    )
    rerun_df = scd2_soft_delete(
        deleted_df, frame(SOURCE_SCHEMA), SPEC, day(3), flag=True
    )
    assert spans(rerun_df) == [("A", 1, 2)]
    assert rerun_df.first().is_deleted


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (IGNORE_MISSING, [("A", 1, 2), ("B", 1, 2), ("C", 1, 2), ("B", 2, None)]),
        (KEEP_MATCHING, [("A", 1, 2), ("B", 1, None), ("C", 1, 2)]),
    ],
    ids=["replace all", "keep matching"],
)
def test_conflicting_current_rows(rules, expected):
    dim_df = (
        load_daily_states("A")
        .union(load_daily_states("B"))
        .union(load_daily_states("C"))
    )
    assert (
        spans(scd2_merge(dim_df, frame(SOURCE_SCHEMA, [(1, "B")]), SPEC, day(2), rules))
        == expected
    )


def test_merge_supports_composite_keys_quoted_identifiers_and_nested_types(spark):
    schema = "`the id` INT, order STRING, tags ARRAY<INT>, limits MAP<STRING, INT>"
    spec = DimSpec(
        keys=("the id", "order"), tracked=("tags", "limits"), surrogate="row key"
    )
    initial_df = frame(
        schema, [(1, "a", [1, 2], {"x": 1, "y": 2}), (1, "b", [1, 2], None)]
    )
    updated_df = frame(
        schema, [(1, "a", [1, 2], {"y": 2, "x": 1}), (1, "b", [2, 1], None)]
    )
    dim_df = literal_rows(spark, versioned_schema(initial_df.schema, spec))
    dim_df = scd2_merge(
        checkpoint_rows(scd2_merge(dim_df, initial_df, spec, day(1))),
        updated_df,
        spec,
        day(2),
    )
    assert to_multiset(dim_df.select("order", "tags", "is_current")) == to_multiset(
        [("a", [1, 2], True), ("b", [1, 2], False), ("b", [2, 1], True)]
    )


@pytest.mark.parametrize(
    "fields", [{"on_missing": "drop"}, {"on_missing": "tombstone"}]
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Type2Rules(**fields)


@pytest.fixture(scope="module")
def repaired(spark, rough_dir):
    return checkpoint_rows(
        maintenance.scd2_repair(read(spark, rough_dir, "dim_customer_scd2"), TYPE2)
    )


def test_repair_leaves_only_gaps_and_is_idempotent(repaired):
    findings_df = audits.scd2_window_audit(repaired, replace(TYPE2, hashing=None))
    assert {row.finding for row in findings_df.collect()} == {"gap"}
    assert to_multiset(maintenance.scd2_repair(repaired, TYPE2)) == to_multiset(
        repaired
    )


def test_rollback_reverts_load(spark, rough_dir, repaired):
    source_df = read(spark, rough_dir, "src_customers")
    merged_df = scd2_merge(repaired, source_df, TYPE2, day(400), CLOSE_MISSING)
    assert to_multiset(
        maintenance.scd2_rollback(merged_df, TYPE2, LOG_LOAD_TIME)
    ) == to_multiset(repaired)


def test_rehash_prevents_false_changes_with_new_encoding():
    safe_spec = replace(SPEC, hashing="safe")
    source_df = frame(SOURCE_SCHEMA, [(1, "A")])
    dim_df = load_daily_states("A")
    assert scd2_changes(dim_df, source_df, safe_spec).count() == 1
    assert scd2_changes(
        maintenance.scd2_rehash(dim_df, SPEC, "safe"), source_df, safe_spec
    ).isEmpty()


def test_rollback_clears_soft_delete_flag():
    deleted_df = load_daily_states(["A", ABSENT], FLAG_MISSING)
    reopened_df = maintenance.scd2_rollback(deleted_df, SPEC, day(1))
    assert to_multiset(reopened_df.select("is_current", "is_deleted")) == to_multiset(
        [(True, False)]
    )


def test_change_at_version_start_can_update_in_place():
    dim_df = load_daily_states("AB")
    rules = Type2Rules(correct_in_place=True)

    def merge_on_day(load_day):
        return spans(
            scd2_merge(
                dim_df, frame(SOURCE_SCHEMA, [(1, "C")]), SPEC, day(load_day), rules
            )
        )

    assert merge_on_day(2) == [("A", 1, 2), ("C", 2, None)]
    assert merge_on_day(3) == [("A", 1, 2), ("B", 2, 3), ("C", 3, None)]
