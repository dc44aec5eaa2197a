"""Load two daily snapshots of five synthetic customers into every SCD type.

On the second day one upgrades, one changes city, one is suspended and a sixth signs up.
"""

from dataclasses import replace

import pytest

from chronodim.customers.model import (
    TABLE_SCHEMAS,
    HASHED_CUSTOMER,
    KEY,
    PLAN_TIERS,
    TYPE3,
    TYPE4,
    WAREHOUSE,
)
from chronodim.operators import audits, event_time, feeds, type3, type4
from chronodim.operators.schema import literal_rows, overwrite_schema
from chronodim.plans.daily import Warehouse
from tests.support import to_multiset, day, frame

SAVED_0 = day(0.375)
LOAD_0 = day(0.5)
SAVED_1 = day(1.375)
LOAD_1 = day(1.5)
DAY_0 = [
    (1, "alice@example.com", "Mumbai", "professional", "active", SAVED_0),
    (2, "bob@example.com", "Delhi", "starter", "active", SAVED_0),
    (3, "carol@example.com", "Bengaluru", "enterprise", "active", SAVED_0),
    (4, "dave@example.com", "Chennai", "free", "active", SAVED_0),
    (5, "eve@example.com", "Hyderabad", "starter", "active", SAVED_0),
]
DAY_1 = [
    (1, "alice@example.com", "Mumbai", "enterprise", "active", SAVED_1),
    (2, "bob@example.com", "Pune", "starter", "active", SAVED_1),
    DAY_0[2],
    (4, "dave@example.com", "Chennai", "free", "suspended", SAVED_1),
    DAY_0[4],
    (6, "frank@example.com", "Kolkata", "free", "active", SAVED_1),
]
REPLACED = [row for row in DAY_0 if row not in DAY_1]
WRITTEN = [row for row in DAY_1 if row not in DAY_0]
LOADED_AT = {SAVED_0: LOAD_0, SAVED_1: LOAD_1}


def snapshot(rows):
    return frame(TABLE_SCHEMAS["src_customers"], rows)


def profile(row):
    return (row[0], *row[2:5])


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Load both snapshots, then reload the second with a later load timestamp."""
    dwh = Warehouse(spark, str(tmp_path_factory.mktemp("two-days")), WAREHOUSE)
    dwh.load(snapshot(DAY_0), "day-0", LOAD_0)
    dwh.load(snapshot(DAY_1), "day-1", LOAD_1)
    dwh.load(snapshot(DAY_1), "day-1-again", day(2.5))
    return dwh


@pytest.mark.parametrize(
    "table", ["scd1", "scd2", "scd3", "scd4_current", "scd4_history"]
)
def test_created_tables_match_declared_schemas(warehouse, table):
    assert (
        warehouse.read(table).dtypes
        == frame(TABLE_SCHEMAS[f"dim_customer_{table}"]).dtypes
    )


def test_second_load_writes_three_updates_and_one_new_customer(warehouse):
    assert to_multiset(warehouse.report("day-1")) == to_multiset(
        [
            ("scd1", 1, 3, 6),
            ("scd2", 4, 3, 9),
            ("scd3", 1, 3, 6),
            ("scd4_current", 1, 3, 6),
            ("scd4_history", 3, 0, 3),
        ]
    )


def test_reloading_same_snapshot_is_idempotent(warehouse):
    assert to_multiset(
        warehouse.report("day-1-again").select("inserted", "updated")
    ) == to_multiset([(0, 0)] * 5)


@pytest.mark.parametrize("table", ["scd1", "scd4_current"])
def test_overwrite_updates_load_timestamp_only_for_changed_rows(warehouse, table):
    expected = [(*row[:5], LOADED_AT[row[5]]) for row in DAY_1]
    assert to_multiset(warehouse.read(table).drop("customer_key")) == to_multiset(
        expected
    )


def test_type2_closes_old_version_at_start_of_new_version(warehouse):
    dim_df = warehouse.read("scd2")
    closed_rows = [(*row[:5], LOAD_0, LOAD_1, False) for row in REPLACED]
    current_rows = [(*row[:5], LOADED_AT[row[5]], None, True) for row in DAY_1]
    assert to_multiset(
        dim_df.drop("customer_key", "hashdiff", "dbt_created_at")
    ) == to_multiset(closed_rows + current_rows)
    assert dim_df.select("customer_key").distinct().count() == 9
    assert audits.check_multiple_current(dim_df, HASHED_CUSTOMER).isEmpty()
    assert audits.check_exactly_one_current(
        dim_df, snapshot(DAY_1), HASHED_CUSTOMER
    ).isEmpty()


def test_type2_hashdiff_is_md5_of_pipe_delimited_values(warehouse):
    assert to_multiset(
        warehouse.read("scd2").where("customer_id = 1").select("hashdiff")
    ) == to_multiset(
        [("69e40b3d80d1741c6085e75162274b39",), ("c1b5bc27910c52c1145a2071871f95c6",)]
    )


def test_type3_retains_previous_plan_after_upgrade(warehouse):
    transitions_df = type3.scd3_before_after(
        warehouse.read("scd3"), TYPE3, "plan_tier", PLAN_TIERS
    )
    unchanged_rows = [
        (row[0], row[3], None, None, "never_changed") for row in DAY_1[1:]
    ]
    assert to_multiset(transitions_df) == to_multiset(
        [(1, "enterprise", "professional", LOAD_1, "upgrade"), *unchanged_rows]
    )


def test_type3_can_set_previous_plan_on_any_change(spark):
    spec = replace(TYPE3, surrogate=None)
    empty_df = literal_rows(spark, overwrite_schema(snapshot([]).schema, spec))
    initial_df = type3.scd3_insert_new(empty_df, snapshot(DAY_0), spec, LOAD_0)
    merged_df = type3.scd3_merge(
        initial_df, snapshot(DAY_1), spec, LOAD_1, shift="any_change"
    )
    shifted_df = merged_df.where("prev_plan_tier IS NOT NULL")
    assert to_multiset(
        shifted_df.select(*KEY, "prev_plan_tier", "plan_changed_at")
    ) == to_multiset(
        [(1, "professional", LOAD_1), (2, "starter", None), (4, "free", None)]
    )


def test_type4_history_records_replaced_values(warehouse):
    expected = [(*profile(row), LOAD_1, "pipeline") for row in REPLACED]
    assert to_multiset(
        warehouse.read("scd4_history").drop("history_key")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("at", "state", "changes"), [(day(1), DAY_0, 0), (LOAD_1, DAY_1, 3)]
)
def test_type4_supports_point_in_time_queries(warehouse, at, state, changes):
    current_df = warehouse.read("scd4_current")
    history_df = warehouse.read("scd4_history")
    as_of_df = type4.scd4_as_of(current_df, history_df, TYPE4, at).drop(
        "origin", "valid_until"
    )
    assert to_multiset(as_of_df) == to_multiset(map(profile, state))
    assert type4.scd4_last_change(history_df, TYPE4, at).count() == changes


def test_event_time_delta_contains_closed_and_new_versions():
    initial_df = event_time.scd2_initial_load(snapshot(DAY_0), HASHED_CUSTOMER)
    delta_df = event_time.scd2_incremental_delta(
        initial_df, snapshot(DAY_1), HASHED_CUSTOMER
    )
    closed_rows = [(*row, SAVED_1, False) for row in REPLACED]
    assert to_multiset(delta_df.drop("hashdiff")) == to_multiset(
        closed_rows + [(*row, None, True) for row in WRITTEN]
    )


def test_feed_emits_delete_insert_pairs_and_history_records_new_values():
    feed_df = feeds.build_change_feed(snapshot(DAY_0), snapshot(DAY_1), KEY)
    deletes = [(row[0], "DELETE", True, *row[1:]) for row in REPLACED]
    inserts = [(row[0], "INSERT", row[0] != 6, *row[1:]) for row in WRITTEN]
    assert to_multiset(feed_df) == to_multiset(deletes + inserts)

    feed_with_ids_df = feed_df.selectExpr("*", "xxhash64(*) AS change_id")
    history_df = type4.scd4_history_from_feed(feed_with_ids_df, TYPE4, LOAD_1).drop(
        "change_id"
    )
    assert to_multiset(history_df) == to_multiset(
        (*profile(row), LOAD_1, "stream_task") for row in WRITTEN
    )


def test_append_only_feed_contains_only_new_customer():
    feed_df = feeds.build_change_feed(
        snapshot(DAY_0), snapshot(DAY_1 * 2), KEY, append_only=True
    )
    assert to_multiset(feed_df) == to_multiset([(6, "INSERT", False, *DAY_1[5][1:])])
