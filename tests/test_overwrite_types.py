"""Tests for the cases where the merge rules of SCD Types 1, 3 and 4 differ."""

from dataclasses import replace

import pytest

from chronodim import DimSpec, Remembered
from chronodim.customers.model import SNAPSHOT_TIME, TYPE1, TYPE4, read
from chronodim.functions.compare import loose_change
from chronodim.operators import type1, type3
from chronodim.operators.schema import literal_rows, overwrite_schema
from chronodim.operators.type4 import scd4_history_log
from chronodim.session import checkpoint_rows, settings
from tests.support import to_multiset, day, frame, get_physical_plan

SOURCE_SCHEMA = "id INT, email STRING, city STRING, plan STRING"
SPEC = DimSpec(
    keys=("id",), tracked=("city", "plan"), insert_only=("email",), loaded_at="at"
)
TYPE3_SPEC = replace(
    SPEC, remembered=(Remembered("plan", "prev_plan", "plan_changed_at"),)
)


def load_daily_states(merge_fn, spec, *states, **options):
    """Merge one key's (email, city, plan) states on days 1, 2, ... and return the final row."""
    empty_df = frame(SOURCE_SCHEMA)
    dim_df = literal_rows(
        empty_df.sparkSession, overwrite_schema(empty_df.schema, spec)
    )
    for n, state in enumerate(states, start=1):
        dim_df = checkpoint_rows(
            merge_fn(
                dim_df, frame(SOURCE_SCHEMA, [(1, *state)]), spec, day(n), **options
            )
        )
    (row,) = dim_df.collect()
    return row


def test_loose_change_misses_update_to_null():
    states = [("e", "Oslo", "free"), ("e", None, "free")]
    assert load_daily_states(type1.scd1_merge, SPEC, *states).city is None
    assert (
        load_daily_states(type1.scd1_merge, SPEC, *states, changed=loose_change).city
        == "Oslo"
    )


def test_loose_change_updates_load_time_of_unchanged_row_with_null():
    states = [("e", None, "free")] * 2
    assert load_daily_states(type1.scd1_merge, SPEC, *states).at == day(1)
    assert load_daily_states(
        type1.scd1_merge, SPEC, *states, changed=loose_change
    ).at == day(2)


def test_insert_only_columns_are_preserved_on_update():
    row = load_daily_states(
        type1.scd1_merge, SPEC, ("first", "Oslo", "free"), ("next", "Bern", "free")
    )
    assert row == (1, "first", "Bern", "free", day(2))


def test_insert_only_column_change_logs_no_history():
    current_df, source_df = (
        frame(SOURCE_SCHEMA, [(1, email, "Oslo", None)]) for email in ("first", "next")
    )
    assert scd4_history_log(current_df, source_df, SPEC, day(1)).isEmpty()


@pytest.mark.parametrize(
    ("shift", "previous"), [("own_change", "free"), ("any_change", "pro")]
)
def test_shift_mode_determines_previous_plan_after_city_change(shift, previous):
    states = [("e", "Oslo", "free"), ("e", "Oslo", "pro"), ("e", "Bern", "pro")]
    row = load_daily_states(type3.scd3_merge, TYPE3_SPEC, *states, shift=shift)
    assert (row.prev_plan, row.plan_changed_at, row.at) == (previous, day(2), day(3))


def test_type3_keeps_one_level_of_history():
    states = [("e", "Oslo", plan) for plan in ("free", "pro", "max")]
    assert load_daily_states(type3.scd3_merge, TYPE3_SPEC, *states).prev_plan == "pro"


@pytest.mark.parametrize(
    "spec", [TYPE1, TYPE4], ids=["all tracked", "email insert-only"]
)
def test_upsert_matches_merge_without_shuffling_dimension(spark, rough_dir, spec):
    dim_df = read(spark, rough_dir, "dim_customer_scd1")
    source_df = read(spark, rough_dir, "src_customers")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = checkpoint_rows(
            type1.scd1_upserts(dim_df, source_df, spec, SNAPSHOT_TIME)
        )
        upserted_df = type1.replace_rows(dim_df, changes_df, spec)
        assert "Exchange hashpartitioning" not in get_physical_plan(upserted_df)
    assert to_multiset(upserted_df) == to_multiset(
        type1.scd1_merge(dim_df, source_df, spec, SNAPSHOT_TIME)
    )
