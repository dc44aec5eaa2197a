"""Test that different load strategies build the same dimension from randomized histories."""

import random
from dataclasses import replace

import pytest

from chronodim import DimSpec, Remembered
from chronodim.operators import event_time, feeds, rebuild, type3, type4
from chronodim.operators.extracts import split_extracts, list_extract_times
from chronodim.operators.merge import source_assignments, keyed_merge
from chronodim.operators.schema import (
    history_schema,
    overwrite_schema,
    versioned_schema,
)
from chronodim.operators.type2 import CLOSE_MISSING
from chronodim.plans import steps
from chronodim.plans.backlog import catch_up
from chronodim.session import checkpoint_rows
from tests.support import to_multiset, day, frame

SPEC = DimSpec(keys=("id",), tracked=("v", "w"))


@pytest.fixture(scope="module")
def snapshots():
    """Build four daily snapshots with inserts, updates, reverts, deletes and reinserts."""
    choice = random.Random(0).choice
    rows = [
        (key, choice(["a", "a", "", None]), choice([1, 1, 1, None]), day(day_offset))
        for day_offset in range(4)
        for key in range(60)
        if choice([True, True, True, False])
    ]
    return frame("id INT, v STRING, w INT, updated_at TIMESTAMP_NTZ", rows)


def test_single_table_split_tables_and_change_feed_produce_same_history(
    store, snapshots
):
    def load_extract(run, extract_df):
        for table in ("whole", "current"):
            run.create(table, versioned_schema(extract_df.schema, SPEC))
        steps.load_type2(run, "whole", extract_df, SPEC, CLOSE_MISSING)
        steps.load_split_type2(
            run, "current", "closed", extract_df, SPEC, CLOSE_MISSING
        )

    backlog = split_extracts(snapshots, "updated_at")
    catch_up(store, backlog, load_extract)
    history = to_multiset(store.read("whole"))
    assert (
        to_multiset(steps.read_split_type2(store.latest(), "current", "closed"))
        == history
    )

    extract_times = list_extract_times(snapshots, "updated_at")
    feed_df = feeds.build_snapshot_feed(
        snapshots, ["id"], "updated_at", extract_times
    ).selectExpr("*", "updated_at AS committed_at", "xxhash64(*) AS change_id")
    first_time, first_snapshot_df = backlog[0]
    assert (
        to_multiset(
            rebuild.scd2_from_feed(first_snapshot_df, first_time, feed_df, SPEC)
        )
        == history
    )


def test_deltas_merged_in_time_order_match_backfill(snapshots):
    def get_snapshot(day_offset):
        return snapshots.where(f"day(updated_at) = {day(day_offset).day}")

    dim_df = event_time.scd2_initial_load(get_snapshot(0), SPEC)
    for day_offset in (1, 2, 3):
        delta_df = event_time.scd2_incremental_delta(
            dim_df, get_snapshot(day_offset), SPEC
        )
        assignments = source_assignments(["valid_to", "is_current"])
        dim_df = checkpoint_rows(
            keyed_merge(dim_df, delta_df, ["id", "valid_from"], update=assignments)
        )
    assert to_multiset(dim_df) == to_multiset(rebuild.scd2_backfill(snapshots, SPEC))


def test_incremental_scd3_and_scd4_loads_match_backfills(store, snapshots):
    scd4_spec = replace(SPEC, loaded_at="loaded_at")
    scd3_spec = replace(SPEC, remembered=(Remembered("v", "prev_v", "v_changed_at"),))

    def load_extract(run, extract_df):
        run.create("type3", overwrite_schema(extract_df.schema, scd3_spec))
        run.create("current", overwrite_schema(extract_df.schema, scd4_spec))
        run.create("history", history_schema(extract_df.schema, scd4_spec))
        steps.load_type3(run, "type3", extract_df, scd3_spec)
        steps.load_type4(run, "current", "history", extract_df, scd4_spec)

    catch_up(store, split_extracts(snapshots, "updated_at"), load_extract)
    backfilled_df = type3.scd3_backfill(snapshots, scd3_spec)
    assert to_multiset(
        store.read("type3").select(*backfilled_df.columns)
    ) == to_multiset(backfilled_df)

    # Type 4 does not record when a key's first version began.
    converted_df = type4.scd4_to_scd2(
        store.read("current"), store.read("history"), scd4_spec
    )
    scd2_df = rebuild.scd2_backfill(snapshots, SPEC)
    assert to_multiset(converted_df.drop("version_no", "valid_from")) == to_multiset(
        scd2_df.drop("valid_from")
    )
