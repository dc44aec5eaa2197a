"""Tests for event-time history: backfills, late-arriving records, and the affected facts."""

from dataclasses import replace

import pytest

from chronodim import DimSpec
from chronodim.customers.model import (
    CHARGE,
    TYPE2,
    with_update_tiebreaker,
    read,
    read_charges,
    seed_dimensions,
)
from chronodim.operators.facts import (
    FactSpec,
    build_inferred_members,
    scd2_point_in_time_join,
)
from chronodim.operators.rebuild import (
    scd2_backfill,
    scd2_late_arrival,
    scd2_late_arrival_keyed,
)
from chronodim.plans.late_records import (
    merge_late_records,
    add_inferred_members,
    fact_partitioning,
)
from tests.support import to_multiset, day, frame, spans

SPEC = DimSpec(keys=("id",), tracked=("v",))
SURROGATE_SPEC = replace(SPEC, surrogate="sk")


def log(*states):
    rows = [(1, value, day(offset)) for value, offset in states]
    return frame("id INT, v STRING, updated_at TIMESTAMP_NTZ", rows)


def stored(*versions):
    columns = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN"
    rows = [
        (n, 1, value, day(start), day(end), end is None)
        for n, (value, start, end) in enumerate(versions, start=1)
    ]
    return frame(f"sk BIGINT, id INT, v STRING, {columns}", rows)


LATE_ARRIVAL_CASES = {
    "between two": (
        [("A", 1, 3), ("C", 3, None)],
        [("A", 1, 2), ("B", 2, 3), ("C", 3, None)],
    ),
    "before all": ([("C", 3, None)], [("B", 2, 3), ("C", 3, None)]),
    "at a start": ([("A", 2, None)], [("B", 2, None)]),
    "before a gap": (
        [("A", 1, 3), ("C", 5, None)],
        [("A", 1, 2), ("B", 2, 3), ("C", 5, None)],
    ),
    "in a gap": (
        [("B", 0, 1), ("C", 5, None)],
        [("B", 0, 1), ("B", 2, 5), ("C", 5, None)],
    ),
    "before its equal": ([("A", 1, 3), ("B", 3, None)], [("A", 1, 2), ("B", 2, None)]),
}


@pytest.mark.parametrize("case", LATE_ARRIVAL_CASES)
def test_late_record_is_inserted_in_event_time_order(case):
    existing, expected = LATE_ARRIVAL_CASES[case]
    assert (
        spans(scd2_late_arrival(stored(*existing).drop("sk"), log(("B", 2)), SPEC))
        == expected
    )


def test_only_full_backfill_accounts_for_no_op_updates():
    on_time_df = log(("A", 1), ("A", 3))
    late_df = log(("B", 2))
    patched_df = scd2_late_arrival(scd2_backfill(on_time_df, SPEC), late_df, SPEC)
    assert spans(patched_df) == [("A", 1, 2), ("B", 2, None)]
    rebuilt_df = scd2_backfill(on_time_df.union(late_df), SPEC)
    assert spans(rebuilt_df) == [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]


def test_redundant_and_superseded_versions_keep_their_surrogate_keys():
    dim_df = stored(("A", 1, 3), ("B", 3, 5), ("C", 5, 7))
    late_df = log(("A", 1), ("B", 2), ("B", 4), ("D", 5))
    result_df = scd2_late_arrival_keyed(dim_df, late_df, SURROGATE_SPEC, day(9))
    assert spans(result_df.where("sk <= 3")) == [("A", 1, 2), ("B", 3, 5), ("C", 5, 5)]
    assert spans(result_df.where("sk > 3")) == [("B", 2, 3), ("D", 5, 7)]


def test_merge_late_records_matches_full_fact_rekey(spark, rough_dir, store):
    before_df = seed_dimensions(store, rough_dir, "scd2").read("scd2")
    updates_df = read(spark, rough_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE2)

    def lookup_surrogate_keys(dim_df):
        charges_df = read_charges(spark, rough_dir)
        return scd2_point_in_time_join(
            charges_df, CHARGE, dim_df, spec, ["customer_key"]
        )

    run = store.begin("late", day(400))
    run.replace("charges", lookup_surrogate_keys(before_df))
    merge_late_records(run, "scd2", "charges", updates_df, spec, CHARGE)
    after_df = run.read("scd2")

    assert to_multiset(run.read("charges")) == to_multiset(
        lookup_surrogate_keys(after_df)
    )
    assert to_multiset(before_df.drop("valid_to", "is_current")) < to_multiset(
        after_df.drop("valid_to", "is_current")
    )
    assert max(to_multiset(after_df.select("customer_key")).values()) == 1
    assert to_multiset(
        scd2_late_arrival_keyed(after_df, updates_df, spec, day(401))
    ) == to_multiset(after_df)


def test_late_record_rewrites_only_affected_fact_partition(store):
    fact_spec = FactSpec(id="fact", time="at")
    run = store.begin("start", None)
    rows = [
        (n, 1, day(offset), 1 if offset < 50 else 2)
        for n, offset in enumerate([5, 35, 45, 70])
    ]
    facts_df = frame("fact INT, id INT, at TIMESTAMP_NTZ, sk BIGINT", rows)
    run.replace("dim", stored(("A", 1, 50), ("C", 50, None)))
    files_before = set(
        run.replace(
            "facts", facts_df, fact_partitioning(fact_spec, SURROGATE_SPEC)
        ).inputFiles()
    )
    run.commit()

    run = store.begin("late", day(99))
    merge_late_records(run, "dim", "facts", log(("B", 40)), SURROGATE_SPEC, fact_spec)
    assert (store.read("dim").count(), to_multiset(store.read("facts"))) == (
        2,
        to_multiset(rows),
    )
    run.commit()
    (replaced_file,) = files_before - set(store.read("facts").inputFiles())
    assert "202402" in replaced_file
    joined_df = store.read("facts").join(store.read("dim"), "sk")
    assert to_multiset(joined_df.select("fact", "v")) == to_multiset(enumerate("AABC"))


def test_inferred_members_cover_all_early_arriving_facts(spark, rough_dir, store):
    run = seed_dimensions(store, rough_dir, "scd2").begin("placeholders", day(400))
    charges_df = read_charges(spark, rough_dir)
    add_inferred_members(run, "scd2", charges_df, TYPE2, CHARGE)
    inferred_df = (
        run.read_last_write("scd2")
        .select("email", "plan_tier", "dbt_created_at")
        .distinct()
    )
    assert to_multiset(inferred_df) == to_multiset([(None, None, day(400))])
    assert build_inferred_members(
        charges_df, CHARGE, run.read("scd2"), TYPE2, day(401)
    ).isEmpty()
