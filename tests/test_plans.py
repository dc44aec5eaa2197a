"""Tests for loads into stored tables: validation, failures and retries."""

import pytest

from chronodim import DimSpec
from chronodim.customers.__main__ import main
from chronodim.customers.model import TABLE_SCHEMAS, WAREHOUSE
from chronodim.errors import DataCheckFailed, RunOutOfOrder, SchemaDrift
from chronodim.operators import type1
from chronodim.operators.extracts import (
    split_extracts,
    check_completeness,
    stage_extracts,
)
from chronodim.operators.schema import (
    history_schema,
    overwrite_schema,
    versioned_schema,
)
from chronodim.operators.type2 import FLAG_MISSING
from chronodim.plans import daily, steps
from chronodim.plans.backlog import catch_up, validate_extracts
from chronodim.plans.incremental import (
    full_refresh,
    incremental_materialize,
    version_table,
)
from chronodim.sources.store import Run
from tests.support import (
    to_multiset,
    day,
    get_file_mtimes,
    frame,
    lose_connection,
    spans,
)

SOURCE_SCHEMA = "id INT, v STRING, updated_at TIMESTAMP_NTZ"
SPEC = DimSpec(keys=("id",), tracked=("v",))
SURROGATE_SPEC = DimSpec(keys=("id",), tracked=("v",), surrogate="sk")


def source(*states):
    return frame(SOURCE_SCHEMA, [(1, value, day(offset)) for value, offset in states])


def make_backlog(*states):
    return split_extracts(source(*states), "updated_at")


def customers(*ids):
    return frame(TABLE_SCHEMAS["src_customers"], [{"customer_id": key} for key in ids])


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_daily_load_rejects_duplicate_or_null_keys_before_writing(tmp_path, ids):
    with pytest.raises(DataCheckFailed):
        daily.daily_load(customers(*ids), str(tmp_path), "run", day(1), WAREHOUSE)
    assert not get_file_mtimes(tmp_path)


def test_daily_load_retry_runs_only_remaining_steps(spark, tmp_path, monkeypatch):
    warehouse = daily.Warehouse(spark, str(tmp_path), WAREHOUSE)
    snapshot_df = customers(1, 2)
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(daily, "load_type3", lose_connection)
        warehouse.load(snapshot_df, "run", day(1))
    assert (warehouse.read("scd2").count(), warehouse.read("scd3").count()) == (2, 0)

    assert warehouse.load(snapshot_df, "run", day(2)) == ["type3"]
    assert warehouse.read("scd3").first().dbt_updated_at == day(1)
    mtimes_before = get_file_mtimes(tmp_path)
    assert warehouse.load(snapshot_df, "run", day(1)) == []
    warehouse.create(snapshot_df.schema)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_cli_prints_load_summary_and_rejects_out_of_order_run(
    rough_dir, tmp_path, capsys
):
    arguments = [
        "--source",
        f"{rough_dir}/src_customers.parquet",
        "--target",
        str(tmp_path),
    ]
    main([*arguments, "--run-id", "first", "--load-time", "2024-04-07T12:00"])
    assert "|scd2|32|0|32|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit, match="1"):
        main([*arguments, "--run-id", "second", "--load-time", "2024-04-06T12:00"])
    assert "load refused" in capsys.readouterr().err


def test_catch_up_skips_loaded_extracts_and_rejects_older_ones(store):
    def load(run, extract):
        run.create("dim", versioned_schema(extract.schema, SURROGATE_SPEC))
        steps.load_type2(run, "dim", extract, SURROGATE_SPEC)

    assert catch_up(store, make_backlog(("A", 1)), load) == [day(1)]
    initial_keys = to_multiset(store.read("dim").select("sk", "v"))
    assert catch_up(store, make_backlog(("A", 1), ("B", 3)), load) == [day(3)]
    assert spans(store.read("dim")) == [("A", 1, 3), ("B", 3, None)]
    assert initial_keys < to_multiset(store.read("dim").select("sk", "v"))
    with pytest.raises(RunOutOfOrder):
        catch_up(store, make_backlog(("C", 2)), load)


def load_with_failure_and_retry(
    store, monkeypatch, load_fn, history_table, failing_call
):
    """Load A, B and C. The run for C fails after writing to ``history_table`` and is retried."""
    catch_up(store, make_backlog(("A", 1), ("B", 2)), load_fn)
    committed_files = set(store.read(history_table).inputFiles())
    mtimes_before = get_file_mtimes(store.location)
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(*failing_call, lose_connection)
        catch_up(store, make_backlog(("C", 3)), load_fn)
    assert mtimes_before.items() < get_file_mtimes(store.location).items()
    assert set(store.read(history_table).inputFiles()) == committed_files

    catch_up(store, make_backlog(("C", 3)), load_fn)
    assert set(store.read(history_table).inputFiles()) > committed_files


def load_type4(run, extract):
    run.create("current", overwrite_schema(extract.schema, SPEC))
    run.create("history", history_schema(extract.schema, SPEC))
    steps.load_type4(run, "current", "history", extract, SPEC)


def test_type4_history_is_appended_exactly_once_after_retry(store, monkeypatch):
    second_write = (type1, "scd1_merge")
    load_with_failure_and_retry(
        store, monkeypatch, load_type4, "history", failing_call=second_write
    )
    history_rows = (
        store.read("history").orderBy("history_key").select("v", "changed_at").collect()
    )
    assert history_rows == [("A", day(2)), ("B", day(3))]


def load_split(run, extract):
    run.create("current", versioned_schema(extract.schema, SURROGATE_SPEC))
    steps.load_split_type2(
        run, "current", "closed", extract, SURROGATE_SPEC, FLAG_MISSING
    )


def test_closed_versions_are_appended_exactly_once_after_retry(store, monkeypatch):
    load_with_failure_and_retry(
        store, monkeypatch, load_split, "closed", failing_call=(Run, "commit")
    )
    assert spans(store.read("closed")) == [("A", 1, 2), ("B", 2, 3)]
    assert spans(store.read("current")) == [("C", 3, None)]


def test_surrogate_key_of_closed_version_is_not_reused(store):
    source_df = source(("A", 0))
    catch_up(
        store,
        [(day(1), source_df), (day(2), source()), (day(3), source_df)],
        load_split,
    )
    assert store.read("current").first().sk > store.read("closed").first().sk


@pytest.mark.parametrize(
    ("load", "history"), [(load_split, "closed"), (load_type4, "history")]
)
def test_subsequent_load_does_not_read_existing_history(
    store, opened_folders, load, history
):
    catch_up(store, make_backlog(("A", 1), ("B", 2)), load)
    history_folders = store.latest().files[history].folders
    opened_folders.clear()
    catch_up(store, make_backlog(("C", 3)), load)
    assert opened_folders and not set(history_folders) & set(opened_folders)


def test_backlog_is_scanned_once_and_partitioned_by_extract(written_plans):
    rows = [(1, "old", day(0), day(69.1)), *[(1, "A", day(1), day(69.1))] * 2]
    rows += [(1, "B", day(1), day(1e-9)), (None, "no key", day(1), day(70))]
    staged_extracts = stage_extracts(
        frame(f"{SOURCE_SCHEMA}, taken TIMESTAMP_NTZ", rows), "taken", SPEC
    )
    assert len(written_plans) == 1
    assert [
        (extracted_at, [row.v for row in extract.collect()])
        for extracted_at, extract in staged_extracts
    ] == [
        (day(1e-9), ["B"]),
        (day(69.1), ["A"]),
        (day(70), []),
    ]
    assert (
        max(
            to_multiset(
                file for _, extract in staged_extracts for file in extract.inputFiles()
            ).values()
        )
        == 1
    )


def test_incremental_load_applies_corrections_and_backdated_rows(store):
    table = version_table("dim", SPEC)

    def load_and_get_spans(value, offset, step=incremental_materialize):
        source_df = source((value, offset))
        store.run_once(
            f"{value}-{offset}", None, lambda run: step(run, table, source_df, SPEC)
        )
        return spans(table.read(store.latest()))

    assert load_and_get_spans("A", 1) == [("A", 1, None)]
    assert load_and_get_spans("C", 3) == [("A", 1, 3), ("C", 3, None)]
    assert load_and_get_spans("B", 2) == [("A", 1, 2), ("B", 2, 3), ("C", 3, None)]
    assert load_and_get_spans("A", 3) == [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]
    assert load_and_get_spans("A", 2) == [("A", 1, None)]
    assert load_and_get_spans("Z", 9, full_refresh) == [("Z", 9, None)]


@pytest.mark.parametrize(
    ("columns", "tracked"),
    [
        ("id INT, v INT, updated_at TIMESTAMP_NTZ", ("v",)),
        ("id INT, updated_at TIMESTAMP_NTZ", ("v",)),
        (f"{SOURCE_SCHEMA}, w STRING", ("v", "w")),
    ],
    ids=["retyped", "missing", "added"],
)
def test_incremental_load_rejects_schema_drift_before_writing(store, columns, tracked):
    table = version_table("dim", SPEC)
    spec = DimSpec(keys=("id",), tracked=tracked)
    store.run_once(
        "first", None, lambda run: full_refresh(run, table, source(("A", 1)), SPEC)
    )
    mtimes_before = get_file_mtimes(store.location)
    with pytest.raises(SchemaDrift):
        incremental_materialize(
            store.begin("second", None), table, frame(columns), spec
        )
    assert get_file_mtimes(store.location) == mtimes_before


def test_incomplete_extract_is_quarantined_and_not_used_as_baseline(store):
    row_counts = {1: 20, 2: 19, 3: 10, 4: 10, 5: 25}
    rows = [
        (key, None, day(offset))
        for offset, count in row_counts.items()
        for key in range(count)
    ]
    run = store.begin("guard", None)
    validate_extracts(
        run, frame(SOURCE_SCHEMA, rows), ["id"], "updated_at", max_missing_percent=5
    )
    assert sorted(run.read("verdicts").collect()) == [
        (day(1), None, 20, 0, 20, True),
        (day(2), day(1), 19, 1, 0, True),
        (day(3), day(2), 10, 9, 0, False),
        (day(4), day(2), 10, 9, 0, False),
        (day(5), day(2), 25, 0, 6, True),
    ]
    assert (run.read("released").count(), run.read("held").count()) == (64, 20)


def test_completeness_check_runs_fewer_jobs_than_extracts(spark):
    keys_by_day = {offset: set(range(offset, offset + 100)) for offset in range(60)}
    keys_by_day |= {20: set(range(50)), 21: {-1}, 40: {-1, 45}}
    expected, baseline_offset = [], None
    for offset, keys in keys_by_day.items():
        baseline_keys = keys_by_day.get(baseline_offset, set())
        missing_count = len(baseline_keys - keys)
        new_count = len(keys - baseline_keys)
        expected.append(
            (
                day(offset),
                day(baseline_offset),
                len(keys),
                missing_count,
                new_count,
                missing_count <= 5,
            )
        )
        baseline_offset = offset if missing_count <= 5 else baseline_offset

    extracts_df = frame(
        SOURCE_SCHEMA,
        [
            (key, None, day(offset))
            for offset in keys_by_day
            for key in keys_by_day[offset]
        ],
    )
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    result_df = check_completeness(
        extracts_df, ["id"], "updated_at", max_missing_percent=5
    )
    assert 0 < len(set(tracker.getJobIdsForGroup()) - job_ids_before) < 20
    assert to_multiset(result_df) == to_multiset(expected)
