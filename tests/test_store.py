from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from chronodim import Store
from chronodim.errors import (
    ChronodimError,
    OutsideRetention,
    RunOutOfOrder,
    SchemaDrift,
)
from chronodim.session import new_workspace, get_shared_folder
from chronodim.sources.parts import PartitionSpec
from chronodim.sources.upserts import UpsertTable
from tests.support import to_multiset, day, get_file_mtimes, frame


def make_numbers_df(*values):
    return frame("n INT", [(value,) for value in values])


def commit_values(store, run_id, offset, *values):
    return store.run_once(
        run_id, day(offset), lambda run: run.replace("t", make_numbers_df(*values))
    )


def test_committed_run_is_not_repeated(store):
    assert commit_values(store, "nightly_2024/01 [a]*", 1, 1)
    mtimes_before = get_file_mtimes(store.location)
    assert not commit_values(
        Store(store.spark, store.location), "nightly_2024/01 [a]*", 2, 2
    )
    assert get_file_mtimes(store.location) == mtimes_before
    assert commit_values(store, "2024/01 [a]*", 2, 2)


def test_failed_run_leaves_tables_unchanged_and_can_be_retried(store):
    commit_values(store, "first", 1, 1)

    def step(run, fail=True):
        run.append("log", make_numbers_df(7))
        run.replace("t", run.read("t").selectExpr("n + 1 AS n"))
        if fail:
            raise ConnectionError("made-up failure")

    with pytest.raises(ConnectionError):
        store.run_once("second", day(2), step)
    assert to_multiset(store.read("t")) == to_multiset([(1,)])
    assert "log" not in store.latest()

    store.run_once("second", day(2), lambda run: step(run, fail=False))
    assert (to_multiset(store.read("t")), to_multiset(store.read("log"))) == (
        to_multiset([(2,)]),
        to_multiset([(7,)]),
    )


def test_store_can_be_relocated(store, tmp_path):
    commit_values(store, "first", 1, 7)
    new_location = Path(store.location).rename(tmp_path / "moved")
    assert to_multiset(Store(store.spark, str(new_location)).read("t")) == to_multiset(
        [(7,)]
    )


def test_out_of_order_run_is_rejected(store):
    commit_values(store, "first", 2, 1)
    with pytest.raises(RunOutOfOrder):
        commit_values(store, "second", 1, 2)


def test_commit_fails_after_concurrent_commit(store):
    stale_run = store.begin("slow", day(1))
    commit_values(store, "fast", 1, 1)
    with pytest.raises(RunOutOfOrder):
        stale_run.commit()


@pytest.mark.parametrize("columns", ["n BIGINT", "n INT, extra INT", "m INT"])
def test_append_rejects_schema_drift_before_writing(store, columns):
    commit_values(store, "first", 1, 1)
    mtimes_before = get_file_mtimes(store.location)
    with pytest.raises(SchemaDrift):
        store.run_once("second", day(2), lambda run: run.append("t", frame(columns)))
    assert get_file_mtimes(store.location) == mtimes_before


def test_time_travel_reads_committed_runs_within_retention(store):
    for offset in (10, 20, 30):
        commit_values(store, f"run-{offset}", offset, offset)
    store.begin("unfinished", day(40)).replace("t", make_numbers_df(40))

    def as_of(offset):
        return store.as_of(day(offset), now=day(95))

    assert [as_of(offset).read("t").first().n for offset in (19, 20, 50)] == [
        10,
        20,
        30,
    ]
    assert "t" not in as_of(5)
    with pytest.raises(OutsideRetention):
        as_of(4.9)


def test_only_managed_folders_unreferenced_by_retained_runs_expire(store, tmp_path):
    external_path = str(tmp_path / "outside")
    store.run_once(
        "adopt",
        None,
        lambda run: run.adopt("t", external_path, make_numbers_df().schema),
    )
    store.run_once("log", None, lambda run: run.append("log", make_numbers_df(0)))
    for offset in (10, 20, 30):
        commit_values(store, f"run-{offset}", offset, offset)
    (expired_folder,) = store.expired_folders(now=day(35), retention=timedelta(days=10))
    assert store.spark.read.parquet(expired_folder).first().n == 10


def test_upserts_write_only_changed_rows_until_compaction(store):
    table = UpsertTable("t", ("id",), newest_by=("version",), compact_every=3)
    schema = "id INT, version INT, v STRING, gone BOOLEAN"
    initial_df = frame(
        schema, [(1, 5, "a", False), (2, 5, "b", False), (3, 5, "c", False)]
    )
    store.run_once("start", None, lambda run: table.reset(run, initial_df.drop("gone")))
    base_mtimes = get_file_mtimes(Path(store.location) / "t")

    def upsert(*rows):
        changes_df = frame(schema, rows)
        store.run_once(
            str(rows), None, lambda run: table.upsert(run, changes_df, removed="gone")
        )
        return dict(table.read(store.latest()).select("id", "v").collect())

    assert upsert((1, 4, "old", False), (2, 5, "tie", False)) == {
        1: "a",
        2: "tie",
        3: "c",
    }
    assert upsert((3, 6, None, True), (4, 1, "new", False)) == {
        1: "a",
        2: "tie",
        4: "new",
    }
    assert get_file_mtimes(Path(store.location) / "t") == base_mtimes
    assert upsert((4, 2, "newer", False)) == {1: "a", 2: "tie", 4: "newer"}
    assert list(store.latest().files) == ["t", "t_deletions"]


def test_small_upserts_do_not_rewrite_large_base_table(store):
    table = UpsertTable("t", ("n",), compact_every=2)
    run = store.begin("run", None)
    base_files = table.reset(run, make_numbers_df(*range(1000))).inputFiles()
    for n in (-1, -2, -3):
        table.upsert(run, make_numbers_df(n))
    assert run.read("t").inputFiles() == base_files
    assert (len(run.files["t_changes"].folders), table.read(run).count()) == (1, 1003)


@pytest.mark.parametrize("compact_every", [1, 2, 24])
def test_tombstones_are_preserved_at_any_compaction_interval(store, compact_every):
    table = UpsertTable(
        "t", ("id",), newest_by=("version",), compact_every=compact_every
    )

    def upsert(version, is_deleted):
        changes_df = frame(
            "id INT, version INT, gone BOOLEAN", [(1, version, is_deleted)]
        )
        store.run_once(
            str(version),
            None,
            lambda run: table.upsert(run, changes_df, removed="gone"),
        )
        return table.read(store.latest()).count()

    assert [upsert(2, False), upsert(3, True), upsert(1, False), upsert(4, False)] == [
        1,
        0,
        0,
        1,
    ]


def test_only_selected_partitions_are_read_or_overwritten(store):
    partition_spec = PartitionSpec("_parity", "n % 2", ["n"])
    run = store.begin("run", None)
    run.append("t", make_numbers_df(1, 2, 3), partition_spec)
    run.append("t", make_numbers_df(4), PartitionSpec("_other_rule", "1", ["n"]))
    assert run.append("t", make_numbers_df(), partition_spec).isEmpty()
    assert to_multiset(run.read("t", partition_spec.holding([0]))) == to_multiset(
        [(2,), (4,)]
    )
    run.replace(
        "t", make_numbers_df(6), partition_spec, only=partition_spec.holding([0])
    )
    assert to_multiset(run.read("t")) == to_multiset([(1,), (3,), (6,)])


def test_time_lower_bound_is_applied_per_partition(store):
    partition_spec = PartitionSpec("_n", "n", ["at"])
    run = store.begin("run", None)
    rows = [(n, day(offset)) for n in range(3) for offset in (0, 900, None)]
    run.append("t", frame("n INT, at TIMESTAMP_NTZ", rows), partition_spec)
    recent_df = partition_spec.since(
        partial(run.read, "t"), "at", {0: day(0), 1: day(900)}
    )
    assert to_multiset(recent_df) == to_multiset(rows[:3] + rows[4:6])


def test_appends_are_compacted_without_data_loss(store):
    def step(run):
        run.merge_appends("log")
        run.append("log", store.spark.sql(f"SELECT {run.receipt.number} AS n"))
        assert len(run.files["log"].folders) <= 14

    for run_index in range(50):
        store.run_once(str(run_index), None, step)
    assert to_multiset(store.read("log")) == to_multiset((n + 1,) for n in range(50))


def test_cached_max_key_is_invalidated_by_subsequent_write(store):
    run = store.begin("run", None)
    run.append("t", make_numbers_df(1, 2))
    run.note_highest("t", "n", None)
    assert to_multiset(run.read_keys("t", "n")) == to_multiset([(2,)])
    run.append("t", make_numbers_df(9))
    assert max(run.read_keys("t", "n").collect()).n == 9


def test_workspaces_are_unique_paths_under_shared_folder(spark):
    first = new_workspace(spark)
    second = new_workspace(spark)
    assert first != second
    assert first.startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ChronodimError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
