"""Streaming tests that ingest one file at a time and restart the query after every batch."""

import random
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chronodim import DimSpec, Store
from chronodim.operators.facts import FactSpec
from chronodim.operators.rebuild import scd2_backfill
from chronodim.operators.schema import overwrite_schema
from chronodim.plans.enrichment import PeriodTable
from chronodim.plans.incremental import version_table
from chronodim.plans.update_log import absorb_updates
from chronodim.sources.declared import Source
from chronodim.sources.lines import LineFormat
from chronodim.sources.upserts import UpsertTable
from chronodim.streaming import dimensions, totals
from chronodim.streaming.batches import run_available_now
from chronodim.streaming.feed_load import FeedLoad
from chronodim.streaming.followers import FeedHistory, FeedReplica
from tests.support import arrow_table, to_multiset, day, frame, lose_connection, spans

SPEC = DimSpec(keys=("id",), tracked=("v",), tiebreak=("seq",))
UPDATES_SCHEMA = "id INT, v STRING, updated_at TIMESTAMP_NTZ, seq INT"
FEED_SCHEMA = """change_id BIGINT, id INT, v STRING, change_action STRING, is_update BOOLEAN,
    committed_at TIMESTAMP_NTZ"""


@pytest.fixture
def feeding(spark, tmp_path):
    """Given a schema and a job, build a function that writes input rows and runs the job."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def make_batch_runner(schema, job):
        def run_batch(*rows):
            if rows:
                file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
                pq.write_table(arrow_table(rows, schema), landing_dir / file_name)
            run_available_now(job(Source(str(landing_dir), schema).stream(spark)))

        return run_batch

    return make_batch_runner


def record(change_id, action, value="A"):
    return (change_id, 1, value, action, False, day(change_id / 100))


def test_scd1_upsert_ignores_stale_updates(feeding, store):
    table = dimensions.latest_record_table("dim", SPEC)
    run_batch = feeding(
        UPDATES_SCHEMA, lambda df: dimensions.stream_scd1_upsert(df, store, table, SPEC)
    )
    run_batch((1, None, day(2), 5))
    run_batch((1, "older", day(1), 9), (1, "tied", day(2), 4))
    assert to_multiset(table.read(store.latest())) == to_multiset(
        [(1, None, day(2), 5)]
    )


def test_scd2_history_reflects_late_updates_after_each_batch(feeding, store):
    table = version_table("dim", SPEC)
    run_batch = feeding(
        UPDATES_SCHEMA,
        lambda df: dimensions.stream_scd2_late_updates(df, store, table, SPEC),
    )
    run_batch((1, "A", day(1), 1), (1, "A", day(3), 2))
    assert spans(table.read(store.latest())) == [("A", 1, None)]
    run_batch((1, "B", day(2), 3))
    assert spans(table.read(store.latest())) == [
        ("A", 1, 2),
        ("B", 2, 3),
        ("A", 3, None),
    ]
    run_batch((1, "A", day(2), 4), (1, "B", day(2), 3))
    assert spans(table.read(store.latest())) == [("A", 1, None)]


def test_late_insert_does_not_restore_deleted_key(feeding, store):
    replica = FeedReplica("copy", ["id"])
    snapshot_rows = [(1, "A"), (2, "B")]
    snapshot_df = frame("id INT, v STRING", snapshot_rows)
    store.run_once("snapshot", None, lambda run: replica.start_from(run, snapshot_df))
    run_batch = feeding(FEED_SCHEMA, lambda df: replica.follow(df, store))
    run_batch(record(2, "DELETE"))
    run_batch(record(1, "INSERT"))
    assert to_multiset(replica.read(store.latest())) == to_multiset([(2, "B", None)])
    run_batch(record(3, "INSERT", "back"))
    assert to_multiset(replica.read(store.latest())) == to_multiset(
        [(1, "back", 3), (2, "B", None)]
    )


def test_scd4_history_deduplicates_records_across_restarts(spark, feeding, tmp_path):
    history_path = str(tmp_path / "history")
    run_batch = feeding(
        FEED_SCHEMA, lambda df: dimensions.stream_scd4_history(df, history_path, SPEC)
    )
    run_batch(record(1, "INSERT"), record(2, "DELETE"))
    run_batch(record(1, "INSERT"), record(3, "INSERT"))
    assert to_multiset(
        spark.read.parquet(history_path).select("change_id")
    ) == to_multiset([(1,), (3,)])


def test_batch_replayed_after_publish_is_not_double_counted(
    feeding, store, monkeypatch
):
    run_batch = feeding(
        FEED_SCHEMA, lambda df: totals.stream_feed_activity(df, store, "counts")
    )
    original_publish = Store.publish

    def publish_then_fail(self, run):
        original_publish(self, run)
        raise ConnectionError("made-up failure before Spark records the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_then_fail)
        run_batch(record(1, "INSERT"))
    run_batch(record(1, "INSERT"), record(2, "DELETE"))
    assert to_multiset(store.read("counts")) == to_multiset(
        [(day(0).date(), 2, 1, 0, 1, day(0.02))]
    )


def test_invalid_lines_are_quarantined_once(feeding, store):
    table = dimensions.latest_record_table("dim", SPEC)
    line_format = LineFormat(
        "id INT, v STRING, updated_at TIMESTAMP_NTZ", required=("id",)
    )
    run_batch = feeding(
        "seq INT, raw_line STRING",
        lambda df: dimensions.stream_landed_lines(
            df, store, table, "bad", line_format, SPEC
        ),
    )
    # Synthetic input; two of the lines are intentionally invalid.
    run_batch(
        (1, '{"id": 1, "v": "A", "updated_at": "2024-01-01 00:00:00"}'), (2, "cut {")
    )
    run_batch()
    run_batch((3, '{"id": 4294967296}'))
    assert to_multiset(store.read("bad").drop("raw_line")) == to_multiset(
        [(2, "malformed"), (3, "bad_type")]
    )
    assert to_multiset(table.read(store.latest())) == to_multiset([(1, "A", day(0), 1)])


def test_stream_continues_after_load_timestamp_ahead_of_utc(feeding, store):
    store.run_once("ahead", datetime(9000, 1, 1), lambda run: None)
    table = dimensions.latest_record_table("dim", SPEC)
    run_batch = feeding(
        UPDATES_SCHEMA, lambda df: dimensions.stream_scd1_upsert(df, store, table, SPEC)
    )
    run_batch((1, "A", day(1), 1))
    assert table.read(store.latest()).count() == 1


def test_rejects_out_of_order_extract(feeding, store):
    schema = overwrite_schema(frame(UPDATES_SCHEMA).schema, SPEC)
    store.run_once("create", None, lambda run: run.create("dim", schema))
    run_batch = feeding(
        f"{UPDATES_SCHEMA}, taken TIMESTAMP_NTZ",
        lambda df: dimensions.stream_scd3_extracts(df, store, "dim", SPEC, "taken"),
    )
    run_batch((1, "newer", day(0), 0, day(2)))
    with pytest.raises(StreamingQueryException, match="RunOutOfOrder"):
        run_batch((1, "older", day(0), 0, day(1)))
    assert store.read("dim").first().v == "newer"


def test_on_time_updates_skip_history_and_late_updates_read_one_bucket(
    store, opened_folders
):
    table = version_table("dim", SPEC)

    def load_and_get_history_reads(*rows):
        files = store.latest().files
        history_folders = {
            folder
            for name in files
            if "heads" not in name
            for folder in files[name].folders
        }
        opened_folders.clear()
        batch_df = frame(UPDATES_SCHEMA, rows)
        store.run_once(
            rows[0][1], None, lambda run: absorb_updates(run, table, batch_df, SPEC)
        )
        return history_folders & set(opened_folders)

    load_and_get_history_reads(
        *((key, "A", day(offset), offset) for key in range(40) for offset in (1, 3))
    )
    assert not load_and_get_history_reads((1, "C", day(4), 4), (99, "C", day(0), 4))
    late_reads = [
        folder
        for folder in load_and_get_history_reads((1, "B", day(2), 5))
        if "_changes/" not in folder
    ]
    assert len({folder.rpartition("=")[2] for folder in late_reads}) == 1
    history = spans(table.read(store.latest()).where("id = 1"))
    assert history == [("A", 1, 2), ("B", 2, 3), ("A", 3, 4), ("C", 4, None)]


def test_history_matches_backfill_after_merges_compaction_and_rebucketing(store):
    choice = random.Random(0).choice
    table = replace(version_table("dim", SPEC), compact_every=3)
    all_updates = []
    for n in range(10):
        rows = [
            (choice(range(6)), choice("AB"), day(30 * n - choice([0, 30, 200])), n)
            for _ in "123456"
        ]
        apply_updates = partial(
            absorb_updates, table=table, spec=SPEC, buckets=2 if n < 5 else 3
        )
        store.run_once(
            str(n), None, partial(apply_updates, updates=frame(UPDATES_SCHEMA, rows))
        )
        all_updates += rows
    assert to_multiset(table.read(store.latest())) == to_multiset(
        scd2_backfill(frame(UPDATES_SCHEMA, all_updates), SPEC)
    )
    assert len(store.latest().files["dim_log"].writes()) == 3


def test_feed_history_preserves_gap_from_late_delete(feeding, store):
    history = FeedHistory("dim", SPEC)
    snapshot_df = frame("id INT, v STRING", [(1, "A")])
    store.run_once("snapshot", day(0), lambda run: history.start_from(run, snapshot_df))
    run_batch = feeding(FEED_SCHEMA, lambda df: history.follow(df, store))
    run_batch(record(200, "INSERT"))
    run_batch(record(100, "DELETE"))
    assert spans(history.read(store.latest())) == [("A", 0, 1), ("A", 2, None)]


def test_fact_redelivered_in_later_batch_is_enriched_once(
    feeding, store, opened_folders
):
    versions = [("A", day(0), day(5)), ("B", day(5), None)]
    dim_df = frame(
        "id INT, v STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
        [(key, *version) for key in range(40) for version in versions],
    )
    periods = PeriodTable("periods", SPEC, ["v"])
    store.run_once("periods", None, lambda run: periods.store(run, dim_df))

    def count_by_state(batch_df):
        return (
            periods.enrich(store.latest(), batch_df, FactSpec("fact", "at"))
            .groupBy("v")
            .count()
        )

    run_batch = feeding(
        "fact INT, id INT, at TIMESTAMP_NTZ",
        lambda df: totals.stream_totals(
            df, store, "totals", "fact", count_by_state, ["v"]
        ),
    )
    opened_folders.clear()
    run_batch((1, 7, day(1)))
    run_batch((1, 7, day(1)), (2, 7, day(5)))
    assert to_multiset(store.read("totals")) == to_multiset([("A", 1), ("B", 1)])
    assert len({folder for folder in opened_folders if "/periods/" in folder}) == 1


def test_feed_load_publishes_both_tables_atomically_across_failure(
    feeding, store, tmp_path, monkeypatch
):
    load = FeedLoad("dim", replace(SPEC, surrogate="sk", loaded_at="stamp"))
    initial_source = Source(
        str(tmp_path / "start"), "sk BIGINT, id INT, v STRING, stamp TIMESTAMP_NTZ"
    )
    initial_source.export(frame(initial_source.columns, [(5, 1, "A", day(0))]))
    store.run_once("adopt", None, lambda run: load.start_from(run, initial_source))
    run_batch = feeding(FEED_SCHEMA, lambda df: load.follow(df, store, clock=day(9)))

    def get_published_state():
        tables = store.latest()
        change_ids = sorted(
            row.change_id for row in load.history_of(tables, 1).collect()
        )
        return tuple(load.current(tables).where("id = 1").first()), change_ids

    run_batch(
        record(3, "INSERT"),
        *((n, n, "new", "INSERT", False, day(1)) for n in range(10, 40)),
    )
    committed_rows = to_multiset(load.history(store.latest()))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", lose_connection)
        run_batch(record(2, "INSERT", "B"), record(3, "INSERT"), record(4, "DELETE"))
    assert get_published_state() == ((5, 1, "A", day(0)), [3])

    run_batch()
    assert get_published_state() == ((5, 1, "A", day(9)), [2, 3])
    history_df = load.history(store.latest())
    assert (
        committed_rows < to_multiset(history_df)
        and max(to_multiset(history_df.select("history_key")).values()) == 1
    )
    assert set(load.history_of(store.latest(), 1).inputFiles()) < set(
        history_df.inputFiles()
    )
