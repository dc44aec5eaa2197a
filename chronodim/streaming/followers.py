"""Tables initialized from a snapshot and updated from its change feed, in any arrival order.

Deletes are retained as tombstones, so that a late-arriving older insert cannot undo them.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from chronodim.operators.dedupe import last_per_group
from chronodim.operators.feeds import FEED_ORDER, extract_state_changes
from chronodim.operators.schema import literal
from chronodim.plans.incremental import version_table
from chronodim.plans.update_log import absorb_updates
from chronodim.sources.parts import KEY_BUCKETS
from chronodim.sources.store import Run, Store, StoreSnapshot
from chronodim.sources.upserts import UpsertTable
from chronodim.spec import DimSpec
from chronodim.streaming.batches import foreach_batch_once


class FeedReplica:
    """A replica of the source table's current state."""

    def __init__(self, name: str, keys: Sequence[str]):
        self._table = UpsertTable(name, tuple(keys), newest_by=FEED_ORDER)

    def start_from(self, run: Run, snapshot_df: DataFrame) -> None:
        """Initialize the replica from a source snapshot taken at the start of the feed."""
        self._table.reset(run, _snapshot_to_records(snapshot_df, committed_at=None))

    def follow(self, feed_df: DataFrame, store: Store) -> DataStreamWriter:
        """Apply each batch of the feed to the replica."""
        table = self._table

        def process_batch(run: Run, batch_df: DataFrame) -> None:
            changes_df = extract_state_changes(batch_df).select(
                *run.schema(table.name).names
            )
            table.upsert(run, last_per_group(changes_df, table.keys, FEED_ORDER))

        return foreach_batch_once(feed_df, store, table.name, process_batch)

    def read(self, snapshot: StoreSnapshot) -> DataFrame:
        """Return non-deleted rows with their last ``change_id``, null for initial snapshot rows."""
        return (
            self._table.read(snapshot)
            .where("NOT is_deleted")
            .drop("committed_at", "is_deleted")
        )


class FeedHistory:
    """Type 2 history of the source table by commit time, with a gap wherever a key was deleted."""

    def __init__(self, name: str, spec: DimSpec, buckets: int = KEY_BUCKETS):
        self._buckets = buckets
        self._spec = replace(
            spec,
            tracked=(*spec.tracked, "is_deleted"),
            hashing=None,
            event_time="committed_at",
            tiebreak=("change_id",),
        )
        self._table = version_table(name, spec)

    def start_from(self, run: Run, snapshot_df: DataFrame) -> None:
        """Create an initial version for each row of a snapshot taken at the run's timestamp."""
        absorb_updates(
            run,
            self._table,
            _snapshot_to_records(snapshot_df, run.at),
            self._spec,
            self._buckets,
        )

    def follow(self, feed_df: DataFrame, store: Store) -> DataStreamWriter:
        """Merge each batch of the feed into the history."""

        def process_batch(run: Run, batch_df: DataFrame) -> None:
            absorb_updates(
                run,
                self._table,
                extract_state_changes(batch_df),
                self._spec,
                self._buckets,
            )

        return foreach_batch_once(feed_df, store, self._table.name, process_batch)

    def read(self, snapshot: StoreSnapshot) -> DataFrame:
        return self._table.read(snapshot).where("NOT is_deleted").drop("is_deleted")


def _snapshot_to_records(
    snapshot_df: DataFrame, committed_at: datetime | None
) -> DataFrame:
    """Convert snapshot rows to feed records with a null ``change_id``, so real records win ties."""
    return snapshot_df.withColumns(
        {
            "committed_at": literal(committed_at).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
    )
