"""Build event-time Type 2 history from batches of updates that may arrive arbitrarily late.

Two auxiliary tables are maintained alongside the version table:

- ``<table>_heads`` holds each key's open version and latest event time seen. Updates after that
  time need nothing else, so a batch of in-order updates reads no history.
- ``<table>_log`` holds every update, because a no-op update can become a real change once a
  late-arriving update is inserted before it.

All three tables are bucketed by key. A batch reads the log and versions only for buckets with
late-arriving updates, starting from roughly the earliest late event time in each bucket.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chronodim.functions.columns import pack_struct
from chronodim.operators.dedupe import filter_valid_rows
from chronodim.operators.joins import broadcast_if_small, lookup_join
from chronodim.operators.reads import current_rows
from chronodim.operators.rebuild import scd2_backfill, scd2_log_delta
from chronodim.session import checkpoint_rows
from chronodim.sources.parts import KEY_BUCKETS, PartitionSpec
from chronodim.sources.store import Run, StoreSnapshot
from chronodim.sources.upserts import UpsertTable
from chronodim.spec import DimSpec

_IS_LATE = "_since <= _seen"


def absorb_updates(
    run: Run,
    table: UpsertTable,
    updates: DataFrame,
    spec: DimSpec,
    buckets: int = KEY_BUCKETS,
) -> None:
    """Merge ``updates`` so the table matches a full backfill, regardless of arrival order.

    Only keys in the batch are rebuilt, each starting from its earliest update in the batch.
    """
    _LoggedHistory(table, spec, buckets).absorb(run, filter_valid_rows(updates, spec))


class _LoggedHistory:
    def __init__(self, table: UpsertTable, spec: DimSpec, buckets: int):
        self._spec = spec
        self._keys = list(spec.keys)
        self._time = spec.event_time
        sorted_by = partial(PartitionSpec.by_key, spec.keys, buckets=buckets)
        self._log = f"{table.name}_log"
        self._log_parts = sorted_by([spec.event_time])
        self._versions = replace(table, parts=sorted_by(["valid_to"]))
        self._heads = replace(
            table,
            name=f"{table.name}_heads",
            keys=spec.keys,
            parts=sorted_by(spec.keys),
        )

    def absorb(self, run: Run, updates: DataFrame) -> None:
        run.merge_appends(self._log, self._log_parts)
        snapshot = StoreSnapshot(run.spark, dict(run.files))
        batch_df = run.append(self._log, updates, self._log_parts)
        if self._heads.name in run:
            self._patch(run, snapshot, batch_df)
        else:
            self._build(run)

    def _build(self, run: Run) -> None:
        log_df = run.read(self._log)
        versions = self._versions.reset(run, scd2_backfill(log_df, self._spec))
        max_times = log_df.groupBy(self._keys).agg(F.max(self._time).alias("_seen"))
        self._heads.reset(
            run, max_times.join(self._open_versions(versions, "_open"), self._keys)
        )

    def _patch(self, run: Run, snapshot: StoreSnapshot, batch_df: DataFrame) -> None:
        keys = self._keys
        affected_df = self._touched(snapshot, batch_df)
        time_ranges = broadcast_if_small(affected_df.drop("_open"))
        old_versions = affected_df.where(f"NOT {_IS_LATE}").select("_open.*")
        replay_df = batch_df
        if start_times := self._log_parts.earliest(
            affected_df.where(_IS_LATE), "_since"
        ):
            late_keys = time_ranges.where(_IS_LATE).select(keys)
            versions = self._versions
            history_df = versions.read_some(
                snapshot,
                lambda df: lookup_join(df, late_keys, keys, "left_semi"),
                versions.parts.since(
                    partial(snapshot.read, versions.name), "valid_to", start_times
                ),
            )
            log_df = self._log_parts.since(
                partial(snapshot.read, self._log), self._time, start_times
            )
            old_versions = old_versions.unionByName(history_df)
            replay_df = batch_df.unionByName(log_df)

        changes = scd2_log_delta(
            old_versions, replay_df, time_ranges.select(*keys, "_since"), self._spec
        )
        opened_df = self._open_versions(
            self._versions.upsert(run, changes, "removed"), "_opened"
        )
        heads = affected_df.join(opened_df, keys, "left").select(
            *keys,
            expr("greatest(_seen, _until) AS _seen"),
            expr("coalesce(_opened, _open) AS _open"),
        )
        self._heads.upsert(run, heads)

    def _touched(self, snapshot: StoreSnapshot, batch_df: DataFrame) -> DataFrame:
        """Return each batch key's time range (``_since``, ``_until``) and its head row, if any."""
        heads = self._heads
        keys = self._keys
        time_col = self._time
        time_ranges = batch_df.groupBy(keys).agg(
            F.min(time_col).alias("_since"), F.max(time_col).alias("_until")
        )
        base_df = snapshot.read(
            heads.name, heads.parts.holding(heads.parts.earliest(batch_df, time_col))
        )
        matched_heads = heads.read_some(
            snapshot, lambda df: df.join(time_ranges, keys, "left_semi"), base_df
        )
        return checkpoint_rows(time_ranges.join(matched_heads, keys, "left"))

    def _open_versions(self, versions: DataFrame, alias: str) -> DataFrame:
        return current_rows(versions).select(
            *self._keys, pack_struct(versions.columns).alias(alias)
        )
