"""Frequent small upserts into a large table, without rewriting it each time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chronodim.operators.dedupe import last_per_group
from chronodim.operators.joins import union_all
from chronodim.operators.schema import require_schema
from chronodim.sources.parts import PartitionSpec
from chronodim.sources.store import Run, StoreSnapshot

# The base table is rewritten once pending changes reach this fraction of its row count.
COMPACTION_RATIO = 0.05

_IS_RETAINED = "_keeps IS NOT FALSE"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a base table and a change log.

    Each run writes only its own rows, and reads merge only the changed keys with the base. Every
    ``compact_every`` runs, the merged result becomes the new base. If there are too few changes to
    justify that rewrite, only the change log's folders are compacted.

    Attributes:
        name: Name of the base table. Its keys are unique and non-null.
        newest_by: Ordering columns that select the latest row per key. Ties go to the later run.
        parts: Partitioning used when writing the base table.
    """

    name: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    compact_every: int = 24
    parts: PartitionSpec | None = None

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    @property
    def _deletions(self) -> str:
        return f"{self.name}_deletions"

    def upsert(self, run: Run, df: DataFrame, removed: str | None = None) -> DataFrame:
        """Upsert ``df`` and read back the written rows, excluding deletes.

        ``removed`` names a boolean column that is true for deletes. Within a run, an upsert takes
        precedence over a delete with the same key and ordering values.
        """
        changes_df = df.withColumns(
            {"_run": lit(run.receipt.number), "_keeps": lit(True)}
        )
        if removed:
            changes_df = changes_df.withColumn("_keeps", ~col(removed)).drop(removed)
        schema = changes_df.drop("_run", "_keeps").schema
        run.create(self.name, schema)
        require_schema(schema, run.schema(self.name), self.name)
        written_df = run.append(self._changes, changes_df)
        if len(run.files[self._changes].folders) >= self.compact_every:
            pending_df = run.read(self._changes)
            if pending_df.count() < COMPACTION_RATIO * run.read(self.name).count():
                run.replace(self._changes, pending_df)
            else:
                self.compact(run)
        return written_df.where(_IS_RETAINED).select(*schema.names)

    def compact(self, run: Run) -> None:
        """Merge the change log into the base table, which can then be read directly.

        If ``newest_by`` is set, tombstones are stored separately so that a late-arriving older row
        cannot restore a deleted key.
        """
        if self._changes not in run:
            return
        tombstones_df = self._winners(self._stored(run)).where("NOT _keeps")
        self.reset(run, self.read(run))
        if self.newest_by and not tombstones_df.isEmpty():
            run.replace(self._deletions, tombstones_df)

    def reset(self, run: Run, df: DataFrame) -> DataFrame:
        """Replace the table's data and schema with ``df`` and read back the written rows."""
        run.drop(self.name, self._changes, self._deletions)
        return run.replace(self.name, df, self.parts)

    def read(self, snapshot: StoreSnapshot) -> DataFrame:
        base_df = snapshot.read(self.name)
        if self._changes not in snapshot:
            return base_df
        keys = list(self.keys)
        changed_keys = snapshot.read(self._changes).select(*keys).distinct()
        changed_df = self.read_some(
            snapshot, lambda df: df.join(changed_keys, keys, "left_semi")
        )
        return changed_df.unionByName(base_df.join(changed_keys, keys, "left_anti"))

    def read_some(
        self,
        snapshot: StoreSnapshot,
        key_filter: Callable[[DataFrame], DataFrame],
        base_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge only the rows selected by ``key_filter``. It must keep all or none of a key's rows.

        Pass a pruned scan as ``base_df`` if the rest of the base table is known not to be needed.
        """
        candidates_df = key_filter(self._stored(snapshot, base_df))
        if self._changes in snapshot or self._deletions in snapshot:
            candidates_df = self._winners(candidates_df).where(_IS_RETAINED)
        return candidates_df.select(*snapshot.schema(self.name).names)

    def used_values(self, snapshot: StoreSnapshot, column: str) -> DataFrame:
        """Return ``column`` from all stored rows, including superseded ones, without a shuffle."""
        return self._stored(snapshot).select(column)

    def _stored(
        self, snapshot: StoreSnapshot, base_df: DataFrame | None = None
    ) -> DataFrame:
        change_dfs = [
            snapshot.read(name)
            for name in (self._changes, self._deletions)
            if name in snapshot
        ]
        return union_all(
            [snapshot.read(self.name) if base_df is None else base_df, *change_dfs]
        )

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        return last_per_group(
            candidates_df, self.keys, [*self.newest_by, "_run", "_keeps"]
        )
