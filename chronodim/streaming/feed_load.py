"""A Type 4 load from a change feed that updates keyed history and the current table atomically."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, min_by, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chronodim.functions.columns import pack_struct, quote
from chronodim.functions.compare import comparable_struct, null_safe_change
from chronodim.functions.time import instant
from chronodim.operators.feeds import FEED_ORDER
from chronodim.operators.keys import with_surrogate_keys
from chronodim.operators.schema import history_schema, literal_rows
from chronodim.operators.type4 import FEED_AUTHOR, to_history_rows
from chronodim.plans.steps import append_with_surrogate_keys
from chronodim.session import checkpoint_rows
from chronodim.sources.declared import Source
from chronodim.sources.parts import KEY_BUCKETS, PartitionSpec
from chronodim.sources.store import Run, Store, StoreSnapshot
from chronodim.sources.upserts import UpsertTable
from chronodim.spec import DimSpec
from chronodim.streaming.batches import foreach_batch_once

# Internal columns of each current row: the feed positions of the record that inserted it and of the
# record that last set its values. Each is null if that change predates the feed.
_POSITION = "STRUCT<committed_at: TIMESTAMP_NTZ, change_id: BIGINT>"
_POSITIONS = ("_first", "_last")


class FeedLoad:
    """Loads Type 4 tables ``<name>_current`` and ``<name>_history`` from a feed's inserted images.

    Each row image is appended to history once. A key's current row takes its tracked values from
    the latest image and, if the key is new, its insert-only values from the earliest. Rows are
    never deleted. Arrival order, batch boundaries and restarts affect only the new surrogate keys.
    ``spec`` must define a surrogate key and an audit column.
    """

    def __init__(self, name: str, spec: DimSpec, buckets: int = KEY_BUCKETS):
        self._name, self._spec = name, spec
        self._history = f"{name}_history"
        self._current = UpsertTable(f"{name}_current", (spec.surrogate,))
        self._parts = PartitionSpec.by_key(
            spec.keys, [*spec.keys, "change_id"], buckets
        )

    def start_from(self, run: Run, source: Source) -> None:
        """Register a Parquet source in place as the current table and create an empty history."""
        schema = source.read_checked(run.spark).schema
        columns = [source.columns, *(f"{name} {_POSITION}" for name in _POSITIONS)]
        run.adopt(
            self._current.name, source.location, StructType.fromDDL(", ".join(columns))
        )
        run.create(
            self._history, history_schema(schema, self._spec).add("change_id", "long")
        )

    def follow(
        self, feed_df: DataFrame, store: Store, clock: datetime | None = None
    ) -> DataStreamWriter:
        """Load each batch as one run. The load time is ``clock``, or the batch time by default."""
        spec = self._spec

        def process_batch(run: Run, batch_df: DataFrame) -> None:
            # Materialize the batch first, or every action on it would repeat the deduplication.
            staged_df = run.replace(f"{self._name}_batch", batch_df)
            load_time = clock or run.at
            columns = ["change_id", *spec.keys, *spec.tracked]
            history_df = to_history_rows(
                staged_df, columns, instant(load_time), FEED_AUTHOR
            )
            run.merge_appends(self._history, self._parts)
            append_with_surrogate_keys(
                run,
                self._history,
                history_df,
                "history_key",
                ["change_id"],
                self._parts,
            )
            self._current.upsert(run, self._current_rows(run, staged_df, load_time))

        inserts_df = feed_df.where("change_action = 'INSERT'")
        images_df = inserts_df.select(*FEED_ORDER, *spec.keys, *spec.attributes)
        return foreach_batch_once(
            images_df.dropDuplicates(["change_id"]), store, self._name, process_batch
        )

    def current(self, snapshot: StoreSnapshot) -> DataFrame:
        return self._current.read(snapshot).drop(*_POSITIONS)

    def history(self, snapshot: StoreSnapshot) -> DataFrame:
        return snapshot.read(self._history)

    def history_of(self, snapshot: StoreSnapshot, *key: object) -> DataFrame:
        """Return one key's history, scanning only its bucket, whose files are sorted by key."""
        key_schema = StructType(
            [snapshot.schema(self._history)[name] for name in self._spec.keys]
        )
        key_df = literal_rows(snapshot.spark, key_schema, [key])
        bucket = key_df.selectExpr(self._parts.number).first()
        history_df = snapshot.read(self._history, self._parts.holding(list(bucket)))
        for name, value in zip(self._spec.keys, key, strict=True):
            history_df = history_df.where(col(name) == value)
        return history_df

    def _current_rows(
        self, run: Run, images_df: DataFrame, load_time: datetime
    ) -> DataFrame:
        """Return the updated current row for each key in the batch."""
        spec, keys = self._spec, list(self._spec.keys)
        position = pack_struct(FEED_ORDER)
        state = comparable_struct(images_df, spec.tracked)
        changes_df = images_df.groupBy(*keys).agg(
            F.min(position).alias("_first"),
            F.max(position).alias("_last"),
            min_by(pack_struct(spec.attributes), position).alias("_earliest"),
            max_by(pack_struct(spec.attributes), position).alias("_latest"),
            (F.min(state) != F.max(state)).alias("_varies"),
        )
        target_df = self._current.read_some(
            run, lambda df: df.join(changes_df, keys, "left_semi")
        )
        joined_df = changes_df.join(
            target_df.select(*keys, pack_struct(target_df.columns).alias("_old")),
            keys,
            "left",
        )

        is_new = expr("_old IS NULL")
        is_earlier = is_new | expr("_first < _old._first")
        is_later = expr("_old._last IS NULL OR _last > _old._last")
        has_changed = null_safe_change(
            "_old", "_latest", spec.tracked, images_df.schema
        )
        rules = {
            **{name: (is_new, col(name)) for name in keys},
            **{name: (is_earlier, col("_earliest")[name]) for name in spec.insert_only},
            **{name: (is_later, col("_latest")[name]) for name in spec.tracked},
            spec.loaded_at: (is_new | has_changed | col("_varies"), instant(load_time)),
            "_first": (is_earlier, col("_first")),
            "_last": (is_later, col("_last")),
        }

        def merge_column(name: str) -> Column:
            old = expr(f"_old.{quote(name)}")
            return (when(*rules[name]).otherwise(old) if name in rules else old).alias(
                name
            )

        merged_df = checkpoint_rows(
            joined_df.select(*map(merge_column, target_df.columns))
        )
        used_keys = self._current.used_values(run, spec.surrogate)
        needs_surrogate = isnull(spec.surrogate)
        inserts_df = with_surrogate_keys(
            merged_df.where(needs_surrogate), used_keys, spec.surrogate, keys
        )
        return merged_df.where(~needs_surrogate).unionByName(inserts_df)
