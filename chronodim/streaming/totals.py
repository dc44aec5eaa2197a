"""Running totals over streams with duplicate and arbitrarily late records.

Deduplication keeps the IDs seen so far in streaming state. With unbounded lateness they cannot
expire, so use the RocksDB state store from :data:`~chronodim.session.STATE_SETTINGS`, which keeps
them on disk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from chronodim.sources.store import Run, Store
from chronodim.streaming.batches import foreach_batch_once


def stream_totals(
    records_df: DataFrame,
    store: Store,
    table: str,
    id_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataStreamWriter:
    """Deduplicate records by ``id_col`` and update the running totals in ``table``.

    ``aggregate`` reduces a batch of new records to one row per combination of ``group_cols``. Its
    other columns are added to the stored totals, except for ``max_cols``, which keep the maximum.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        # Materialize the batch first. Using it directly would repeat the deduplication for every
        # action, and would run without adaptive execution, which is disabled for stateful streams.
        increments_df = aggregate(run.replace(f"{table}_batch", batch_df))
        run.create(table, increments_df.schema)
        agg_exprs = [
            (F.max if c.name in max_cols else F.sum)(c.name)
            .cast(c.dataType)
            .alias(c.name)
            for c in increments_df.schema
            if c.name not in group_cols
        ]
        run.replace(
            table,
            run.read(table)
            .unionByName(increments_df)
            .groupBy(*group_cols)
            .agg(*agg_exprs),
        )

    return foreach_batch_once(
        records_df.dropDuplicates([id_col]), store, table, process_batch
    )


def stream_feed_activity(
    feed_df: DataFrame, store: Store, table: str
) -> DataStreamWriter:
    """Maintain daily counts of a change feed's records, inserts, updates and deletes."""

    def count_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(expr("to_date(committed_at) AS commit_date")).agg(
            expr("count(*) AS records"),
            expr("count_if(change_action = 'INSERT' AND NOT is_update) AS inserts"),
            expr("count_if(change_action = 'INSERT' AND is_update) AS updates"),
            expr("count_if(change_action = 'DELETE' AND NOT is_update) AS deletes"),
            expr("max(committed_at) AS last_committed_at"),
        )

    records_df = feed_df.select(
        "change_id", "change_action", "is_update", "committed_at"
    )
    return stream_totals(
        records_df,
        store,
        table,
        "change_id",
        count_by_day,
        ["commit_date"],
        ["last_committed_at"],
    )
