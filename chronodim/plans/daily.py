"""Daily load of one snapshot into all four SCD types, using a shared load timestamp."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from chronodim.errors import ChronodimError
from chronodim.functions.columns import quote
from chronodim.functions.time import timestamp_literal
from chronodim.operators.constraints import require_primary_key
from chronodim.operators.joins import labelled_union, union_all
from chronodim.operators.schema import (
    history_schema,
    overwrite_schema,
    versioned_schema,
)
from chronodim.operators.type2 import CLOSE_MISSING
from chronodim.plans.steps import load_type1, load_type2, load_type3, load_type4
from chronodim.session import run_concurrently
from chronodim.sources.declared import Source
from chronodim.sources.store import Run, Store, StoreSnapshot
from chronodim.spec import DimSpec

# Each dimension has its own store, so it can be committed or retried independently.
DIMENSION_TABLES = {
    "type1": ("scd1",),
    "type2": ("scd2",),
    "type3": ("scd3",),
    "type4": ("scd4_current", "scd4_history"),
}
_TABLE_TO_DIMENSION = {
    table: dimension
    for dimension, tables in DIMENSION_TABLES.items()
    for table in tables
}


@dataclass(frozen=True)
class WarehouseSpec:
    """Specs for one entity in all four SCD types. Each needs a surrogate key and an audit column."""

    type1: DimSpec
    type2: DimSpec
    type3: DimSpec
    type4: DimSpec


class Warehouse:
    """The five SCD tables for one entity, stored under one location.

    ``start_from`` maps table names to external Parquet tables used to seed missing tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        specs: WarehouseSpec,
        start_from: Mapping[str, Source] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.specs = specs
        self.stores = {
            name: Store(spark, f"{location}/{name}") for name in DIMENSION_TABLES
        }
        self._start_from = start_from or {}

    def read(self, table: str) -> DataFrame | None:
        """Read the table, falling back to its seed source. Return None if neither exists."""
        snapshot = self.stores[_TABLE_TO_DIMENSION[table]].latest()
        if table in snapshot:
            return snapshot.read(table)
        seed_source = self._start_from.get(table)
        return seed_source and seed_source.read_checked(self.spark)

    def around(
        self, table: str, run_id: str
    ) -> tuple[StoreSnapshot, StoreSnapshot, datetime]:
        """Return the table's store snapshots before and after a committed run, and the run time."""
        store = self.stores[_TABLE_TO_DIMENSION[table]]
        commit = store.finished(run_id)
        if commit is None:
            raise ChronodimError(
                f"run {run_id} has not finished in {_TABLE_TO_DIMENSION[table]}"
            )
        return *store.around(commit), commit.at

    def create(self, source: StructType) -> None:
        """Seed missing tables, or create them with schemas derived from the source schema."""
        schemas = {
            "scd1": overwrite_schema(source, self.specs.type1),
            "scd2": versioned_schema(source, self.specs.type2),
            "scd3": overwrite_schema(source, self.specs.type3),
            "scd4_current": overwrite_schema(source, self.specs.type4),
            "scd4_history": history_schema(source, self.specs.type4),
        }
        for dimension, tables in DIMENSION_TABLES.items():
            run = self.stores[dimension].begin("create", None)
            if any(table not in run for table in tables):
                for table in tables:
                    if table not in run and table in self._start_from:
                        run.adopt(
                            table,
                            self._start_from[table].location,
                            self.read(table).schema,
                        )
                    run.create(table, schemas[table])
                run.commit()

    def load(self, source: DataFrame, run_id: str, at: datetime) -> list[str]:
        """Load a full snapshot into every dimension that has not yet committed ``run_id``.

        A source with null or duplicate keys is rejected before anything is written. A retry reuses
        the load time of the dimensions already committed. Returns the dimensions this call loaded.
        """
        require_primary_key(source, self.specs.type1.keys)
        return self.load_checked(source, run_id, at)

    def load_checked(
        self,
        source: DataFrame,
        run_id: str,
        at: datetime,
        spared: DataFrame | None = None,
    ) -> list[str]:
        """Like :meth:`load`, but skip key validation. Keys in ``spared`` don't count as missing."""
        specs = self.specs
        self.create(source.schema)
        commits = (store.finished(run_id) for store in self.stores.values())
        at = next((commit.at for commit in commits if commit), at)

        def load_dimension(dimension: str, run: Run) -> None:
            tables = DIMENSION_TABLES[dimension]
            if dimension == "type1":
                load_type1(run, *tables, source, specs.type1, repeats="none")
            elif dimension == "type2":
                load_type2(
                    run,
                    *tables,
                    source,
                    specs.type2,
                    CLOSE_MISSING,
                    repeats="none",
                    spared=spared,
                )
            elif dimension == "type3":
                load_type3(run, *tables, source, specs.type3, repeats="none")
            else:
                load_type4(run, *tables, source, specs.type4, repeats="none")

        def load_once(dimension: str) -> bool:
            return self.stores[dimension].run_once(
                run_id, at, lambda run: load_dimension(dimension, run)
            )

        load_results = run_concurrently(self.spark, load_once, DIMENSION_TABLES)
        return [
            dimension
            for dimension, loaded in zip(DIMENSION_TABLES, load_results)
            if loaded
        ]

    def report(self, run_id: str) -> DataFrame:
        """Return a committed run's ``inserted``, ``updated`` and ``rows_after`` counts per table.

        Counts are computed from the stored tables, so the report is reproducible at any later time.
        """
        timestamp_cols = {
            "scd1": self.specs.type1.stamps,
            "scd2": ("valid_from", "valid_to"),
            "scd3": self.specs.type3.stamps,
            "scd4_current": self.specs.type4.stamps,
            "scd4_history": ("changed_at",),
        }
        deltas = {}
        for table, columns in timestamp_cols.items():
            before, after, run_ts = self.around(table, run_id)
            predicates = (
                f"{quote(column)} = {timestamp_literal(run_ts)}" for column in columns
            )
            deltas[table] = _row_count_deltas(
                before.read(table), after.read(table), " OR ".join(predicates)
            )
        return (
            labelled_union("table_name", deltas)
            .groupBy("table_name", "stamped_row")
            .agg(expr("sum(sign) AS gained"), expr("count_if(sign = 1) AS held"))
            .groupBy("table_name")
            .agg(
                expr("sum(gained) FILTER (WHERE stamped_row IS NULL) AS inserted"),
                expr("count(stamped_row) FILTER (WHERE gained > 0) AS written"),
                expr("sum(held) FILTER (WHERE stamped_row IS NULL) AS rows_after"),
            )
            .selectExpr(
                "table_name", "inserted", "written - inserted AS updated", "rows_after"
            )
        )


def _row_count_deltas(
    before: DataFrame, after: DataFrame, run_ts_filter: str
) -> DataFrame:
    """Emit a ``sign`` of -1 for each row in ``before`` and 1 for each row in ``after``.

    These signs sum to the net change in row count and require no column reads. Rows matching
    ``run_ts_filter`` are emitted again with their JSON in ``stamped_row``. Those signs have a
    positive sum only for rows the run wrote, and files without a matching timestamp are skipped.
    """
    delta_dfs = [before.sparkSession.sql("SELECT 0 AS sign")]
    for df, sign_expr in ((before, "-1 AS sign"), (after, "1 AS sign")):
        matched_df = df.where(run_ts_filter).selectExpr(
            sign_expr, "to_json(struct(*)) AS stamped_row"
        )
        delta_dfs += [df.selectExpr(sign_expr), matched_df]
    return union_all(delta_dfs)


def daily_load(
    source: DataFrame,
    location: str,
    run_id: str,
    at: datetime,
    specs: WarehouseSpec,
    start_from: Mapping[str, Source] | None = None,
) -> DataFrame:
    """Load a full snapshot into the warehouse at ``location`` and return a row count report.

    After a failure, retry with the same ``run_id``; only uncommitted dimensions are loaded.
    """
    warehouse = Warehouse(source.sparkSession, location, specs, start_from)
    warehouse.load(source, run_id, at)
    return warehouse.report(run_id)
