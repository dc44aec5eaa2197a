"""Atomic, idempotent writes on plain Parquet.

Parquet has no ``MERGE``, and overwriting a folder that a job also reads destroys its data. A run
therefore writes only to new folders, then publishes a small *commit record* listing the folders
that make up each table. Readers resolve tables through commit records, so an incomplete run is
invisible, a committed run is never repeated, and all tables in a run are updated atomically.

Files are never overwritten or deleted. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronodim.errors import OutsideRetention, RunOutOfOrder
from chronodim.operators.schema import literal_rows, require_schema
from chronodim.sources.files import Folder
from chronodim.sources.parts import PartitionFilter, PartitionSpec

RETENTION = timedelta(days=90)
# Number of appends of similar age that are compacted into one.
MERGE_FAN_IN = 8

_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<write>.*/(?P<run>\d{10})-[0-9a-f]{32})(/[^/]+)?"
)


@dataclass(frozen=True)
class CommitRecord:
    """Metadata of a committed run, encoded in the file name so that one listing finds any run."""

    number: int
    at: datetime
    run_id: str

    @property
    def file_name(self) -> str:
        timestamp = self.at.isoformat().replace(":", "")
        return f"{self.number:010d}_{timestamp}{self.suffix(self.run_id)}"

    @staticmethod
    def suffix(run_id: str) -> str:
        return f"_{quote(run_id, safe='')}.json"

    @classmethod
    def from_file_name(cls, name: str) -> Self:
        number, timestamp, run_id = name.removesuffix(".json").split("_", 2)
        return cls(int(number), datetime.fromisoformat(timestamp), unquote(run_id))


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, in Spark's JSON format, and the Parquet folders that hold its rows."""

    schema: dict
    folders: list[str]

    def rebased(self, old_root: str, new_root: str) -> Self:
        """Return a copy with the path prefix ``old_root`` replaced by ``new_root``."""
        paths = [
            new_root + f[len(old_root) :] if f.startswith(f"{old_root}/") else f
            for f in self.folders
        ]
        return type(self)(self.schema, paths)

    def writes(self) -> list[tuple[int, list[str]]]:
        """Return each write's run number and folders, oldest first. External files use run 0."""
        grouped: dict[str, tuple[int, list[str]]] = {}
        for folder in self.folders:
            match = _WRITE_FOLDER_PATTERN.fullmatch(folder)
            write_path, run_number = (
                (match["write"], int(match["run"])) if match else (folder, 0)
            )
            grouped.setdefault(write_path, (run_number, []))[1].append(folder)
        return list(grouped.values())


class StoreSnapshot:
    """A consistent view of a store's tables as of one run."""

    def __init__(self, spark: SparkSession, files: dict[str, TableFiles]):
        self.spark = spark
        self.files = files

    def __contains__(self, table: str) -> bool:
        return table in self.files

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.files[table].schema)

    def read(self, table: str, only: PartitionFilter | None = None) -> DataFrame:
        """Read the table, optionally pruned to the folders that match the ``only`` filter."""
        return self._scan(
            self.schema(table), list(filter(only, self.files[table].folders))
        )

    def read_last_write(self, table: str) -> DataFrame:
        """Read only the rows from the table's most recent append or replace."""
        writes = self.files[table].writes()
        return self._scan(self.schema(table), writes[-1][1] if writes else [])

    def read_keys(self, table: str, key: str) -> DataFrame:
        """Read the maximum ``key`` cached by :meth:`Run.note_highest`, or else all its values."""
        max_key_table = _max_key_table_name(table)
        return self.read(max_key_table if max_key_table in self else table).select(key)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)


class Run(StoreSnapshot):
    """An open transaction. It reads its own writes, which others see only after ``commit``."""

    def __init__(
        self, store: "Store", commit_record: CommitRecord, start: StoreSnapshot
    ):
        super().__init__(store.spark, dict(start.files))
        self._store = store
        self.receipt = commit_record
        self.at = commit_record.at

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.files.setdefault(table, TableFiles(schema.jsonValue(), []))

    def adopt(self, table: str, location: str, schema: StructType) -> None:
        """Register external Parquet files as a table, without copying or modifying them."""
        self.drop(table)
        self.files[table] = TableFiles(
            schema.jsonValue(), [Folder(self.spark, location).uri()]
        )

    def drop(self, *tables: str) -> None:
        """Drop tables if they exist. Their files are retained for earlier snapshots."""
        dropped = {*tables, *map(_max_key_table_name, tables)}
        self.files = {
            name: files for name, files in self.files.items() if name not in dropped
        }

    def replace(
        self,
        table: str,
        df: DataFrame,
        parts: PartitionSpec | None = None,
        only: PartitionFilter | None = None,
    ) -> DataFrame:
        """Replace the table, or the folders matching ``only``, and read back the written rows."""
        new_folders = self._write(df, table, parts)
        retained = [
            folder for folder in self.files[table].folders if only and not only(folder)
        ]
        self._set_folders(table, [*retained, *new_folders])
        return self.read_last_write(table)

    def append(
        self, table: str, df: DataFrame, parts: PartitionSpec | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and read back only the appended rows."""
        return self.replace(table, df, parts, only=lambda folder: False)

    def replace_and_archive(
        self, table: str, archive: str, df: DataFrame, done: Column
    ) -> None:
        """Append the rows matching ``done`` to ``archive`` and replace ``table`` with the rest."""
        self.append_apart(df, done, (archive, df.columns), (table, df.columns))
        self._set_folders(table, self.files[table].folders[-1:])

    def append_apart(
        self,
        df: DataFrame,
        condition: Column,
        passing: tuple[str, Sequence[str]],
        failing: tuple[str, Sequence[str]],
    ) -> None:
        """Split ``df`` on ``condition`` and append to two tables, each a ``(name, columns)`` pair.

        A single job writes both, so ``df`` is computed only once.
        """
        for table, columns in (passing, failing):
            self._require_fit(table, df.select(*columns).schema)
        folder = self._new_folder(failing[0])
        flagged_df = df.withColumn("_passes", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("_passes").parquet(folder.location)
        for table, partition in (
            (passing[0], "_passes=true"),
            (failing[0], "_passes=false"),
        ):
            folder.make(partition)
            self._set_folders(
                table, [*self.files[table].folders, f"{folder.location}/{partition}"]
            )

    def merge_appends(self, table: str, parts: PartitionSpec | None = None) -> None:
        """Compact the latest appends once ``MERGE_FAN_IN`` of them span a similar number of runs.

        When called before every append, this keeps both the folder count and write amplification
        logarithmic in the number of runs. No rows are dropped.
        """
        writes = self.files[table].writes() if table in self else []
        runs = [0, *(run_number for run_number, _ in writes)]
        for i in range(len(writes) - 1):
            if 0 < (runs[i + 1] - runs[i]) * MERGE_FAN_IN <= runs[-1] - runs[i]:
                to_compact = [folder for _, folders in writes[i:] for folder in folders]
                df = self._scan(self.schema(table), to_compact)
                new_folders = self._write(df, table, parts, up_to_run=runs[-1])
                folders = [*self.files[table].folders[: -len(to_compact)], *new_folders]
                self.files[table] = TableFiles(self.files[table].schema, folders)
                return

    def note_highest(
        self, table: str, key: str, previous_keys_df: DataFrame | None
    ) -> None:
        """Cache the maximum ``key`` in a one-row table after an append, to avoid later scans.

        ``previous_keys_df`` is the result of :meth:`read_keys` before the append, or None for a new
        table. Any other write to the table invalidates the cached value.
        """
        keys_df = self.read_last_write(table).select(key)
        if previous_keys_df is not None:
            keys_df = keys_df.union(previous_keys_df)
        self.replace(
            _max_key_table_name(table), keys_df.orderBy(key, ascending=False).limit(1)
        )

    def commit(self) -> None:
        """Publish all of the run's writes atomically."""
        self._store.publish(self)

    def _write(
        self,
        df: DataFrame,
        table: str,
        parts: PartitionSpec | None,
        up_to_run: int | None = None,
    ) -> list[str]:
        self._require_fit(table, df.schema)
        folder = self._new_folder(table, up_to_run)
        if parts is None:
            df.write.parquet(folder.location)
            return [folder.location]
        parts.write(df, folder.location)
        partitions = folder.names(f"{parts.name}=*")
        return [f"{folder.location}/{name}" for name in partitions] or [folder.location]

    def _require_fit(self, table: str, schema: StructType) -> None:
        self.create(table, schema)
        require_schema(schema, self.schema(table), table)

    def _new_folder(self, table: str, up_to_run: int | None = None) -> Folder:
        name = f"{up_to_run or self.receipt.number:010d}-{uuid.uuid4().hex}"
        return Folder(self.spark, f"{self._store.location}/{table}/{name}")

    def _set_folders(self, table: str, folders: list[str]) -> None:
        self.files[table] = TableFiles(self.files[table].schema, folders)
        self.files.pop(_max_key_table_name(table), None)


def _max_key_table_name(table: str) -> str:
    return f"{table}_highest_key"


class Store:
    """Versioned tables under one location, updated atomically by each run."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._receipts = Folder(spark, f"{self.location}/_receipts")

    def runs(self) -> list[CommitRecord]:
        """List the committed runs, oldest first."""
        return [
            CommitRecord.from_file_name(name) for name in self._receipts.names("*.json")
        ]

    def finished(self, run_id: str) -> CommitRecord | None:
        """Return the commit record for ``run_id``, or None if it has not committed."""
        names = self._receipts.names(f"*{CommitRecord.suffix(run_id)}")
        commits = map(CommitRecord.from_file_name, names)
        return next((commit for commit in commits if commit.run_id == run_id), None)

    def last_stamp(self) -> datetime:
        """Return the latest commit's timestamp, which is the earliest a new run may use."""
        last = self._last()
        return last.at if last else datetime.min

    def latest(self) -> StoreSnapshot:
        """Return the latest snapshot. Reuse it for consistent reads across tables."""
        return self._after(self._last())

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    def as_of(
        self, at: datetime, now: datetime, retention: timedelta = RETENTION
    ) -> StoreSnapshot:
        """Return the snapshot of the last run with a timestamp at or before ``at``."""
        if at < now - retention:
            raise OutsideRetention(
                f"{at} is more than {retention.days} days before {now}"
            )
        return self._after(
            next((run for run in reversed(self.runs()) if run.at <= at), None)
        )

    def around(self, commit: CommitRecord) -> tuple[StoreSnapshot, StoreSnapshot]:
        """Return the snapshots immediately before and after ``commit``."""
        return self._after(self._last(f"{commit.number - 1:010d}_")), self._after(
            commit
        )

    def expired_folders(
        self, now: datetime, retention: timedelta = RETENTION
    ) -> list[str]:
        """List store-managed folders that no snapshot within ``retention`` needs, for cleanup."""
        runs = self.runs()
        num_expired = max(sum(run.at <= now - retention for run in runs) - 1, 0)

        def get_folders(commits: list[CommitRecord]) -> set[str]:
            tables = (
                files
                for commit in commits
                for files in self._after(commit).files.values()
            )
            return {folder for files in tables for folder in files.folders}

        unreferenced = get_folders(runs[:num_expired]) - get_folders(runs[num_expired:])
        return sorted(
            folder for folder in unreferenced if folder.startswith(f"{self.location}/")
        )

    def run_once(
        self, run_id: str, at: datetime | None, step: Callable[[Run], object]
    ) -> bool:
        """Run and commit ``step`` unless ``run_id`` is already committed. Return whether it ran."""
        if self.finished(run_id):
            return False
        run = self.begin(run_id, at)
        step(run)
        run.commit()
        return True

    def require_in_order(self, run_id: str, at: datetime) -> None:
        """Raise :class:`RunOutOfOrder` if ``at`` is earlier than the latest commit's timestamp."""
        self.begin(run_id, at)

    def begin(self, run_id: str, at: datetime | None) -> Run:
        """Start a run with timestamp ``at``, or with the latest commit's timestamp if None."""
        last = self._last()
        number, earliest = (last.number + 1, last.at) if last else (1, datetime.min)
        if at is not None and at < earliest:
            raise RunOutOfOrder(
                f"{run_id} at {at} is older than {last.run_id} at {last.at}"
            )
        return Run(
            self, CommitRecord(number, at or earliest, run_id), self._after(last)
        )

    def publish(self, run: Run) -> None:
        """Write the commit record for ``run``. Fail if another run has committed since it began."""
        if self._last(f"{run.receipt.number:010d}_"):
            raise RunOutOfOrder(
                f"another run finished while {run.receipt.run_id} was under way"
            )
        # Record store-managed folders as relative paths, so that the store can be moved or copied.
        tables = {
            table: asdict(files.rebased(self.location, "."))
            for table, files in run.files.items()
        }
        self._receipts.publish_text(run.receipt.file_name, json.dumps(tables))

    def _last(self, prefix: str = "") -> CommitRecord | None:
        name = self._receipts.last_name(f"{prefix}*.json")
        return CommitRecord.from_file_name(name) if name else None

    def _after(self, commit: CommitRecord | None) -> StoreSnapshot:
        tables = (
            json.loads(self._receipts.read_text(commit.file_name)) if commit else {}
        )
        files = {
            name: TableFiles(**tables[name]).rebased(".", self.location)
            for name in tables
        }
        return StoreSnapshot(self.spark, files)
