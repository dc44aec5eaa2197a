"""Dimension specifications: keys and column roles."""

from collections import Counter
from dataclasses import dataclass
from typing import Literal

HashEncoding = Literal["plain", "safe"]

WINDOW_COLUMNS = ("valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class Remembered:
    """A Type 3 column and the columns that hold its previous value and change timestamp."""

    column: str
    previous: str
    changed_at: str


@dataclass(frozen=True)
class DimSpec:
    """The column roles of a dimension.

    Type 2 tables add ``valid_from``, ``valid_to`` (exclusive, null while open) and
    ``is_current``. Names that start with an underscore are reserved for internal columns.

    Attributes:
        keys: The business key columns.
        tracked: Attributes compared for change detection. A change triggers a write.
        insert_only: Attributes written when a row or version is created, and never compared.
        overwritten: Attributes of a Type 2 table that are overwritten in all versions of a key
            instead of being versioned.
        remembered: Tracked attributes whose previous value is stored in a Type 3 table.
        surrogate: The generated integer surrogate key column, if any.
        loaded_at: The audit column that holds the load timestamp, if any.
        hashing: The encoding of a Type 2 table's ``hashdiff`` column. If None, no hash is stored
            and the tracked columns are compared directly.
        event_time: The source column that holds the time a record took effect.
        tiebreak: Source columns that break ties between rows with the same key and event time.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    insert_only: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    remembered: tuple[Remembered, ...] = ()
    surrogate: str | None = None
    loaded_at: str | None = None
    hashing: HashEncoding | None = None
    event_time: str = "updated_at"
    tiebreak: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for role in ("keys", "tracked", "insert_only", "overwritten", "tiebreak"):
            if isinstance(getattr(self, role), str):
                raise ValueError(
                    f"{role} takes a sequence of column names, not one string"
                )
        if not self.keys or not self.tracked:
            raise ValueError(
                "a dimension needs at least one key and one tracked column"
            )
        if self.hashing not in (None, "plain", "safe"):
            raise ValueError(f"unknown hash encoding {self.hashing!r}")
        columns = [*self.keys, *self.attributes, *self.surrogates, *self.stamps]
        columns += [
            name for r in self.remembered for name in (r.previous, r.changed_at)
        ]
        role_counts = Counter([*columns, "hashdiff", *WINDOW_COLUMNS])
        if duplicates := [name for name, count in role_counts.items() if count > 1]:
            raise ValueError(f"columns with more than one role: {duplicates}")
        if invalid_names := [
            name for name in columns if name.startswith("_") or "." in name
        ]:
            raise ValueError(
                f"column names may not start with '_' or hold a dot: {invalid_names}"
            )
        if untracked := [
            r.column for r in self.remembered if r.column not in self.tracked
        ]:
            raise ValueError(f"remembered columns must be tracked: {untracked}")

    @property
    def attributes(self) -> tuple[str, ...]:
        """All descriptive columns that come from the source."""
        return (*self.insert_only, *self.overwritten, *self.tracked)

    @property
    def version_values(self) -> tuple[str, ...]:
        """The value columns of a Type 2 version: its attributes, plus ``hashdiff`` if enabled."""
        return (*self.attributes, "hashdiff") if self.hashing else self.attributes

    @property
    def surrogates(self) -> tuple[str, ...]:
        """The surrogate key column as a tuple, empty if unset, for unpacking into a column list."""
        return (self.surrogate,) if self.surrogate else ()

    @property
    def stamps(self) -> tuple[str, ...]:
        """The audit column as a tuple, empty if unset."""
        return (self.loaded_at,) if self.loaded_at else ()

    @property
    def source_order(self) -> tuple[str, ...]:
        """Columns that sort a key's source rows from oldest to newest."""
        return (self.event_time, *self.tiebreak)

    @property
    def version_order(self) -> tuple[str, ...]:
        """Columns that sort and identify a key's Type 2 versions."""
        return ("valid_from", *self.surrogates)
