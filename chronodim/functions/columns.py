"""Helpers for quoting column names and building column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated SQL argument list."""
    return ", ".join(map(quote, names))


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the columns into a struct. It is never null, so a null after a join means no match."""
    return expr(f"struct({quoted(names)})")


def all_not_null(names: Iterable[str]) -> Column:
    """Build a condition that all columns are non-null, in a form that allows predicate pushdown."""
    return expr(" AND ".join(f"{quote(name)} IS NOT NULL" for name in names))


def as_column(value: Column | str) -> Column:
    """Convert a SQL expression to a Column, or return an existing Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def field_as_text(
    struct_col: str, fields: Iterable[str], field_name_col: str
) -> Column:
    """Select the struct field named by the value of ``field_name_col``, cast to string."""
    cases = (
        f"WHEN {name!r} THEN CAST({struct_col}.{quote(name)} AS STRING)"
        for name in fields
    )
    return expr(f"CASE {quote(field_name_col)} {' '.join(cases)} END")


def explode_rows_sql(names: Sequence[str], *rows: Sequence[str]) -> str:
    """Build SQL that explodes one row into several, each given as one expression per column name.

    Unlike ``stack``, it accepts structs whose fields differ in nullability.
    """
    structs = (
        ", ".join(f"{value} AS {name}" for value, name in zip(row, names))
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
