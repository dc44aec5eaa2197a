"""Change detection expressions.

``old`` and ``new`` name the two sides: either DataFrame aliases or struct columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when
from pyspark.sql.types import MapType, StructType

from chronodim.functions.columns import quote
from chronodim.spec import DimSpec

ChangeTest = Callable[[str, str, Sequence[str], StructType | None], Column]


def is_map(name: str, schema: StructType | None) -> bool:
    """Return whether the column is a map, the only common type that Spark cannot compare."""
    return schema is not None and isinstance(schema[name].dataType, MapType)


def comparable_sql(
    name: str, schema: StructType | None, qualifier: str | None = None
) -> str:
    """Return SQL for a comparable form of the column, converting maps to sorted entry arrays."""
    column = f"{qualifier}.{quote(name)}" if qualifier else quote(name)
    return f"sort_array(map_entries({column}))" if is_map(name, schema) else column


def comparable_struct(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack the columns into a struct for null-safe, field-by-field comparison."""
    fields = ", ".join(
        f"{comparable_sql(name, df.schema)} AS {quote(name)}" for name in names
    )
    return expr(f"struct({fields})")


def version_state(df: DataFrame, spec: DimSpec) -> Column:
    """Return the value to compare Type 2 rows on: the hashdiff if stored, else tracked columns."""
    return col("hashdiff") if spec.hashing else comparable_struct(df, spec.tracked)


def null_safe_change(
    old: str, new: str, columns: Sequence[str], schema: StructType | None = None
) -> Column:
    """Return true if any column differs under null-safe equality. Map columns need ``schema``."""
    pairs = [
        (comparable_sql(c, schema, old), comparable_sql(c, schema, new))
        for c in columns
    ]
    return expr(
        " OR ".join(f"{before} IS DISTINCT FROM {after}" for before, after in pairs)
    )


def loose_change(
    old: str, new: str, columns: Sequence[str], schema: StructType | None = None
) -> Column:
    """Return true if any old value is null, or any pair of non-null values differs.

    Equivalent to a hand-written ``old != new OR old IS NULL``. It misses changes to null and
    flags rows containing a null on every run, so use it only to match a load with that logic.
    """
    pairs = [
        (comparable_sql(c, schema, old), comparable_sql(c, schema, new))
        for c in columns
    ]
    predicate = " OR ".join(
        f"{before} IS NULL OR {before} != {after}" for before, after in pairs
    )
    return expr(f"({predicate}) IS TRUE")


def changed_columns(
    old: str, new: str, columns: Sequence[str], schema: StructType | None = None
) -> Column:
    """Return the names of the columns that differ under null-safe equality, in the given order."""
    names = [when(null_safe_change(old, new, [c], schema), c) for c in columns]
    return array_compact(array(*names))
