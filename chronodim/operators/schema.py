"""Schemas for each type of dimension table, and helpers to conform DataFrames to them."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chronodim.errors import SchemaDrift
from chronodim.functions.columns import quote
from chronodim.functions.time import instant
from chronodim.spec import DimSpec


def overwrite_schema(source_schema: StructType, spec: DimSpec) -> StructType:
    """Build the schema for a table with one row per key: Type 1, Type 3 or a Type 4 current table."""
    fields = _fields_of_type(spec.surrogates, LongType())
    for field in _copy_fields(source_schema, [*spec.keys, *spec.attributes]):
        previous_cols = [
            type3.previous for type3 in spec.remembered if type3.column == field.name
        ]
        fields += [field, *_fields_of_type(previous_cols, field.dataType)]
    timestamp_cols = [*spec.stamps, *(type3.changed_at for type3 in spec.remembered)]
    return StructType(fields + _fields_of_type(timestamp_cols, TimestampNTZType()))


def versioned_schema(source_schema: StructType, spec: DimSpec) -> StructType:
    """Build the schema for a Type 2 table."""
    return StructType(
        _fields_of_type(spec.surrogates, LongType())
        + _copy_fields(source_schema, [*spec.keys, *spec.attributes])
        + _fields_of_type(["hashdiff"] if spec.hashing else [], StringType())
        + _fields_of_type(["valid_from", "valid_to"], TimestampNTZType())
        + _fields_of_type(["is_current"], BooleanType())
        + _fields_of_type(spec.stamps, TimestampNTZType())
    )


def history_schema(source_schema: StructType, spec: DimSpec) -> StructType:
    """Build the schema for a Type 4 history table."""
    return StructType(
        _fields_of_type(["history_key"], LongType())
        + _copy_fields(source_schema, [*spec.keys, *spec.tracked])
        + _fields_of_type(["changed_at"], TimestampNTZType())
        + _fields_of_type(["changed_by"], StringType())
    )


def _fields_of_type(names: Iterable[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _copy_fields(source_schema: StructType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, source_schema[name].dataType) for name in names]


def literal(value: object) -> Column:
    """Convert a Python value to a literal column. Datetimes become timestamps without a time zone."""
    return instant(value) if isinstance(value, datetime) else lit(value)


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals, like ``VALUES``, without Python workers."""
    values = array(*(struct(*map(literal, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(ArrayType(schema)))
    )


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Project ``df`` to exactly the columns of ``schema``, applying defaults as an ``INSERT`` does.

    Missing columns are filled with their default, or null. Existing nulls are preserved.
    """
    defaults = defaults or {}
    missing_cols = {
        field.name: literal(defaults.get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    filled = df.withColumns(missing_cols) if missing_cols else df
    return filled.selectExpr(*map(quote, schema.names))


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise :class:`SchemaDrift` if column names or types differ, ignoring order and nullability."""
    actual_cols, expected_cols = (
        {f.simpleString() for f in schema} for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise SchemaDrift(
            f"{table} lacks {sorted(actual_cols - expected_cols)} and expects {sorted(expected_cols - actual_cols)}"
        )
