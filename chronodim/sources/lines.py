"""Strict parsing and per-file schema drift detection for raw JSON lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    collect_list,
    explode_outer,
    isnull,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from chronodim.errors import SchemaDrift
from chronodim.functions.strict_json import (
    field_kind,
    field_names,
    json_object,
    typed_field,
)
from chronodim.operators.constraints import refuse
from chronodim.operators.schema import literal

ACCEPTED = "verdict = 'accepted'"


@dataclass(frozen=True)
class LineFormat:
    """The schema and constraints that each line must satisfy.

    Attributes:
        columns: The schema as a DDL string. Field names are case-sensitive.
        required: Fields that must not be null.
        defaults: Values for missing fields. An explicit null stays null.
        max_lengths: Maximum lengths of string fields, in code points.
    """

    columns: str
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def parse_lines(
    lines: DataFrame, line_format: LineFormat, text_col: str = "raw_line"
) -> DataFrame:
    """Add a ``verdict`` and the declared fields to every line. Invalid lines never fail the job.

    The verdict is the first match among ``malformed``, ``bad_type``, ``missing_required``,
    ``too_long`` and ``accepted``. The parsed fields are meaningful only for accepted lines.
    """
    schema = line_format.schema
    values, type_mismatches = [], []
    for column in schema:
        value = typed_field("_object", column.name, column.dataType)
        json_type = field_kind("_object", column.name)
        if column.name in line_format.defaults:
            default = literal(line_format.defaults[column.name]).cast(column.dataType)
            value = when(isnull(json_type), default).otherwise(value)
        values.append(value.alias(column.name))
        type_mismatches.append(isnull(column.name) & (json_type != "VOID"))

    error_conditions = {
        "bad_type": type_mismatches,
        "missing_required": [isnull(name) for name in line_format.required],
        "too_long": [
            length(name) > limit for name, limit in line_format.max_lengths.items()
        ],
    }
    verdict = when(isnull("_object"), "malformed")
    for error, conditions in error_conditions.items():
        for condition in conditions:
            verdict = verdict.when(condition, error)
    return (
        lines.withColumn("_object", _pushdown_barrier(json_object(text_col)))
        .withColumn("_values", _pushdown_barrier(struct(*values)))
        .select(*lines.columns, "_object", "_values.*")
        .select(
            *lines.columns,
            verdict.otherwise("accepted").alias("verdict"),
            *schema.names
        )
    )


def detect_schema_drift(
    lines: DataFrame,
    line_format: LineFormat,
    file_col: str = "file_name",
    text_col: str = "raw_line",
) -> DataFrame:
    """Compare the union of JSON field names in each file with the declared columns.

    Returns ``lines``, ``objects``, ``extra_columns``, ``missing_columns`` and ``loadable`` for
    each file.
    """
    fields_df = lines.withColumn(
        "_object", _pushdown_barrier(json_object(text_col))
    ).select(
        file_col,
        F.expr("_object IS NOT NULL AS is_object"),
        posexplode_outer(field_names("_object")).alias("position", "name"),
    )
    # Count each line only under its first field name to avoid double counting in per-file totals.
    field_counts = fields_df.groupBy(file_col, "name").agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS lines"),
        F.expr("count_if(coalesce(position, 0) = 0 AND is_object) AS objects"),
    )
    expected = lit(line_format.schema.names)
    actual = collect_list("name")
    return (
        field_counts.groupBy(file_col)
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(objects) AS objects"),
            sort_array(array_except(actual, expected)).alias("extra_columns"),
            sort_array(array_except(expected, actual)).alias("missing_columns"),
        )
        .withColumn(
            "loadable", F.expr("size(extra_columns) + size(missing_columns) = 0")
        )
    )


def require_no_drift(lines: DataFrame, line_format: LineFormat) -> None:
    """Raise :class:`SchemaDrift` with a sample of the affected files if any file has drifted."""
    drifted_files = detect_schema_drift(lines, line_format).where("NOT loadable")
    refuse(
        drifted_files.drop("lines", "objects", "loadable"), "drifted files", SchemaDrift
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot re-evaluate it."""
    return explode_outer(array(expr))
