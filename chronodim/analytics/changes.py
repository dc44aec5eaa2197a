"""Analyze attribute changes between consecutive versions of a dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, expr, isnull

from chronodim.functions.columns import field_as_text, pack_struct, quote
from chronodim.functions.compare import changed_columns, null_safe_change
from chronodim.functions.text import ascii_fold
from chronodim.functions.time import truncate_to_date
from chronodim.operators.reads import version_timeline
from chronodim.operators.timeline import Lag
from chronodim.spec import DimSpec


def column_change_profile(dim_df: DataFrame, spec: DimSpec) -> DataFrame:
    """Return monthly change counts for each tracked column, broken down by change type.

    ``sole_changes`` counts versions where no other tracked column changed. ``cosmetic`` counts
    changes that only affect ASCII case or padding. A column with a high count of either is a
    candidate for overwriting (SCD Type 1) rather than versioning (SCD Type 2).
    """
    old, new = (
        field_as_text(struct, spec.tracked, "column_name")
        for struct in ("_old", "_new")
    )
    return (
        _changed_versions(dim_df, spec, spec.tracked)
        .withColumn(
            "_changed", changed_columns("_old", "_new", spec.tracked, dim_df.schema)
        )
        .withColumn("column_name", explode("_changed"))
        .groupBy(
            truncate_to_date("month", "valid_from").alias("change_month"), "column_name"
        )
        .agg(
            expr("count(*) AS changes"),
            count_distinct(*spec.keys).alias("key_count"),
            count_if(isnull(new)).alias("to_null"),
            count_if(isnull(old)).alias("from_null"),
            expr("count_if(size(_changed) = 1) AS sole_changes"),
            count_if(ascii_fold(old) == ascii_fold(new)).alias("cosmetic"),
        )
    )


def transition_matrix(
    dim_df: DataFrame, spec: DimSpec, column: str, period: str
) -> DataFrame:
    """Count transitions between values of ``column`` for each calendar ``period``.

    ``share`` is the transition count as a fraction of all transitions with the same
    ``from_value`` in that period.
    """
    transitions_df = (
        _changed_versions(dim_df, spec, [column])
        .groupBy(
            truncate_to_date(period, "valid_from").alias("period_start"),
            expr(f"_old.{quote(column)} AS from_value"),
            expr(f"_new.{quote(column)} AS to_value"),
        )
        .agg(expr("count(*) AS moves"), count_distinct(*spec.keys).alias("key_count"))
    )
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("period_start", "from_value")
    )
    return transitions_df.withColumn("share", col("moves") / total_outgoing)


def _changed_versions(
    dim_df: DataFrame, spec: DimSpec, columns: Sequence[str]
) -> DataFrame:
    """Return versions whose ``columns`` (``_new``) differ from the previous version (``_old``)."""
    versions_df = dim_df.select(
        *spec.keys, *spec.version_order, pack_struct(columns).alias("_new")
    )
    return (
        version_timeline(versions_df, spec)
        .scan(_old=Lag("_new"))
        .rows.where("_old IS NOT NULL")
        .where(null_safe_change("_old", "_new", columns, dim_df.schema))
    )
