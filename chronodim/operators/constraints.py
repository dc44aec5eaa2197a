"""Database-style constraints, implemented as checks that return DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from chronodim.errors import DataCheckFailed
from chronodim.functions.columns import all_not_null, quote
from chronodim.operators.joins import union_all

MAX_ERROR_EXAMPLES = 5


def refuse(
    violations: DataFrame, message: str, error: type[Exception] = DataCheckFailed
) -> None:
    """Raise ``error`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise error(f"{message}, such as {[row.asDict() for row in examples]}")


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DataCheckFailed` if any key is null or duplicated."""
    counts = df.groupBy(*keys).agg(expr("count(*) AS row_count"))
    refuse(
        counts.where(expr("row_count > 1") | ~all_not_null(keys)),
        "null or repeated keys",
    )


def check_unique(
    df: DataFrame, keys: Sequence[str], compare: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys that appear in more than one row.

    ``row_count`` counts the rows and ``states`` counts their distinct values of the ``compare``
    columns, which distinguishes harmless duplicates from conflicting records.
    """
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys, *compare)
        .agg(expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(expr("sum(_copies) AS row_count"), expr("count(*) AS states"))
        .where("row_count > 1")
    )


def check_max_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Count the values that exceed each column's length limit in code points, in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_length"),
            expr(f"count({quote(name)}) AS values_checked"),
            expr(f"count_if(length({quote(name)}) > {limit}) AS too_long"),
            expr(f"max(length({quote(name)})) AS longest"),
        )
        for name, limit in limits.items()
    ]
    return df.agg(array(*column_stats).alias("reports")).select(inline("reports"))


def check_columns(
    df: DataFrame, tests: Mapping[str, Sequence[str]], strict: bool = False
) -> DataFrame:
    """Run each column's ``not_null`` and ``unique`` tests and return one row per test.

    ``failures`` counts null rows for ``not_null`` and distinct duplicated values for ``unique``.
    With ``strict``, a failed test raises :class:`DataCheckFailed`.
    """
    column_tests = [
        (test, name) for name, test_names in tests.items() for test in test_names
    ]
    if unknown := {test for test, _ in column_tests} - {"not_null", "unique"}:
        raise ValueError(f"unknown tests: {sorted(unknown)}")

    # Each metrics DataFrame is a single row: all null counts first, then one per duplicate count.
    null_counts = []
    duplicate_counts = []
    results = []
    for index, (test, name) in enumerate(column_tests):
        alias = f"failures_{index}"
        if test == "not_null":
            null_counts.append(f"count_if({quote(name)} IS NULL) AS {alias}")
        else:
            duplicate_counts.append(
                check_unique(df, [name]).selectExpr(f"count(*) AS {alias}")
            )
        results.append(
            struct(
                lit(test).alias("test_name"),
                lit(name).alias("column_name"),
                expr("max(rows_checked) AS rows_checked"),
                expr(f"max({alias}) AS failures"),
            )
        )
    metrics = [
        df.selectExpr("count(*) AS rows_checked", *null_counts),
        *duplicate_counts,
    ]
    report = (
        union_all(metrics)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("passed", expr("failures = 0"))
    )
    if strict:
        refuse(report.where("NOT passed"), "failed source tests")
    return report
