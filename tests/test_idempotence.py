"""Test the idempotence check. All rows, including the corrupted strings, are synthetic."""

import re

import pytest
from pyspark.sql.functions import expr

from chronodim.operators.audits import check_idempotent
from tests.support import day, frame, get_physical_plan

SCHEMA = "id INT, a STRING, b STRING, stamp TIMESTAMP_NTZ"


def run_idempotence_check(first_df, second_df):
    """Run ``check_idempotent`` on a stub load that returns ``first_df``, then ``second_df``."""
    results = {day(1): first_df, day(2): second_df}
    return check_idempotent(
        lambda dim_df, load_time: results[load_time], first_df, *results
    )


def test_shuffles_row_hash_instead_of_raw_columns():
    df = frame(SCHEMA, [(1, "a", "b", day(0))])
    plan = get_physical_plan(run_idempotence_check(df, df))
    (shuffle_key,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert re.search(rf"sha2\(.* AS {shuffle_key}\b", plan)


def test_near_identical_rows_count_as_changed():
    pairs = [
        ((None, "x", None), ("", "x", None)),
        ((None, "x", None), ("x", None, None)),
        ((None, "x", None), ("null", "x", None)),
        (("a|", "b", None), ("a", "|b", None)),
        (('a","', "b", None), ("a", '","b', None)),
        (("a", "b", None), ("A", "b", None)),
        (("a", "b", None), ("a ", "b", None)),
        (("a", "b", day(0)), ("a", "b", day(0).replace(microsecond=1))),
    ]
    first_df, second_df = (
        frame(SCHEMA, [(n, *row) for n, row in enumerate(rows)]) for rows in zip(*pairs)
    )
    assert run_idempotence_check(first_df, second_df).first() == (8, 8, 8, False)


@pytest.mark.parametrize(
    ("first", "second", "verdict"),
    [
        ([], [], (0, 0, 0, True)),
        ([1, 1, None, None], [None, 1, None, 1], (4, 4, 0, True)),
        ([1, 1, None], [1, None, None], (3, 3, 1, False)),
        ([1, 1], [1], (2, 1, 0, False)),
    ],
    ids=["empty", "reordered", "other repeats", "lost"],
)
def test_null_and_duplicate_rows_are_counted_individually(first, second, verdict):
    results = (frame(SCHEMA, [(key,) for key in keys]) for keys in (first, second))
    assert run_idempotence_check(*results).first() == verdict


@pytest.mark.parametrize(
    ("before", "after", "changed"),
    [
        ("double('0.0')", "double('-0.0')", 0),
        ("double('NaN')", "double('NaN')", 0),
        ("1", "bigint(1)", 0),
        ("map(1, 'a', 2, 'b')", "map(2, 'b', 1, 'a')", 0),
        ("array('a', NULL)", "array(NULL, 'a')", 1),
        ("string(X'FE')", "string(X'FF')", 1),
        (
            "TIMESTAMP '2024-11-03 01:30:00-04:00'",
            "TIMESTAMP '2024-11-03 01:30:00-05:00'",
            1,
        ),
    ],
)
def test_comparison_follows_spark_equality_semantics(spark, before, after, changed):
    results = (
        spark.range(1).select(expr(value).alias("odd name"))
        for value in (before, after)
    )
    assert run_idempotence_check(*results).first().rows_changed == changed
