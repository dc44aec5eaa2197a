import hashlib
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from chronodim import DimSpec, Remembered
from chronodim.functions.compare import loose_change, null_safe_change
from chronodim.functions.hashing import hashdiff
from chronodim.functions.strict_json import json_object
from chronodim.functions.text import ascii_fold
from chronodim.functions.time import is_valid_at, instant, seconds_between
from tests.support import day, frame


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_only_safe_hash_avoids_null_and_delimiter_collisions():
    df = frame(
        "a STRING, b STRING", [(None, ""), ("", None), ("a", "|bc"), ("a|", "bc")]
    )
    assert len(set(values(df, hashdiff(["a", "b"])))) == 2
    assert len(set(values(df, hashdiff(["a", "b"], "safe")))) == 4


@pytest.mark.parametrize(
    ("kind", "different"),
    [
        ("ARRAY<STRING>", [["a, b"], ["a", "b"], [None], ["null"], [], [""], None]),
        (
            "STRUCT<a: STRING, b: STRING>",
            [("x, y", "z"), ("x", "y, z"), (None, None), None],
        ),
        ("ARRAY<TIMESTAMP_NTZ>", [[day(0)], [day(1e-10)]]),
    ],
)
def test_safe_hash_distinguishes_nested_values(kind, different):
    df = frame(f"v {kind}", zip(different))
    assert len(set(values(df, hashdiff(["v"], "safe")))) == len(different)


def test_safe_hash_ignores_map_entry_order(spark):
    df = spark.sql("VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)) AS maps (v)")
    assert len(set(values(df, hashdiff(["v"], "safe", df.schema)))) == 1


def test_json_object_rejects_duplicate_keys_at_any_depth():
    # Synthetic JSON lines; the last two intentionally contain duplicate keys.
    lines = ['{"a": {"a": 1}}', '{"a": 1, "a": 2}', '{"unknown": {"b": 1, "b": 2}}']
    is_valid = json_object("line").isNotNull()
    assert values(frame("line STRING", zip(lines)), is_valid) == [True, False, False]


def test_safe_hash_prefixes_values_with_byte_length():
    df = frame("a STRING, b STRING, c STRING, d INT", [("é", None, "", 7)])
    expected = hashlib.md5("2:é|N|0:|1:7".encode()).hexdigest()
    assert values(df, hashdiff(df.columns, "safe")) == [expected]


def test_loose_change_misses_updates_to_null_and_flags_null_old_values():
    pairs = [("x", "x"), ("x", "y"), ("x", None), (None, "x"), (None, None)]
    df = frame("a STRING, b STRING", pairs).selectExpr(
        "struct(a v) old", "struct(b v) new"
    )
    assert values(df, null_safe_change("old", "new", ["v"])) == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert values(df, loose_change("old", "new", ["v"])) == [
        False,
        True,
        False,
        True,
        True,
    ]


def test_map_comparison_ignores_entry_order(spark):
    df = spark.sql("""SELECT struct(map('a', 1, 'b', 2) AS v) AS old, struct(v) AS new
           FROM VALUES (map('b', 2, 'a', 1)), (map('a', 1, 'b', 3)) AS maps (v)""")
    is_changed = null_safe_change("old", "new", ["v"], df.select("old.*").schema)
    assert values(df, is_changed) == [False, True]


def test_validity_intervals_are_half_open():
    intervals = [(1, 2), (2, 3), (2, None), (3, None), (2, 2)]
    df = frame(
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
        [map(day, bounds) for bounds in intervals],
    )
    assert values(df, is_valid_at(day(2))) == [False, True, True, False, False]


def test_durations_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    end = datetime(2024, 3, 10, 4)
    elapsed = seconds_between(instant(start), instant(end))
    assert values(spark.range(1), elapsed) == [Decimal("5399.5")]


def test_instant_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="no zone"):
        instant(datetime(2024, 1, 1, tzinfo=UTC))


def test_ascii_fold_only_trims_spaces_and_lowercases_ascii():
    assert values(frame("t STRING", [("  ÉCOLE\t ",)]), ascii_fold(col("t"))) == [
        "École\t"
    ]


@pytest.mark.parametrize(
    "roles",
    [
        {"keys": ()},
        {"keys": "id"},
        {"insert_only": ("v",)},
        {"tracked": ("valid_to",)},
        {"tracked": ("_v",)},
        {"hashing": "sha"},
        {"remembered": (Remembered("w", "prev_w", "w_changed_at"),)},
    ],
)
def test_dim_spec_rejects_invalid_configuration(roles):
    with pytest.raises(ValueError):
        DimSpec(**{"keys": ("id",), "tracked": ("v",), **roles})
