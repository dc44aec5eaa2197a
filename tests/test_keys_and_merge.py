import pytest
from pyspark.sql.types import StructType

from chronodim import DimSpec
from chronodim.errors import DataCheckFailed
from chronodim.operators.dedupe import latest_per_key
from chronodim.operators.keys import with_consecutive_keys, with_surrogate_keys
from chronodim.operators.merge import keyed_merge, snapshot_merge
from chronodim.operators.schema import with_defaults
from tests.support import to_multiset, day, frame, get_physical_plan


def test_surrogate_keys_are_unique_above_existing_max_and_independent_of_partitioning(
    spark,
):
    existing_df = frame("sk BIGINT", [(3,), (500,)])
    new_df = spark.range(5000)
    keys, repartitioned_keys = (
        dict(with_surrogate_keys(df, existing_df, "sk", ["id"]).collect())
        for df in (new_df, new_df.repartition(3))
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 5000
    assert min(keys.values()) > 500


@pytest.mark.parametrize(("stored", "first"), [([], 1), ([(3,), (500,)], 501)])
def test_consecutive_keys_follow_sort_order_after_deduplication(spark, stored, first):
    df = spark.range(4000).selectExpr("-(id % 2000) AS position")
    keyed_df = with_consecutive_keys(df, frame("sk BIGINT", stored), "sk", ["position"])
    assert sorted(keyed_df.collect()) == list(
        zip(range(-1999, 1), range(first, first + 2000))
    )


def test_merge_expressions_use_pre_update_values():
    target_df = frame(
        "id INT, a INT, b INT, note STRING", [(1, 10, 20, "x"), (2, 10, 20, "y")]
    )
    delta_df = frame("id INT, a INT", [(1, 11), (2, 9), (3, 5)])
    merged_df = keyed_merge(
        target_df,
        delta_df,
        ["id"],
        update={"a": "source.a + target.b", "b": "target.a"},
        update_when="source.a > target.a",
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, 31, 10, "x"), (2, 10, 20, "y"), (3, 5, None, None)]
    )


@pytest.mark.parametrize("keys", [[(1, "a"), (1, "a")], [(1, None)]])
def test_merge_rejects_duplicate_or_null_keys(keys):
    schema_ddl = "id INT, product STRING"
    with pytest.raises(DataCheckFailed, match="'id': 1"):
        keyed_merge(frame(schema_ddl), frame(schema_ddl, keys), ["id", "product"])


def test_defaults_fill_missing_columns_but_not_explicit_nulls():
    schema = StructType.fromDDL("author STRING, at TIMESTAMP_NTZ, note STRING")
    filled_df = with_defaults(
        frame("author STRING", [(None,)]), schema, {"author": "x", "at": day(1)}
    )
    assert to_multiset(filled_df) == to_multiset([(None, day(1), None)])


def test_latest_per_key_keeps_entire_row_and_breaks_ties_deterministically():
    spec = DimSpec(keys=("id",), tracked=("v",))
    rows = [(1, "old", day(1)), (1, None, day(2)), (2, "a", day(1)), (2, "b", day(1))]
    rows += [(None, "no key", day(9)), (3, "no time", None)]
    for input_rows in (rows, rows[::-1]):
        latest_df = latest_per_key(
            frame("id INT, v STRING, updated_at TIMESTAMP_NTZ", input_rows), spec
        )
        assert to_multiset(latest_df) == to_multiset(
            [(1, None, day(2)), (2, "b", day(1))]
        )
    assert "partial_max" in get_physical_plan(latest_df)


def test_snapshot_merge_uses_one_shuffle_and_matches_keyed_merge(spark):
    target_rows = [
        (1, 1, "a", 0),
        (2, 1, "b", 0),
        (3, None, "c", 0),
        (4, 2, "d", 0),
        (5, 3, "e", 0),
    ]
    target_df = frame("sk BIGINT, id INT, v STRING, updates INT", target_rows)
    snapshot_df = frame(
        "id INT, v STRING", [(1, "a"), (2, None), *((n, "f") for n in range(9, 900))]
    )
    merge_options = {
        "update": {"v": "source.v", "updates": "target.updates + 1"},
        "update_when": "target.v IS DISTINCT FROM source.v",
        "surrogate": "sk",
    }
    merged_df = snapshot_merge(target_df, snapshot_df, ["id"], **merge_options)
    assert get_physical_plan(merged_df).count("Exchange hash") == 1
    assert to_multiset(merged_df) == to_multiset(
        keyed_merge(target_df, snapshot_df, ["id"], **merge_options)
    )
