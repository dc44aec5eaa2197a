import pytest
from pyspark.sql import functions as F

from chronodim.llm import mixing
from tests.llm.corpus import TABLES, with_clashing_columns
from tests.support import to_multiset, frame, get_physical_plan

SOURCES_SCHEMA = "source STRING, source_size BIGINT, weight DOUBLE"
RATES_SCHEMA = "source STRING, rate DOUBLE"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last():
    names = ["B", "a", "src10", "src2", "￿", "😀", None]
    weighted_df = mixing.assign_round_robin_weights(
        frame("source STRING", zip(names[::-1])), [1, 2, 3]
    )
    assert to_multiset(weighted_df) == to_multiset(zip(names, [1, 2, 3, 1, 2, 3, 1]))


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    # Capping the tiny source pushes the small one over its limit too.
    sources = [("tiny", 10, 1), ("small", 70, 1), ("big", 820, 1), (None, 100, 0.5)]
    rates_df = mixing.source_rates(
        frame(SOURCES_SCHEMA, [*sources, ("none", 0, 1.5), ("unwanted", 0, None)])
    )
    assert dict(rates_df.select("source", "target").collect()) == pytest.approx(
        {
            "tiny": 30,
            "small": 210,
            "big": 760 / 1.5,
            None: 380 / 1.5,
            "none": 0,
            "unwanted": 0,
        }
    )


def test_copy_count_is_floor_or_ceiling_of_rate_regardless_of_partitioning(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "get(array('a', 'b'), int(id % 3)) source"
    )
    rates_df = frame(RATES_SCHEMA, [("a", 0.25), ("b", 3.0), (None, 1.5)])
    mixed_df = mixing.mix_sources(docs_df, rates_df)
    copy_counts = mixed_df.groupBy("source", "doc_id").count().groupBy("source")
    actual = {
        source: stats
        for source, *stats in copy_counts.agg(F.sum("count"), F.max("count")).collect()
    }
    assert actual == {
        "a": [pytest.approx(750, rel=0.1), 1],
        "b": [9000, 3],
        None: [pytest.approx(4500, rel=0.02), 2],
    }
    assert to_multiset(
        mixing.mix_sources(docs_df.repartition(5), rates_df)
    ) == to_multiset(mixed_df)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "hashpartitioning" not in get_physical_plan(mixed_df)


def test_sizing_and_mixing_handle_edge_cases_and_preserve_schema():
    rows = [
        (1, "a b\tc", None, "s"),
        (1, "a b\tc", None, "s"),
        (None, None),
        (2, "w " * 200_000),
    ]
    docs_df = with_clashing_columns(frame(TABLES["documents"], rows))
    assert to_multiset(
        mixing.source_sizes(mixing.document_sizes(docs_df))
    ) == to_multiset([("s", 6), (None, 200_000)])
    mixed_df = mixing.mix_sources(
        docs_df, frame(RATES_SCHEMA, [("s", 2.0), (None, 2.0)])
    )
    assert (mixed_df.dtypes, to_multiset(mixed_df)) == (
        docs_df.dtypes,
        to_multiset(docs_df.union(docs_df)),
    )
