"""Identity resolution: assign one durable key to all business keys of the same entity."""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chronodim.operators.joins import lookup_join
from chronodim.session import checkpoint_rows

# Arrow batches a task holds in memory at once: one million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def assign_durable_keys(
    df: DataFrame, key: str, match_col: str, max_keys: int
) -> DataFrame:
    """Return each key with its group's smallest key as ``durable_id``, and the ``group_size``.

    Keys that ever had the same non-null ``match_col`` value are linked transitively.
    A value shared by more than ``max_keys`` keys is treated as a placeholder and ignored.
    """
    pairs = df.select(col(key).alias("member"), col(match_col).alias("handle"))
    valid_pairs = pairs.where("handle IS NOT NULL")
    shared_values = (
        valid_pairs.groupBy("handle")
        .agg(expr("min(member) AS anchor"), expr("count(DISTINCT member) AS holders"))
        .where(f"holders BETWEEN 2 AND {max_keys}")
    )
    edges = lookup_join(valid_pairs, shared_values, ["handle"], "inner").where(
        "member != anchor"
    )
    components = connected_components(edges.select("member", "anchor").distinct())
    group_sizes = components.groupBy("anchor").agg(expr("count(*) + 1 AS group_size"))
    assignments = (
        pairs.select("member")
        .distinct()
        .join(components, "member", "left")
        .selectExpr("member", "coalesce(anchor, member) AS anchor")
    )
    return lookup_join(assignments, group_sizes, ["anchor"]).select(
        col("member").alias(key),
        expr("anchor AS durable_id"),
        expr("coalesce(group_size, 1) AS group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``member`` to a smaller ``anchor`` until each component is a star.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations
    is polylogarithmic in the component size.
    """
    while True:
        edges = checkpoint_rows(_local_connected_components(edges))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, member, anchor, anchor, member) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    is_violation = expr("min(neighbour) < node AND count(*) > 1 AS tangled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_violation)
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_anchors = edges.groupBy(expr("member AS node")).agg(
        expr("min(anchor) AS least")
    )
    in_edges = edges.withColumnRenamed("anchor", "node")
    return lookup_join(in_edges, min_anchors, ["node"]).selectExpr(
        "member", "coalesce(least, node) AS anchor"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_anchors = edges.groupBy("member").agg(expr("min(anchor) AS least"))
    return (
        lookup_join(edges, min_anchors, ["member"], "inner")
        .selectExpr("if(anchor = least, member, anchor) AS member", "least AS anchor")
        .distinct()
    )


def _local_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce each bounded chunk of a task's edges to stars, as a combiner before the shuffles."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = pa.Table.from_batches(
                chain([batch], islice(batches, BATCHES_PER_CHUNK - 1))
            )
            nodes, indices = np.unique(
                [c.to_numpy() for c in chunk.columns], return_inverse=True
            )
            src, dst = indices.reshape(2, chunk.num_rows)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                min_root, max_root = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, max_root, min_root)
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes[leaves], nodes[root[leaves]]], schema=chunk.schema
            )

    return edges.mapInArrow(build_stars, edges.schema)
