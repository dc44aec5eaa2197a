"""Grouping of linked rows into connected components."""

from pyspark.sql import DataFrame

from chronodim.operators.identity import connected_components

# Each task contracts this many edges into star graphs in memory, saving distributed iterations.
EDGES_PER_TASK = 500_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each vertex with the smallest ID in its connected component.

    ``edges_df`` holds materialised edges from a ``member`` to a smaller ``anchor``. The result has
    ``id`` and ``component`` columns, and omits the row for each component's smallest ID.
    """
    num_partitions = edges_df.count() // EDGES_PER_TASK + 1
    components_df = connected_components(
        edges_df.select("member", "anchor").coalesce(num_partitions)
    )
    return components_df.selectExpr("member AS id", "anchor AS component")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to ``id`` for component roots and isolated rows."""
    joined_df = df.join(components_df, "id", "left")
    return joined_df.selectExpr(*df.columns, "coalesce(component, id) AS component")
