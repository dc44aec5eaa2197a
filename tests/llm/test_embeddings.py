import numpy as np
import pytest

from chronodim.llm.dedup import cover_tree, embeddings
from chronodim.llm.dedup.cover_tree import RADII, CoverTree, find_close_node_pairs
from chronodim.llm.dedup.embeddings import embedding_groups
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import to_multiset, frame

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(seed, count, dimensions):
    """Generate clustered unit vectors with varying noise, including exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 1e-9, 0.1, 0.4], (count, 1)
    )
    points = centres[rng.integers(12, size=count)] + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_tree(points):
    return CoverTree.build(points, np.arange(len(points)))


def test_tree_levels_satisfy_nesting_and_covering_invariants():
    tree = build_tree(make_clustered_vectors(1, 900, 5))
    for parent_level, level, radius in zip(tree.levels, tree.levels[1:], RADII):
        assert level.radii.max() <= radius + 1e-9
        assert set(parent_level.bounds) <= set(level.bounds)


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (4, 0.9), (48, 0.9), (6, -0.2)]
)
def test_traversal_matches_brute_force_without_duplicate_pairs(
    dimensions, min_cosine, monkeypatch
):
    monkeypatch.setattr(cover_tree, "TILE", 64)
    left, right = (
        build_tree(make_clustered_vectors(seed, 400, dimensions)) for seed in (1, 2)
    )
    pair_counts = np.zeros((400, 400), int)
    for pairs in find_close_node_pairs(
        left, CoverTree.from_bytes(right.to_bytes()), min_cosine
    ):
        for left_range, right_range in zip(pairs.left, pairs.right):
            pair_counts[slice(*left_range), slice(*right_range)] += 1
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()


def test_tight_cluster_yields_single_node_pair():
    points = 1 + np.random.default_rng(0).normal(size=(2000, 8)) / 100
    tree = build_tree(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert [len(pairs.left) for pairs in find_close_node_pairs(tree, tree, 0.9)] == [1]


def test_groups_match_brute_force_across_blocks_on_skewed_data():
    hot_cluster = 1 + np.random.default_rng(0).normal(size=(150, 6)) / 20
    points = np.vstack(
        [
            make_clustered_vectors(3, 300, 6),
            hot_cluster / np.linalg.norm(hot_cluster, axis=1, keepdims=True),
        ]
    )
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(points), dtype=bool)
    components = reference_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    vectors_df = frame(
        EMBEDDINGS_SCHEMA, [(i, (point * 3).tolist()) for i, point in enumerate(points)]
    )
    assert to_multiset(embedding_groups(vectors_df, block_rows=60)) == to_multiset(
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(points))
    )


def test_block_layout_prunes_distant_cells_and_splits_oversized_cells():
    assignments_df = frame(
        "cell BIGINT, distance DOUBLE", [(0, 0.1)] * 5 + [(1, 0.1), (2, 1.0)]
    )
    centres = [np.array(centre) for centre in ([1.0, 0.0], [-1.0, 0.0], [0.0, 1.0])]
    layout = embeddings._BlockLayout.of(
        assignments_df, centres, block_rows=2, min_cosine=0.9
    )
    assert [layout.partners(cell).tolist() for cell in (0, 1)] == [[0, 1, 2, 4], [3, 4]]


def test_block_size_scales_with_input_up_to_memory_limit():
    sizes = [embeddings._max_block_rows(n, 64, cores=8) for n in (0, 400_000, 10**9)]
    assert sizes == [
        embeddings.MIN_BLOCK_ROWS,
        50_000,
        embeddings.MAX_BLOCK_BYTES // 512,
    ]


def test_invalid_vectors_have_no_neighbours():
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        (10, [1e300] * 2),
        (11, [1e-300] * 2),
        (11, [1e-300] * 2),
        (None, [1.0, 1.0]),
    ]
    vectors_df = frame(
        EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), (7, [0.0, 0.0]), *rows]
    )
    assert to_multiset(
        embedding_groups(with_clashing_columns(vectors_df, "kept"))
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(8), None]),
            (10, 1, 10, True),
            (11, 1, 10, False),
        ]
    )
