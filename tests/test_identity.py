import random

from chronodim.operators import identity
from chronodim.session import settings
from tests.support import to_multiset, frame


def test_connected_components_converges_on_chains_spanning_chunks(spark, monkeypatch):
    nodes = random.Random(0).sample(range(1000), 130)
    chains = [nodes[:100], nodes[100:128], nodes[128:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    monkeypatch.setattr(identity, "BATCHES_PER_CHUNK", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = identity.connected_components(
            frame("member BIGINT, anchor BIGINT", sorted(edges))
        )
    assert to_multiset(components_df) == to_multiset(
        (n, min(chain)) for chain in chains for n in sorted(chain)[1:]
    )


def test_shared_identifier_links_keys_only_within_frequency_limit():
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("f", None),
        ("g", None),
    ]
    rows += [(key, "placeholder") for key in "cde"]
    keys_df = identity.assign_durable_keys(
        frame("id STRING, email STRING", rows), "id", "email", 2
    )
    assert to_multiset(keys_df) == to_multiset(
        [(key, "a", 3) for key in "abc"] + [(key, key, 1) for key in "defg"]
    )
