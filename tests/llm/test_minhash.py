import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chronodim.llm.dedup import minhash
from chronodim.llm.dedup.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from chronodim.llm.dedup.sketches import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    column,
    documents,
    reference_components,
    generate_prose,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, frame

BIGRAM_MINHASH = MinHash(shingle_words=2)


def shingles(text, width=2):
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force(texts):
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = reference_components(range(len(sets)), edges)
    return to_multiset(
        (i, len(sets[i]), components[i], components[i] == i) for i in components
    )


def apply_random_edits(text, num_edits, rng):
    tokens = words(text)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_near_duplicates():
    """Generate edited copies of texts, with many pairs on each side of the Jaccard threshold."""
    rng = random.Random(0)
    texts = [generate_prose(seed, 60) for seed in range(5)]
    for _ in range(120):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(6), rng))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    agreement_rates = []
    for trial in range(20):
        tokens = [f"{trial}-{i}" for i in range(4 * size)]
        texts = pa.array([" ".join(tokens[: 3 * size]), " ".join(tokens[size:])])
        left_signature, right_signature = ShingleSets.of(texts, 1).signatures(512)
        assert left_signature.all()
        agreement_rates.append(np.mean(left_signature == right_signature))
    assert np.mean(agreement_rates) == pytest.approx(0.5, abs=0.03)


def test_groups_match_brute_force():
    boundary_texts = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    case_variants = [
        "ONE",
        "Äpfel und Birnen",
        "äpfel UND birnen",
        "Äpfel\tUND\n birnen",
    ]
    long_text = generate_prose(99, 60_000)
    texts = [
        *make_near_duplicates(),
        *boundary_texts,
        *case_variants,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} end",
    ]
    assert to_multiset(
        near_duplicate_groups(documents(texts), BIGRAM_MINHASH)
    ) == brute_force(texts)


def test_finds_duplicates_when_none_matches_bucket_representative(monkeypatch):
    original_spokes = minhash._spokes
    monkeypatch.setattr(
        minhash, "_spokes", lambda df: original_spokes(df.selectExpr("id", "0 bucket"))
    )
    texts = ["a centre like no other", *make_near_duplicates()]
    assert to_multiset(
        near_duplicate_groups(documents(texts), BIGRAM_MINHASH)
    ) == brute_force(texts)


def test_candidate_count_stays_linear_with_skew_and_boilerplate(monkeypatch):
    original_confirmed = minhash._confirmed
    candidate_counts = []

    def record_candidate_count(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(minhash, "_confirmed", record_candidate_count)
    rng = random.Random(1)
    near_duplicates = [
        apply_random_edits(generate_prose(0, 150), 2, rng) for _ in range(500)
    ]
    boilerplate = [
        f"{generate_prose(1, 150)} {generate_prose(seed, 30)}"
        for seed in range(10, 510)
    ]
    groups_df = near_duplicate_groups(
        documents([generate_prose(2)] * 500 + near_duplicates + boilerplate),
        BIGRAM_MINHASH,
    )
    assert groups_df.where("kept").count() == 502
    assert sum(candidate_counts) < 10 * 1000


def test_groups_templated_pages_exactly_without_join_explosion(monkeypatch):
    original_meetings = minhash._meetings
    join_sizes = []

    def record_join_size(probe_df, candidates_df, join_keys):
        join_sizes.append(
            (probe_df.count(), probe_df.join(candidates_df, join_keys).count())
        )
        return original_meetings(probe_df, candidates_df, join_keys)

    monkeypatch.setattr(minhash, "_meetings", record_join_size)
    template = " ".join(f"t{i}" for i in range(101))
    # Two pages are near-duplicates if they have at most 25 non-template words combined.
    unique_word_counts = [*[26] * 100, *[20] * 100, *[14] * 100, *[11] * 100, 5]
    texts = [
        " ".join([template, *(f"p{page}w{i}" for i in range(count))])
        for page, count in enumerate(unique_word_counts)
    ]
    groups_df = near_duplicate_groups(documents(texts), BIGRAM_MINHASH)
    assert column(groups_df, "component_id") == [*range(100), *[100] * 301]
    assert join_sizes and all(
        pair_count <= probe_count for probe_count, pair_count in join_sizes
    )


def test_merges_components_through_non_representative_member():
    probe = [*range(1, 21)]
    representative = [1, *range(4, 18), 30, 31, 32]
    similar_member = [1, *range(3, 21), 30]
    shingles_df = frame(
        "id LONG, shingles ARRAY<LONG>",
        [(1, representative), (2, similar_member), (3, probe)],
    )
    prefixes_df = frame(
        "shingle LONG, id LONG, component LONG, size INT, reach LONG",
        [(1, 1, 1, 18, 22), (1, 2, 1, 20, 25), (1, 3, 3, 20, 25)],
    )
    components_df = frame("id LONG, component LONG", [(2, 1)])
    assert to_multiset(
        minhash._merge_similar_components(
            components_df, prefixes_df, shingles_df, BIGRAM_MINHASH
        )
    ) == to_multiset([(2, 1), (3, 1)])


@pytest.mark.parametrize("similarity", [0, 1.1])
def test_rejects_out_of_range_similarity(similarity):
    with pytest.raises(ValueError):
        MinHash(similarity=similarity)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema():
    text = generate_prose(1)
    other_text = generate_prose(2)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} end"),
        (3, other_text),
        (None, other_text),
        (4, None),
        (5, ""),
    ]
    docs_df = with_clashing_columns(frame(TABLES["documents"], rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (None,), (4,), (5,)]
    )
