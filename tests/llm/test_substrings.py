import random

import pytest

from chronodim.llm.dedup.substrings import remove_repeats, repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, frame


def brute_force(texts, width):
    seen = set()
    for doc_id, tokens in enumerate(map(words, texts)):
        removed_positions = set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(tokens), len(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def make_overlapping_texts(width):
    """Generate texts from overlapping excerpts, plus repetitive texts from a tiny vocabulary."""
    rng = random.Random(0)
    passages = [words(generate_prose(seed, 4 * width)) for seed in range(3)]

    def sample_excerpt():
        start = rng.randrange(3 * width)
        return rng.choice(passages)[start : start + rng.randint(width - 2, 2 * width)]

    overlapping_texts = [
        " ".join(word for _ in range(3) for word in sample_excerpt()) for _ in range(25)
    ]
    repetitive_texts = [
        " ".join(rng.choices("aaaaaaaaAb", k=8 * width)) for _ in range(15)
    ]
    return [*overlapping_texts, *repetitive_texts, "x " * 100, "y z " * 50]


@pytest.mark.parametrize(("width", "anchor"), [(20, 8), (6, 2)])
def test_remove_repeats_matches_brute_force(width, anchor):
    texts = [
        *make_overlapping_texts(width),
        *EDGE_CASE_TEXTS,
        generate_prose(7, 350_000) + " " + generate_prose(1, 60),
    ]
    result = remove_repeats(documents(texts).repartition(3), width, anchor).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in result
    ) == to_multiset(brute_force(texts, width))


def test_spans_are_maximal_and_exclude_first_occurrence():
    passage = generate_prose(1, 70)
    short_passage = generate_prose(2, 19)
    texts = [
        f"{passage} {short_passage}",
        f"new start {passage} gap {short_passage} gap {passage}",
    ]
    assert to_multiset(repeated_spans(documents(texts))) == to_multiset(
        [(1, 2, 72), (1, 93, 163)]
    )


def test_preserves_null_keys_duplicate_keys_and_extra_columns():
    passage = generate_prose(1, 30)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"a\n\nb {passage}\tc "),
        (2, "d"),
    ]
    docs_df = with_clashing_columns(
        frame(TABLES["documents"], [*rows, (3, None)]), "n_words"
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    assert to_multiset(result_df.select("doc_id", "text", "n_removed")) == to_multiset(
        [
            *((*row, 0) for row in rows[:3]),
            (2, "a\n\nb c ", 30),
            (2, "d", 0),
            (3, None, 0),
        ]
    )
