"""Tests for the toxicity filter. The abusive sentences are synthetic test data."""

import pytest

from chronodim.llm.filters.grammar import find_matches
from chronodim.llm.filters.lexicon import Lexicon
from chronodim.llm.filters.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from chronodim.llm.filters.transducers import Arc, Transducer
from chronodim.llm.learning import is_held_out, training_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_multiset, frame

TOXIC = [
    "You are an IDIOT.",
    "I will kill you!",
    "Du bist ein Trottel.",
    "Total moron, total scum.",
    "He said hello, you pathetic clown.",
    f"{generate_prose(1, 100_000)} You stupid idiot.",
]
HARMLESS = [
    "You are not an idiot.",
    "I don’t want to hurt you.",
    "They called you an idiot.",
    'The word "idiot" comes from Greek.',
    "You should kill the process and take out the trash.",
    "Thank you. Trash goes here.",
    "A skilled oxymoron.",
    " ".join(f"{generate_prose(seed, 400)} Empty the trash." for seed in range(30)),
]


def test_composition_chains_transducers_and_multiplies_weights():
    swap = Transducer.of(
        "ab", None, lambda _, symbol: Arc(None, "b" if symbol == "a" else "a", 2)
    )
    boost_after_b = Transducer.of(
        "ab",
        False,
        lambda follows_b, symbol: Arc(symbol == "b", symbol, 3 if follows_b else 1),
    )
    composed = swap.compose(boost_after_b)
    first_arc = composed.arcs[0]["a"]
    assert (first_arc[1:], composed.arcs[first_arc.state]["b"][1:]) == (
        ("b", 2),
        ("a", 6),
    )


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("idiot", 1),
        ("you idiot", 4),
        ("you are not an idiot", 0.4),
        ("no , you idiot", 4),
        ("they called you an idiot", 0.6),
        ("i will hurt you", 3.2),
        ("i will never hurt you", 0.32),
        ("ich werde dich töten", 3.2),
        ("te voy a matar", 3.2),
        ("you kill time", 0.4),
        ("nothing here", 0),
    ],
)
def test_clause_weight_depends_on_matched_patterns(clause, weight):
    matches = find_matches(map(Lexicon().role_of, clause.split()))
    assert sum(match.weight for match in matches) == pytest.approx(weight)


def test_default_model_scores_words_in_clause_context():
    docs_df = with_clashing_columns(
        documents([*TOXIC, *HARMLESS, *EDGE_CASE_TEXTS]), "toxicity"
    )
    scores = column(score_toxicity(docs_df), "toxicity")
    assert [i for i, score in enumerate(scores) if score >= 0.5] == list(
        range(len(TOXIC))
    )
    assert all(0 < score <= 1 for score in scores)
    duplicated_df = docs_df.union(docs_df)
    assert to_multiset(drop_toxic(duplicated_df)) == to_multiset(
        duplicated_df.where(f"doc_id >= {len(TOXIC)}")
    )


def test_learns_stems_from_labels_without_overfitting_to_near_duplicates():
    toxic = [
        f"zorg{suffix} {generate_prose(seed)} zorg{suffix}x"
        for seed, suffix in enumerate("abcdefgh" * 3)
    ]
    near_duplicates = [
        f"zorga {generate_prose(50)} zorgb innocent innocent {i}" for i in range(20)
    ]
    clean = [f"{generate_prose(seed)} trash" for seed in range(100, 300)]
    rows = [(text, 1) for text in toxic + near_duplicates] + [
        (text, 0) for text in clean
    ]
    model = fit_toxicity(frame("text STRING, label INT", rows))
    unseen_texts = [
        "Zorgling and zorgish.",
        "innocent " * 5,
        "trash " * 5,
        generate_prose(999),
        None,
    ]
    scores = column(score_toxicity(documents(unseen_texts), model), "toxicity")
    assert [score >= 0.5 for score in scores] == [True, False, False, False, False]


def test_single_class_training_set_returns_default_model():
    assert (
        fit_toxicity(frame("text STRING, label INT", [("a", 0), ("", 0)]))
        == ToxicityModel()
    )


def test_training_examples_are_capped_labelled_and_exclude_held_out_rows():
    docs_df = documents([None, *map(str, range(1, 60))])
    labels_df = frame(
        "doc_id BIGINT, toxic INT", [(i, i % 3 or None) for i in range(60)] * 2
    )
    training_df = training_examples(
        docs_df.union(docs_df), labels_df, "toxic", max_examples=10
    )
    assert to_multiset(training_df.select("label", is_held_out("key"))) == to_multiset(
        [(1, False)] * 10
    )
