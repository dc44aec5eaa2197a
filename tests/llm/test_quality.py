import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chronodim.llm.filters.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    Chunks,
)
from chronodim.llm.filters.quality_classifier import (
    fit_quality_classifier,
    score_quality,
)
from chronodim.llm.filters.quality_rules import apply_quality_rules, language_references
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    column,
    documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, frame, get_physical_plan

REFERENCES_SCHEMA = """lang STRING, character_shares ARRAY<DOUBLE>, common_words ARRAY<STRING>,
    word_shares ARRAY<DOUBLE>"""


def make_low_quality_texts(seed):
    """Generate synthetic low-quality texts: all caps, symbol spam, a table and a keyword list."""
    tokens = words(generate_prose(seed, 300))
    keywords = " ".join(word for word in tokens if len(word) > 4)
    return [" ".join(tokens).upper(), "$$$ ".join(tokens), " | ".join(tokens), keywords]


def base_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(tokens) < 50 or 100 * num_repeated_words > 50 * len(tokens),
    )


def test_base_metrics_match_brute_force():
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a! ",
        "a\x01 ",
        "1 ",
        "é😀 ",
        "<#> ",
        "\n",
        "\n",
        "\r\n",
        " \t",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(0, 200, 4)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 50_000) * 2,
    ]
    result_df = apply_quality_rules(documents(texts), frame(REFERENCES_SCHEMA))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert to_multiset(result_df.select(*metric_columns, "base_failed")) == to_multiset(
        map(base_measures, texts)
    )
    assert result_df.where("kept = base_failed").isEmpty()
    assert "Python" not in get_physical_plan(result_df)


def test_word_distance_matches_jensen_shannon_distance():
    references_df = frame(
        REFERENCES_SCHEMA, [("en", None, ["a", "b"], [0.25, 0.25, 0.5])]
    )
    p, q = np.array([0.6, 0.4]), np.array([0.25, 0.5])
    divergence = (
        p @ np.log2(2 * p / (p + q)) + q @ np.log2(2 * q / (p + q)) + 0.25
    ) / 2
    result_df = apply_quality_rules(
        documents(["a " * 60 + "z " * 40, "a z"]), references_df
    )
    assert column(result_df, "word_distance") == [pytest.approx(divergence**0.5), None]


def test_rejects_low_quality_texts_included_in_reference_corpus():
    clean = [(generate_prose(seed, 60 + 10 * seed), "en") for seed in range(40)]
    clean += [(generate_prose(50), None), (generate_prose(51), "rare")]
    low_quality = [
        *(
            (text, "en")
            for text in make_low_quality_texts(1) + make_low_quality_texts(2)
        ),
        (make_low_quality_texts(3)[0], None),
    ]
    rows = [(i, *row) for i, row in enumerate(clean + low_quality)]
    docs_df = with_clashing_columns(frame(TABLES["documents"], rows), "kept", "n_words")
    result_df = apply_quality_rules(docs_df, language_references(docs_df))
    assert column(result_df, "kept") == [True] * len(clean) + [False] * len(low_quality)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns


@pytest.mark.parametrize(
    "length", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 380, 381, 5000]
)
def test_chunks_cover_every_sliding_window(length):
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=length))
    chunks = Chunks.of(pa.array(["before", text, ""])).take(np.array([1])).content
    joined = b"|".join(chunk.tobytes() for chunk in chunks)
    assert all(text[i : i + FILTER_BYTES].encode() in joined for i in range(length))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    chunks = Chunks.of(pa.array([generate_prose(1), make_low_quality_texts(1)[1], ""]))
    labels = np.array([1, 0, 1])
    initial_network = ByteNetwork.train(chunks, labels, steps=0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, weights.shape) for weights in initial_network)
    )

    def compute_loss(name, delta):
        perturbed_network = network._replace(**{name: getattr(network, name) + delta})
        return -np.mean(
            np.log(np.abs(1 - labels - perturbed_network.probabilities(chunks)))
        )

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_classifier_detects_unseen_low_quality_text_at_any_position():
    rows = [(generate_prose(seed), 1) for seed in range(60)]
    rows += [
        (text, 0) for seed in range(8) for text in make_low_quality_texts(seed)[:3]
    ]
    training_df = frame(
        "key INT, text STRING, label INT", [(i, *row) for i, row in enumerate(rows)]
    )
    network = fit_quality_classifier(training_df, steps=60)
    text_with_spam_suffix = (
        generate_prose(70, 1000) + make_low_quality_texts(70)[1] * 300
    )
    unseen_texts = [
        generate_prose(80),
        generate_prose(81, 20_000),
        *make_low_quality_texts(82)[:3],
        text_with_spam_suffix,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(documents(unseen_texts), "quality")
    scores = column(score_quality(docs_df, network), "quality")
    assert [score > 0.5 for score in scores[:6]] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert scores[6] == pytest.approx(scores[7]) and all(
        0 <= score <= 1 for score in scores
    )


def test_empty_training_set_yields_neutral_scores():
    network = fit_quality_classifier(frame("key INT, text STRING, label INT"))
    assert set(
        column(score_quality(documents(EDGE_CASE_TEXTS), network), "quality")
    ) == {0.5}
