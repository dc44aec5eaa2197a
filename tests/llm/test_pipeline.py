"""End-to-end pipeline tests. The abusive text and email address are synthetic."""

import pytest

import corpus_pipeline
from chronodim.llm import jobs
from chronodim.llm.runtime import stored
from chronodim.llm.tokens.pieces import decode_pieces
from chronodim.llm.tokens.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_multiset


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        (1, f"{generate_prose(1, 100)} You are a stupid idiot.", "en", "a"),
        (2, generate_prose(2, 200), "en", "a"),
        (3, f"{generate_prose(2, 200)} copied", "en", "a"),
        (4, f"{generate_prose(4, 99)} ann@example.com", "en", "b"),
    ]
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    decoded_df = decode_pieces(tokens_df, vocabulary_path(jobs.PIECE_MODEL))
    actual = to_multiset(decoded_df.select("doc_id", "decoded", "round_trips"))
    # Source b has a third of the remaining words and two thirds of the weight.
    assert actual.pop((4, f"{generate_prose(4, 99)} [EMAIL]", True)) == 2
    assert actual <= to_multiset([(2, generate_prose(2, 200), True)])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            *[(8, "twice")] * 2,
            (9, generate_prose(9, 50_000)),
        ],
    ],
    ids=["empty", "odd"],
)
def test_stages_preserve_schema_on_edge_case_input(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = input_df = with_clashing_columns(
        jobs.read_table(spark, data_dir, "documents")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
    assert to_multiset(docs_df.select("doc_id")) == to_multiset(
        input_df.select("doc_id").distinct()
    )
