"""Tests for the built-in jobs on sample, edge-case and empty tables."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chronodim.customers import expected_sql
from chronodim.llm import jobs
from chronodim.llm.tokens.vocabulary import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, TABLES, write_corpus
from tests.support import to_multiset
from tests.test_readme import example

WITH_SQL = [
    jobs.embedding_near_duplicates,
    jobs.text_near_duplicates,
    jobs.repeated_passages,
]
WITHOUT_SQL = [
    jobs.source_mix,
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.personal_data,
    jobs.token_counts,
    jobs.piece_round_trip,
]


def parametrize_jobs(job_functions):
    return pytest.mark.parametrize("job", job_functions, ids=lambda job: job.__name__)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@parametrize_jobs(WITH_SQL)
def test_job_matches_reference_sql(spark, job, sample_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    result_df = job(spark, sample_dir)
    expected = connection.execute(expected_sql(job))
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


@parametrize_jobs(WITH_SQL + WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, job, tmp_path):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@parametrize_jobs(WITHOUT_SQL)
def test_edge_case_documents_yield_one_row_each_without_nulls(spark, job, tmp_path):
    labels = [(0, 1, 1), (1, 0, 0), (2, None, None), (3, 1, 0), (99, 0, 1)]
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)), labels=labels
    )
    rows = (
        job(spark, data_dir)
        .drop("source", "character_distance", "word_distance")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(EDGE_CASE_TEXTS)))
    assert not [row for row in rows if None in tuple(row)]


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_both_classes_have_high_recall_on_held_out_documents(
    spark, data_root, job, label
):
    data_dir = str(data_root / "sf0.1")
    rows = (
        job(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for class_value in (0, 1):
        is_correct = [
            row.predicted == class_value
            for row in rows
            if row.held_out and row[label] == class_value
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, data_root):
    mixed_df = jobs.source_mix(spark, str(data_root / "sf0.01"))
    sources = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(r.source_size for r in sources)
    )
    assert all(row[-1] == pytest.approx(row.target, rel=0.05) for row in sources)
    assert mixed_df.where("taken > 3 * size").isEmpty()


def test_digests_match_sha256_of_expected_outputs(spark, tmp_path):
    # The address and password are synthetic.
    text = "é a@example.com password=made-up 1.2.3.4"
    data_dir = write_corpus(tmp_path, documents=[(7, text)])
    base_spans = "email:2:15,ip:33:40"
    all_spans = "email:2:15,secret:25:32,ip:33:40"
    assert to_multiset(jobs.personal_data(spark, data_dir)) == to_multiset(
        [(7, 1, 1, 0, 0, sha256(base_spans.encode()), all_spans)]
    )
    processor = SentencePieceProcessor(
        model_file=str(vocabulary_path(jobs.PIECE_MODEL))
    )
    ids = processor.encode(text, add_bos=True, add_eos=True)
    assert to_multiset(jobs.piece_round_trip(spark, data_dir)) == to_multiset(
        [
            (
                7,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text.encode()),
            )
        ]
    )


def test_readme_example_writes_filtered_and_redacted_corpus(
    spark, sample_dir, tmp_path
):
    code = (
        example(2)
        .replace("/data/corpus", sample_dir)
        .replace("/data/scratch", str(tmp_path))
    )
    exec(code, {"spark": spark})
    redacted_df = spark.read.parquet(str(tmp_path / "redacted"))
    assert (
        0
        < redacted_df.count()
        < jobs.read_table(spark, sample_dir, "documents").count()
    )
    assert redacted_df.where("text LIKE '%@%'").isEmpty()
