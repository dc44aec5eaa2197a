"""A five-stage pipeline that converts raw documents to training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing
the ``documents`` and ``labels`` tables. All stages but the last preserve their input columns.
Each stage's docstring describes how it handles nulls, empty texts and duplicate rows. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from chronodim.llm import jobs
from chronodim.llm.dedup.minhash import MinHash, drop_near_duplicates
from chronodim.llm.filters.toxicity import drop_toxic
from chronodim.llm.mixing import document_sizes, mix_sources
from chronodim.llm.privacy.spans import fit_span_models, redact_personal_data
from chronodim.llm.runtime import repartition_if_small, stored
from chronodim.llm.tokens.pieces import encode_pieces
from chronodim.llm.tokens.vocabulary import vocabulary_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        repartition_if_small(docs),
        jobs.toxicity_model(spark, sf_dir),
        threshold=jobs.TOXIC_FROM,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with no words or a null ID are not clustered.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), MinHash(shingle_words=5, similarity=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    docs = repartition_if_small(docs)
    redacted_df = redact_personal_data(docs, fit_span_models(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights. Null counts as its own source."""
    return mix_sources(
        docs, jobs.mixing_rates(document_sizes(repartition_if_small(docs)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and flag whether they decode back to the original.

    Null text is treated as empty.
    """
    encoded_df = encode_pieces(
        repartition_if_small(docs), vocabulary_path(jobs.PIECE_MODEL), decoded=True
    )
    round_trips = expr("decoded = coalesce(text, '')")
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
