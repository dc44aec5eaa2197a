"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``embeddings`` (vec_id, embedding). Every job takes
``(spark, data_dir)`` and returns one row per document or vector, with hashes in place of long
outputs. Jobs that can be expressed in plain SQL have a SQL file of the same name in this package.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from chronodim.llm import mixing
from chronodim.llm.dedup.embeddings import embedding_groups
from chronodim.llm.dedup.minhash import MinHash, near_duplicate_groups
from chronodim.llm.dedup.substrings import remove_repeats
from chronodim.llm.expressions import null_to_empty, normalize_whitespace
from chronodim.llm.filters.quality_classifier import (
    fit_quality_classifier,
    score_quality,
)
from chronodim.llm.filters.quality_rules import apply_quality_rules, language_references
from chronodim.llm.filters.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chronodim.llm.learning import is_held_out, training_examples
from chronodim.llm.privacy.kinds import PII_KINDS
from chronodim.llm.privacy.spans import (
    find_personal_data,
    fit_span_models,
    span_candidates,
)
from chronodim.llm.runtime import broadcast_or_shuffle, repartition_if_small, stored
from chronodim.llm.tokens.counts import count_tokens
from chronodim.llm.tokens.pieces import encode_pieces
from chronodim.llm.tokens.vocabulary import vocabulary_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512

# The classifiers are fitted on at most this many labelled documents.
MAX_TRAINING_EXAMPLES = 12_000
TOXIC_FROM, GOOD_FROM = 0.5, 0.3

SOURCE_WEIGHTS = (1, 2, 3)
MIXING_SEEDS = range(16)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.9 and count each vector's neighbors."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingle sets have Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence; hash the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def mixing_rates(sizes: DataFrame) -> DataFrame:
    """Compute sampling rates from round-robin source weights 1, 2 and 3, capped at 3x upsampling."""
    sources = mixing.assign_round_robin_weights(
        mixing.source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(
        sizes, mixing.source_rates(sources, max_rate=3), MIXING_SEEDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using :func:`mixing_rates` and count the words sampled from each document.

    Rows with the same id and source are aggregated into one.
    """
    sizes = mixing.document_sizes(_read_documents(spark, data_dir))
    rates = mixing_rates(sizes)
    sampled = mixing.mix_sources(sizes, rates, key="key")
    targets = broadcast_or_shuffle(
        rates.selectExpr("source AS origin", "source_size", "target")
    )
    return (
        sizes.withColumn("taken", lit(0))
        .unionByName(sampled.withColumns({"taken": col("size"), "size": lit(0)}))
        .groupBy("key", "source")
        .agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
        .join(targets, expr("source <=> origin"))
        .selectExpr("key AS doc_id", "size", "source_size", "target", "taken", "source")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity(_load_training_examples(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _predictions(scored, col("toxicity"), TOXIC_FROM)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using references from the same corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, language_references(docs)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a network trained on the labelled documents."""
    network = fit_quality_classifier(
        _load_training_examples(spark, data_dir, "quality")
    )
    scored = score_quality(_read_documents(spark, data_dir), network)
    return _predictions(scored, col("quality"), GOOD_FROM)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash the base-kind spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind_name: str) -> Column:
        return size(F.filter("spans", lambda s: s["kind"] == kind_name)).cast("long")

    docs = _read_documents(spark, data_dir)
    candidates = stored(docs.select("doc_id", span_candidates().alias("found")))
    models = fit_span_models(candidates, candidates="found")
    return find_personal_data(candidates, models, candidates="found").select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.is_base
        ),
        sha2(format_spans(F.filter("spans", lambda s: s["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids, decode them, and hash both results."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return training_examples(docs, labels, label_col, MAX_TRAINING_EXAMPLES)


def _predictions(scored: DataFrame, score: Column, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
