"""Document quality scoring with a byte-level convolutional network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chronodim.llm.batches import (
    to_binary_array,
    offsets_from_counts,
    byte_view,
    text_slices,
)
from chronodim.llm.filters.byte_network import CHUNK_BYTES, ByteNetwork, Chunks
from chronodim.llm.runtime import ship_package


def fit_quality_classifier(
    examples: DataFrame, chunks_per_example: int = 6, steps: int = 400
) -> ByteNetwork:
    """Train on a bounded set of rows with ``key``, ``text`` and 0/1 ``label``.

    See :func:`chronodim.llm.learning.training_examples`. The executors sample at most
    ``chunks_per_example`` chunks from across each text, which also bounds the training set in
    bytes: about a kilobyte per example. If either class is missing, the network predicts the
    smoothed positive rate for every text, or 0.5 if the training set is empty.
    """
    ship_package(examples.sparkSession)

    @arrow_udf("binary")
    def sample_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            chunks = Chunks.of(texts, chunks_per_example)
            offsets = offsets_from_counts(chunks.counts) * CHUNK_BYTES
            yield to_binary_array(chunks.content.ravel(), offsets).cast(pa.binary())

    sampled = examples.select("key", "label", sample_chunks("text").alias("chunks"))
    table = sampled.toArrow().sort_by("key")
    content, offsets = byte_view(table["chunks"].combine_chunks())
    chunks = Chunks(content.reshape(-1, CHUNK_BYTES), np.diff(offsets) // CHUNK_BYTES)
    return ByteNetwork.train(chunks, table["label"].to_numpy(), steps)


def score_quality(
    docs: DataFrame, network: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add a ``quality`` column with the probability of label 1, computed over the full text.

    Rows are scored independently, without a shuffle. A null text is scored as an empty string,
    which is encoded as one chunk of padding.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(network.probabilities(Chunks.of(texts)))

    return docs.withColumn("quality", predict_quality(text_col))
