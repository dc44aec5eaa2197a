"""Exact substring deduplication using seed-and-extend.

*Seed.* Each window's anchor is its word n-gram with the minimum hash (winnowing). Identical windows
have the same anchor and adjacent windows usually share one, so about one word in seven starts a
seed. Only seeds whose anchor occurs at least twice in the corpus are retained.

*Extend.* Each seed is extended in both directions to cover the windows that selected it. If that
span equals an earlier seed's, as it does inside a copied passage, the whole span is a duplicate.
Where seeds with the same anchor differ, as at the edges of a passage, one seed per distinct span is
expanded into its individual windows, one for each alignment around the anchor.

*Merge.* Adjacent or overlapping duplicate spans are merged into maximal spans.

Occurrences are grouped by the hash of their extension and compared only with the earliest, never
pairwise. A passage shared by a million documents therefore costs a million rows per seed. A match
requires the 64-bit hashes of both the anchor and the extension to be equal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    struct,
)

from chronodim.llm.batches import (
    WordNgramHasher,
    to_binary_array,
    byte_view,
    group_positions,
    row_slices,
    slice_ranges,
)
from chronodim.llm.expressions import aliased_columns, aliased_column, restore_columns
from chronodim.llm.runtime import ship_package, stored
from chronodim.operators.joins import lookup_join

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_POSITION_MASK = np.uint64(2**32 - 1)


def repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's maximal repeated spans as integer ``key``, ``start`` and ``end``.

    A word is repeated if it lies in a window of ``min_words`` words that also occurs under a
    smaller key or earlier in the same text. Offsets are zero-based word indices, and ``end`` is
    exclusive. ``anchor_words`` only affects performance.

    Rows with a null text or key are ignored. Rows that share a key count as one document, so
    duplicate rows are not reported as repeats of each other.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("an anchor must have at least one word, and fit in a window")
    ship_package(docs.sparkSession)
    texts = docs.select(
        col(key).cast("long").alias("id"), col(text).alias("text")
    ).dropna()

    seeds = stored(_find_seeds(texts, min_words, anchor_words))
    repeated_anchors = seeds.groupBy("anchor").count().where("count > 1").drop("count")
    seeds = stored(
        _with_is_repeat(
            stored(lookup_join(seeds, repeated_anchors, ["anchor"], "inner"))
        )
    )
    full_matches = seeds.where("is_repeat").selectExpr(
        "id", "start", f"start + windows + {min_words - 1} AS end"
    )

    first_seeds = seeds.where("NOT is_repeat")
    anchor_flags = first_seeds.groupBy("anchor").agg(
        expr("min(extension) != max(extension) AS differ")
    )
    unresolved_seeds = (
        lookup_join(first_seeds, anchor_flags.where("differ"), ["anchor"], "inner")
        .groupBy("id")
        .agg(collect_set(struct("anchor", "start", "windows")).alias("seeds"))
    )
    extensions = stored(_expand_seeds(texts.join(unresolved_seeds, "id"), min_words))
    partial_matches = (
        _with_is_repeat(extensions)
        .where("is_repeat")
        .selectExpr("id", "start", f"start + {min_words} AS end")
    )
    return stored(_merge_spans(full_matches.union(partial_matches))).withColumnRenamed(
        "id", key
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    anchor_words: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text``, and add ``n_words`` and ``n_removed``.

    No rows are dropped. Words are removed with their trailing whitespace, and the rest of the text
    is unchanged. A null text stays null and has zero words. Rows that share a key have the same
    spans removed, clipped to the length of each text.
    """
    spans = repeated_spans(docs, min_words, anchor_words, key, text).toDF(
        "id", "start", "end"
    )
    spans_by_id = spans.groupBy("id").agg(
        collect_list(struct("start", "end")).alias("repeats")
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for row_slice in slice_ranges(texts):
                yield _remove_spans(texts[row_slice], batch_spans[row_slice])

    joined = docs.select(*aliased_columns(docs), col(key).alias("id")).join(
        spans_by_id, "id", "left"
    )
    cleaned = remove_spans_udf(aliased_column(docs, text), "repeats")
    added = {
        text: cleaned["text"],
        "n_words": cleaned["n_words"],
        "n_removed": cleaned["n_removed"],
    }
    return joined.select(restore_columns(docs, **added))


def _find_seeds(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return the ``start`` and both hashes for each run of ``windows`` that share an anchor."""

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in row_slices(batches):
            hasher = WordNgramHasher(batch_texts)
            row_idx, starts = group_positions(
                np.maximum(hasher.counts - min_words + 1, 0)
            )
            if not len(row_idx):
                continue
            positions = hasher.bounds[row_idx] + starts
            ngram_hashes = hasher.hashes(
                np.arange(hasher.bounds[-1] - anchor_words + 1), anchor_words
            )
            anchor_idx = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
                positions
            ]
            run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
            n_windows = np.diff(run_starts, append=len(anchor_idx))
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[anchor_idx[run_starts]].view(np.int64),
                    "extension": hasher.hashes(
                        positions[run_starts], n_windows + min_words - 1
                    ).view(np.int64),
                    "id": batch["id"].take(row_idx[run_starts]),
                    "start": starts[run_starts].astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                }
            )

    return texts.mapInArrow(
        winnow_batches, "anchor long, extension long, id long, start int, windows int"
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _expand_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Expand each text's ``seeds`` into one row per window."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in row_slices(batches):
            hasher = WordNgramHasher(batch_texts)
            anchors, seed_starts, n_windows = (
                c.to_numpy() for c in batch["seeds"].flatten().flatten()
            )
            seed_rows, _ = group_positions(
                pc.list_value_length(batch["seeds"]).to_numpy()
            )
            # A seed can lie beyond a text's end only if another text has the same id.
            seed_idx, offsets = group_positions(
                np.clip(
                    hasher.counts[seed_rows] - min_words + 1 - seed_starts, 0, n_windows
                )
            )
            row_idx = seed_rows[seed_idx]
            starts = seed_starts[seed_idx] + offsets
            yield pa.record_batch(
                {
                    "anchor": anchors[seed_idx],
                    "extension": hasher.hashes(
                        hasher.bounds[row_idx] + starts, min_words
                    ).view(np.int64),
                    "id": batch["id"].take(row_idx),
                    "start": starts.astype(np.int32),
                }
            )

    return texts.mapInArrow(
        expand_batches, "anchor long, extension long, id long, start int"
    )


def _with_is_repeat(occurrences: DataFrame) -> DataFrame:
    """Flag all but the earliest occurrence of each extension as ``is_repeat``."""
    join_keys = ["anchor", "extension"]
    earliest = occurrences.groupBy(*join_keys).agg(
        expr("min(struct(id, start)) AS earliest")
    )
    return (
        lookup_join(occurrences, earliest, join_keys, "inner")
        .withColumn("is_repeat", expr("struct(id, start) > earliest"))
        .drop("earliest")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("repeat", count_if("opens").over(window))
        .groupBy("id", "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("repeat")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove disjoint word spans from texts, and count the original and removed words."""
    data, offsets = byte_view(texts.fill_null(""))
    in_word = _IS_WORD_BYTE[data]
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    word_starts = np.append(np.flatnonzero(in_word & ~follows_word[:-1]), len(data))
    word_offsets = np.searchsorted(word_starts, offsets)
    n_words = np.diff(word_offsets)

    row_idx, _ = group_positions(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = (
        np.minimum(c.to_numpy(), n_words[row_idx]) for c in spans.flatten().flatten()
    )
    byte_starts, byte_ends = (
        np.minimum(word_starts[word_offsets[row_idx] + word_idx], offsets[row_idx + 1])
        for word_idx in (starts, ends)
    )
    keep_mask = np.ones(len(data), bool)
    for byte_start, byte_end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[byte_start:byte_end] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts)).astype(np.int64)

    cleaned = to_binary_array(
        data[keep_mask],
        offsets - np.append(0, np.cumsum(sum_per_text(byte_ends - byte_starts))),
    )
    text = pc.if_else(texts.is_valid(), cleaned.cast(pa.string()), None)
    columns = [text, pa.array(n_words), pa.array(sum_per_text(ends - starts))]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
