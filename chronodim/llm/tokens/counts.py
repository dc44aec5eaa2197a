"""Exact token counts for texts of any length, with a byte-level BPE tokenizer.

Encoding uses about 100 times the memory of the text, so long texts are encoded in overlapping
chunks and spliced at boundaries where they provably match the full-text encoding.

The tokenizer splits a text into pre-tokens from left to right without lookbehind, and encodes each
independently. If a chunk starts on a true boundary, all its boundaries are therefore correct,
except near its end, where they may depend on text outside the chunk. If the next chunk shares one
of the correct boundaries, it is also correct from that offset on, regardless of where it starts.
If the overlap contains no shared boundary, e.g. inside a very long word, the overlap is doubled.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from chronodim.llm.batches import offsets_from_counts, split_before_spaces, text_slices
from chronodim.llm.runtime import ship_package
from chronodim.llm.tokens.vocabulary import broadcast_vocabulary, vectorize_with_cache

# A space after a visible ASCII character always starts a pre-token.
_VISIBLE_ASCII_MASK = np.isin(np.arange(256), np.arange(ord("!"), ord("~") + 1))
# Maximum number of characters the pre-tokenizer regex reads past a boundary to determine it.
_LOOKAHEAD = 3


def count_tokens(
    docs: DataFrame,
    tokenizer_file: Path | str,
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, matching the ``tokenizers`` library.

    No special tokens, truncation or padding are applied. Null and empty texts have 0 tokens. Rows
    are processed independently, without a shuffle. ``chunk_chars`` and ``overlap`` affect only
    memory and speed. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    definition = Path(tokenizer_file).read_bytes()
    _get_token_counter(definition, chunk_chars, overlap)
    ship_package(docs.sparkSession)
    broadcast = broadcast_vocabulary(docs.sparkSession.sparkContext, definition)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(
                _get_token_counter(broadcast.value, chunk_chars, overlap).count(texts)
            )

    return docs.withColumn("n_tokens", count_tokens_udf(text))


@dataclass(frozen=True)
class _Chunk:
    """An encoded range of a text, with token start offsets relative to the full text."""

    start: int
    end: int
    token_starts: np.ndarray
    pre_token_starts: np.ndarray

    def tokens_between(self, start: int, end: int) -> int:
        return int(
            np.count_nonzero((start <= self.token_starts) & (self.token_starts < end))
        )


class TokenCounter:
    """Counts tokens, keeping two encoded chunks in memory at a time."""

    def __init__(self, definition: bytes, chunk_chars: int, overlap: int):
        if not 0 < overlap < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        config = json.loads(definition)
        _require_chunkable_tokenizer(config)
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._chunk_chars = chunk_chars
        self._overlap = overlap
        max_added_token_len = max(
            (len(t["content"]) for t in config["added_tokens"]), default=0
        )
        self._margin = max_added_token_len + _LOOKAHEAD
        self._count_words = vectorize_with_cache(self._count_at_once)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        is_short = pc.utf8_length(texts).to_numpy() <= self._chunk_chars
        counts = np.zeros(len(texts), np.int64)
        counts[is_short] = self._count_single_chunks(texts.filter(is_short))
        counts[~is_short] = [
            self._count_spliced(text.as_py()) for text in texts.filter(~is_short)
        ]
        return counts

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in texts that fit in one chunk.

        No offsets are needed for splicing, so each distinct word is encoded only once.
        """
        words, offsets = split_before_spaces(texts, _VISIBLE_ASCII_MASK)
        counts = np.array(self._count_words(words.dictionary), np.int64)
        return np.diff(offsets_from_counts(counts[words.indices.to_numpy()])[offsets])

    def _count_at_once(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _count_spliced(self, text: str) -> int:
        total = cursor = 0
        left = self._encode(text, 0, self._chunk_chars)
        overlap = self._overlap
        while left.end < len(text):
            right_start = max(left.end - overlap, cursor)
            right = self._encode(
                text, right_start, left.end + self._chunk_chars - self._overlap
            )
            boundary = self._stable_boundary(left, right)
            if boundary is None:
                left = self._encode(text, cursor, left.end + overlap)
                overlap *= 2
            else:
                total += left.tokens_between(cursor, boundary)
                left = right
                cursor = boundary
                overlap = self._overlap
        return total + left.tokens_between(cursor, len(text))

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        starts = start + np.array([offset for offset, _ in encoding.offsets])
        is_pre_token_start = np.diff(encoding.word_ids, prepend=-1) != 0
        return _Chunk(start, min(end, len(text)), starts, starts[is_pre_token_start])

    def _stable_boundary(self, left: _Chunk, right: _Chunk) -> int | None:
        """Return the last shared boundary too far from the chunk edges to be affected, or None."""
        common = np.intersect1d(
            left.pre_token_starts, right.pre_token_starts, assume_unique=True
        )
        is_stable = (right.start + self._margin <= common) & (
            common <= left.end - self._margin
        )
        return int(common[is_stable][-1]) if is_stable.any() else None


def _require_chunkable_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    lookaround_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(" " in token["content"] for token in config["added_tokens"])
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in lookaround_options
        )
    ):
        raise ValueError(
            "chunks can be spliced exactly only for a plain byte-level tokenizer"
        )


@lru_cache(maxsize=1)
def _get_token_counter(
    definition: bytes, chunk_chars: int, overlap: int
) -> TokenCounter:
    return TokenCounter(definition, chunk_chars, overlap)
