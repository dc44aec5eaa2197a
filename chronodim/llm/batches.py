"""Array helpers for operators that process Arrow batches of text inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays are many times larger than the input text, so batches are processed in slices
# of about this many bytes. A fixed per-row overhead also caps the number of rows in a slice.
SLICE_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 512

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def slice_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row ranges, each of about ``SLICE_BYTES`` excluding its first text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield all texts in order, in slices of bounded size, replacing nulls with empty strings."""
    for texts in batches:
        for row_range in slice_ranges(texts):
            yield texts[row_range].fill_null("")


def row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Like :func:`text_slices`, but yield each record batch slice along with its ``text`` column."""
    for batch in batches:
        for row_range in slice_ranges(batch["text"]):
            yield batch[row_range], batch["text"][row_range].fill_null("")


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets_from_counts(counts)[group_ids]


def split_before_spaces(
    texts: pa.Array, can_split_after: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a byte set in the 256-entry ``can_split_after``.

    Returns the dictionary-encoded segments and each text's offsets into them.
    """
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & can_split_after[data[:-1]]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, segment_offsets).view(pa.large_string())
    return segments.dictionary_encode(), np.searchsorted(segment_offsets, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordNgramHasher:
    """64-bit rolling hash over a batch's flattened words, hashing any n-gram in constant time.

    Attributes:
        counts: The number of words in each text.
        bounds: The word offset at which each text starts, followed by the final end offset.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(text_indices, minlength=len(texts))
        self.bounds = offsets_from_counts(self.counts)

        words = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes[words.indices.to_numpy()] * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(np.full(len(words), _INVERSE_BASE, np.uint64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash word n-grams. Identical n-grams get the same hash regardless of their position."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return splitmix64(sums * self._inverse_powers[starts])
