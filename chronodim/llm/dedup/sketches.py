"""Shingle sets and their one-permutation MinHash signatures for a batch of texts."""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from chronodim.llm.batches import (
    WordNgramHasher,
    offsets_from_counts,
    group_positions,
    splitmix64,
)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit ``hashes``, with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Shingle ASCII-lowercased texts. A text of 1 to ``width`` words yields one shingle."""
        hasher = WordNgramHasher(pc.ascii_lower(texts))
        lengths = np.minimum(hasher.counts, width)
        counts = np.where(lengths > 0, hasher.counts - lengths + 1, 0)
        text_idx, positions = group_positions(counts)
        hashes = hasher.hashes(hasher.bounds[text_idx] + positions, lengths[text_idx])
        for start, end in pairwise(offsets_from_counts(counts).tolist()):
            hashes[start:end].sort()
        is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
        return cls(
            hashes[is_first],
            offsets_from_counts(np.bincount(text_idx[is_first], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        spans = pairwise(self.bounds.tolist())
        return pa.array(
            [xxh3_128_digest(self.hashes[a:b].tobytes()) for a, b in spans], "binary"
        )

    def signatures(self, bins: int) -> np.ndarray:
        """Return each set's minimum hash in each of ``bins`` equal parts of the hash range.

        An empty bin copies the first non-empty bin in its own random probe sequence, which is
        the same for all sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
        Hashing", 2017). The probability that two sets agree in a bin then equals their Jaccard
        similarity. An empty set has an all-zero signature.
        """
        sizes = self.sizes
        bin_idx = (((self.hashes >> 32) * np.uint64(bins)) >> 32).astype(np.int64)
        slots = np.repeat(np.arange(len(sizes)) * bins, sizes) + bin_idx
        is_min = np.diff(slots, prepend=-1) != 0
        values = np.zeros(len(sizes) * bins, np.uint64)
        values[slots[is_min]] = self.hashes[is_min]
        is_filled = np.zeros(len(values), bool)
        is_filled[slots] = True

        empty_slots = np.flatnonzero(~is_filled & np.repeat(sizes > 0, bins))
        empty_bins = empty_slots % bins
        for step in _probe_steps(bins):
            if not len(empty_slots):
                break
            source_slots = empty_slots + step[empty_bins]
            values[empty_slots] = values[source_slots]
            remaining = np.flatnonzero(~is_filled[source_slots])
            empty_slots = empty_slots[remaining]
            empty_bins = empty_bins[remaining]
        return values.reshape(len(sizes), bins)

    def buckets(self, bands: int, rows: int) -> np.ndarray:
        """Return each set's 64-bit LSH key per band of ``rows`` bins. Bands share no keys."""
        salts = splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        salted = self.signatures(bands * rows) * salts
        return salted.reshape(-1, bands, rows).sum(axis=2).view(np.int64)


@cache
def _probe_steps(bins: int) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the offset from each bin to its ``n``-th probe."""
    sort_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return np.argsort(sort_keys, axis=0) - np.arange(bins)
