"""Backtracking byte-pair encoding (BPE), which avoids applying merges to the whole word.

A sequence of pieces is a valid encoding if and only if re-encoding each adjacent pair yields the
same two pieces. The encoder therefore scans left to right, takes the longest piece compatible with
its predecessor, and backtracks when there is none. Each prefix has a unique encoding, so failed
positions never need to be retried and the search runs in linear time.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 2**18


class BacktrackingEncoder:
    """Splits words into the pieces of a BPE vocabulary.

    Args:
        scores: Merge priority of each piece. Higher scores merge first; ties go to the leftmost.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece) - 1, piece))
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (p for p in prefixes if p in scores), piece[0]
                )
        self._automaton.make_automaton()
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._merge_apart)

    def split(self, word: str) -> list[str]:
        """Split ``word`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_match = [*word, ""]
        for last_index, (offset, piece) in self._automaton.iter(word):
            longest_match[last_index - offset] = piece

        is_valid_pair = self._may_follow
        next_shorter = self._next_shorter
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while piece:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_valid_pair(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = next_shorter[piece]
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def _merge_apart(self, left: str, right: str) -> bool:
        """Check whether re-encoding two pieces yields the same pieces. ``left`` may be empty."""
        get_score = self._scores.get
        parts = list(left + right)
        priorities = [get_score(a + b, -inf) for a, b in pairwise(parts)]
        while priorities and (max_priority := max(priorities)) > -inf:
            i = priorities.index(max_priority)
            parts[i] += parts.pop(i + 1)
            del priorities[i]
            if i > 0:
                priorities[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(priorities):
                priorities[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts == ([left, right] if left else [right])
