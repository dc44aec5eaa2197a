"""Helpers to locate and broadcast vocabulary files and to cache per-word results."""

import os
from collections.abc import Callable
from functools import cache, lru_cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, SparkContext

Result = TypeVar("Result")

# Together these limits keep each worker's cache well under 100 MB.
WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 32


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def broadcast_vocabulary(context: SparkContext, content: bytes) -> Broadcast:
    """Broadcast a vocabulary to the executors once. Its size does not depend on the corpus."""
    return context.broadcast(content)


def vectorize_with_cache(
    func: Callable[[str], Result],
) -> Callable[[pa.Array], list[Result]]:
    """Vectorize a per-word function over an array of words, with an LRU cache of results."""
    cached_func = lru_cache(WORD_CACHE_SIZE)(func)

    def map_words(words: pa.Array) -> list[Result]:
        return [
            cached_func(word) if len(word) <= MAX_CACHED_WORD_LENGTH else func(word)
            for word in words.to_numpy(zero_copy_only=False)
        ]

    return map_words
