"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import arrow_table, frame

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Ünï cödé 😀   世界\x00",
    " padded  text\n",
]
# Names that the operators use for intermediate columns.
CLASHING_COLUMNS = "id row key size rate seed origin start end shingle anchor vector count label".split()

_FUNCTION_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba do ke li mu ne po ra si tu".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of function words and pseudo-words, different for every seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(num_words)))


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from one source, with IDs starting at 0."""
    return frame(
        TABLES["documents"], [(i, text, "en", "web") for i, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, *extra_columns], lit("extra"))
    )


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect the values of one column, sorted by the key column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[key])]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
