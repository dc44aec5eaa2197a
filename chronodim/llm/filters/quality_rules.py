"""Rule-based quality filter that compares documents with per-language reference distributions.

Each text is summarized by two histograms: character classes, and the language's most frequent
words. All-caps text, symbol noise, tables and keyword lists all shift one of them away from the
language's reference, as measured by the Jensen-Shannon distance (0 to 1).

Implemented entirely with DataFrame expressions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from chronodim.llm.expressions import (
    WORD,
    array_sum,
    aliased_columns,
    aliased_column,
    let,
    null_to_empty,
    restore_columns,
    split_words,
)
from chronodim.llm.runtime import broadcast_or_shuffle, stored

# Character classes other than whitespace and uncased or lower-case letters: upper-case letters,
# and digits plus prose punctuation. All remaining characters form one more class.
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}.,;:?'\"()\p{Pd}\p{Pi}\p{Pf}、。，")
_CHARACTER_BINS = len(_RARER_CLASSES) + 3
# Enumerated because Java regex tests listed characters against a bit set but ranges one by one.
_COMMON_CHARS = rf"[{ascii_lowercase} \t\n\x0B\f\r]+"
_OTHER_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_NOT_SYMBOLS = r"[^#*$%&|<>]+"
# Only alphabetic words up to this length qualify as common words.
FUNCTION_WORD_CHARS = 6


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the filter.

    Attributes:
        min_words: Shorter texts fail and are excluded from the references.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        max_character_distance: Character distance limit for long texts; see ``sampling_allowance``.
        max_word_distance: The equivalent limit for the common-word distance.
        min_words_for_word_test: Shorter texts have too few common words and skip the word check.
        sampling_allowance: Tolerance for sampling noise. Each squared limit is increased by this
            value times the number of bins, divided by the number of characters or words counted.
        common_words: The number of words in a language's histogram.
        min_reference_documents: A language with fewer documents has no reference of its own.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.25
    min_words_for_word_test: int = 60
    sampling_allowance: float = 0.2
    common_words: int = 16
    min_reference_documents: int = 10


def language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute the reference ``character_shares``, ``common_words`` and ``word_shares`` per ``lang``.

    Uses all documents with at least ``min_words`` words. Character shares are medians, so they are
    robust to outliers. The last word share covers all other words. An extra row with a null
    ``lang`` holds the character shares pooled across all languages.
    """
    min_words_pattern = rf"^(?:[\x20\x09-\x0D]*+{WORD}+){{{rules.min_words}}}+"
    texts = docs.where(col(text_col).rlike(min_words_pattern)).select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )

    text = col("text")
    shares = _normalize_counts(
        _character_counts(text, _count_word_chars(text), col("rarer"))
    )
    # Round to thousandths so that an exact median needs a bounded number of counters.
    rounded = transform(shares, lambda share: rint(share * 1000).cast("int"))
    medians = array(*(median(col("shares")[i]) for i in range(_CHARACTER_BINS)))
    char_stats = (
        _with_columns_once(
            _with_columns_once(texts, rarer=_rarer_characters(text)), shares=rounded
        )
        .rollup("lang")
        .agg(
            expr("grouping(lang) = 1 AS is_pool"),
            expr("count(*) AS documents"),
            medians.alias("medians"),
        )
        .where(
            f"(is_pool OR lang IS NOT NULL) AND documents >= {rules.min_reference_documents}"
        )
    )

    word = col("word")
    counts = stored(
        texts.select("lang", explode(split_words("text")).alias("word"))
        .groupBy("lang", when(length(word) <= FUNCTION_WORD_CHARS, word).alias("word"))
        .count()
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words = (
        counts.where(word.rlike(r"^\p{L}+\z"))
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, word, count))) AS top"))
        .join(totals, "lang")
    )
    top_counts = col("top.count").cast("array<double>")
    word_shares = _normalize_counts(
        array_append(top_counts, col("n_words") - array_sum(top_counts))
    )
    return stored(
        char_stats.join(top_words, "lang", "left").select(
            "lang",
            _normalize_counts(col("medians")).alias("character_shares"),
            col("top.word").alias("common_words"),
            word_shares.alias("word_shares"),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute quality metrics over each full text and check them against :func:`language_references`.

    Adds these columns:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once;
    - ``base_failed``: true if the text is too short (including null or empty) or too repetitive;
    - ``character_distance`` and ``word_distance``: null if there is not enough data;
    - ``kept``: true unless ``base_failed`` is set or a distance exceeds its limit.

    A text whose language is null or has no reference falls back to the pooled character shares
    and skips the word check.
    """
    pooled_row = references.where("lang IS NULL").select("character_shares").first()
    character_shares = coalesce("character_shares", lit(pooled_row and pooled_row[0]))
    df = docs.select(*aliased_columns(docs), col(lang_col).cast("string").alias("lang"))
    text = null_to_empty(aliased_column(docs, text_col))
    words, rare_chars = col("words"), col("rarer")
    n_words = size(words)
    word_chars = col("in_words")
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": length(regexp_replace(rare_chars, _NOT_SYMBOLS, "")),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(col("runs")),
    }
    char_distance = _jensen_shannon_distance(
        _character_counts(text, word_chars, rare_chars), character_shares
    )
    word_distance = _jensen_shannon_distance(
        _word_counts(words, col("common_words")), col("word_shares")
    )
    metrics = {
        **{name: count.cast("long") for name, count in counts.items()},
        "character_distance": when(n_words > 0, char_distance),
        "word_distance": when(n_words >= rules.min_words_for_word_test, word_distance),
    }

    def within_limit(
        distance_col: str, limit: float, n_bins: int, sample_size_col: str
    ) -> Column:
        allowance = try_divide(lit(rules.sampling_allowance * n_bins), sample_size_col)
        return coalesce(col(distance_col) ** 2 <= limit**2 + allowance, lit(True))

    base_failed = expr(
        f"n_words < {rules.min_words} OR n_words = 0 "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    passes_rules = (
        ~base_failed
        & within_limit(
            "character_distance",
            rules.max_character_distance,
            _CHARACTER_BINS,
            "word_chars",
        )
        & within_limit(
            "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
        )
    )
    df = _with_columns_once(
        df.join(broadcast_or_shuffle(references), "lang", "left"),
        words=split_words(text),
        in_words=_count_word_chars(text),
        rarer=_rarer_characters(text),
    )
    df = _with_columns_once(
        _with_columns_once(df, runs=_sorted_trigrams(words)), **metrics
    )
    metric_cols = {name: col(name) for name in metrics}
    return df.select(
        restore_columns(docs, **metric_cols, base_failed=base_failed, kept=passes_rules)
    )


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so each is evaluated once, however often it is referenced.

    Unlike :func:`let`, this keeps lambda-free expressions eligible for code generation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def _normalize_counts(counts: Column) -> Column:
    def divide(values: Column, total: Column) -> Column:
        return transform(values, lambda value: try_divide(value, total))

    return let(
        counts,
        lambda values: let(array_sum(values), lambda total: divide(values, total)),
    )


def _jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a reference distribution."""

    def divergence(p: Column, q: Column) -> Column:
        terms = (when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q))
        return sum(terms) / 2

    return sqrt(
        F.abs(array_sum(zip_with(_normalize_counts(counts), reference, divergence)))
    )


def _count_word_chars(text: Column) -> Column:
    return length(replace(regexp_replace(text, r"[\x09-\x0D]", ""), lit(" ")))


def _rarer_characters(text: Column) -> Column:
    """Remove whitespace and uncased or lower-case letters, which usually leaves a short string."""
    return regexp_replace(regexp_replace(text, _COMMON_CHARS, ""), _OTHER_LETTERS, "")


def _character_counts(text: Column, word_chars: Column, rare_chars: Column) -> Column:
    """Count whitespace, uncased or lower-case letters, each rarer class, and all other characters."""
    class_patterns = [f"[^{members}]+" for members in _RARER_CLASSES]
    other_pattern = f"[{''.join(_RARER_CLASSES)}]+"
    counts = [
        length(regexp_replace(rare_chars, p, ""))
        for p in [*class_patterns, other_pattern]
    ]
    return let(
        word_chars, lambda n: array(length(text) - n, n - length(rare_chars), *counts)
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Count occurrences of each of ``common_words``, with a final bin for all other words."""

    def build_histogram(ranks: Column) -> Column:
        total = size(ranks)
        counts = transform(
            common_words, lambda _, i: total - size(array_remove(ranks, i + 1))
        )
        return array_append(counts, size(words) - total)

    def lookup_ranks(max_bytes: Column) -> Column:
        candidates = F.filter(words, lambda word: octet_length(word) <= max_bytes)
        return array_remove(
            transform(candidates, lambda word: array_position(common_words, word)), 0
        )

    lengths = transform(common_words, lambda word: octet_length(word))
    return let(let(array_max(lengths), lookup_ranks), build_histogram)


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams (fields 0-2) with positions (field 3), sorted so duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(1))
    shifted = (F.slice(words, start, count) for start in (1, 2, 3))
    return sort_array(arrays_zip(*shifted, sequence(lit(1), count)))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_duplicate_positions(current: Column, following: Column) -> Column:
        is_equal = reduce(and_, (current[field] == following[field] for field in "210"))
        positions = (
            trigram["3"] + i for trigram in (current, following) for i in range(3)
        )
        return when(is_equal, array(*positions)).otherwise(array())

    covered = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), get_duplicate_positions
    )
    return size(array_distinct(flatten(covered)))
