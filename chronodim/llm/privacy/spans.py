"""PII detection and redaction using weak supervision.

Regex patterns generate candidates, and the regex, gazetteer and context labelers vote on each.
The first pass counts vote patterns across the corpus to fit the labelers' reliabilities and a span
classifier. The second pass applies that classifier.

Both passes use row-level DataFrame expressions: no text is shuffled or leaves the JVM, and rows
need no key. A null text has no spans. Offsets are in code points, zero-based and end-exclusive.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from chronodim.llm.expressions import array_sum, let, null_to_empty, prefix_scan
from chronodim.llm.privacy.kinds import PII_KINDS, LABELERS, PiiKind, prefilter_excerpt
from chronodim.llm.privacy.label_model import SpanModel

CONTEXT_CHARS = 40

# Classifier features in addition to the votes: whether a candidate is long or mixes letters with
# digits, and whether it follows a field label or starts a sentence.
_VALUE_FEATURE_PATTERNS = ("^.{16}", r"\p{L}[0-9]|[0-9]\p{L}")
_CONTEXT_FEATURE_PATTERNS = (r"[=:]\W{0,2}$", r"(?:^|[.!?]\s|\n)\z")


def span_candidates(text: str = "text") -> Column:
    """Return a text's candidate spans with their votes. This dominates the cost of each pass.

    To scan a corpus only once, persist this column and pass its name as ``candidates`` to
    :func:`fit_span_models` and :func:`find_personal_data`, which then do not need the text column.
    """
    return _find_candidates(null_to_empty(text))


def fit_span_models(
    docs: DataFrame, text: str = "text", candidates: str | None = None
) -> dict[str, SpanModel]:
    """Fit one model per PII kind on its candidates in ``docs``, or on the priors if it has none."""
    found = col(candidates) if candidates else span_candidates(text)
    patterns = docs.select(inline(found)).groupBy("rank", "features").count().collect()
    width = (
        len(LABELERS) + len(_VALUE_FEATURE_PATTERNS) + len(_CONTEXT_FEATURE_PATTERNS)
    )
    table = np.array(sorted([rank, *vec, n] for rank, vec, n in patterns)).reshape(
        -1, width + 2
    )
    models = {}
    for rank, kind in enumerate(PII_KINDS):
        votes, features, counts = np.hsplit(
            table[table[:, 0] == rank, 1:], [len(LABELERS), width]
        )
        models[kind.name] = SpanModel.fit(votes, features, counts.ravel(), kind.prior)
    return models


def find_personal_data(
    docs: DataFrame,
    models: Mapping[str, SpanModel],
    text: str = "text",
    candidates: str | None = None,
) -> DataFrame:
    """Add ``spans``: an array of ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

    Base spans (well-formed emails, IP addresses, card and phone numbers) are always reported.
    Other candidates are reported if their predicted probability is at least 0.5. Spans are sorted
    by start offset, then in ``PII_KINDS`` order. Spans of different kinds may overlap.
    """
    found = col(candidates) if candidates else span_candidates(text)
    return docs.withColumn("spans", _select_spans(found, models))


def redact_personal_data(
    docs: DataFrame, models: Mapping[str, SpanModel], text: str = "text"
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """
    content = col(text)

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(content, spans)).otherwise(content)

    return docs.withColumn(
        text, let(_select_spans(span_candidates(text), models), redact)
    )


def _find_candidates(text: Column) -> Column:
    """Return all candidates as ``start``, ``rank`` (kind index), ``end`` and ``features``."""

    def search(kind: PiiKind, excerpt: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            matches = struct(
                values.alias("values"), split(text, kind.pattern).alias("gaps")
            )
            return when(size(values) > 0, matches)

        matches = let(regexp_extract_all(text, lit(kind.pattern), 0), with_gaps)
        return when(excerpt.rlike(kind.needs), matches) if kind.needs else matches

    matches_by_kind = let(
        prefilter_excerpt(text),
        lambda excerpt: array(*(search(kind, excerpt) for kind in PII_KINDS)),
    )
    return flatten(array_compact(transform(matches_by_kind, _matches_to_candidates)))


def _matches_to_candidates(found: Column, rank: Column) -> Column:
    """Convert regex matches to candidate structs.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """
    values, gaps = found["values"], found["gaps"]

    def build_candidate(end: Column, i: Column) -> Column:
        value = get(values, i)

        def extract_features(left_context: Column) -> Column:
            votes = (
                when(rank == r, kind.votes(value, left_context))
                for r, kind in enumerate(PII_KINDS)
            )
            features = [
                *map(value.rlike, _VALUE_FEATURE_PATTERNS),
                *map(left_context.rlike, _CONTEXT_FEATURE_PATTERNS),
            ]
            return concat(coalesce(*votes), array(*features).cast("array<int>"))

        return struct(
            (end - F.length(value)).alias("start"),
            rank.alias("rank"),
            end.alias("end"),
            let(right(get(gaps, i), lit(CONTEXT_CHARS)), extract_features).alias(
                "features"
            ),
        )

    lengths = transform(
        values, lambda value, i: F.length(get(gaps, i)) + F.length(value)
    )
    end_offsets = prefix_scan(lengths, lambda acc, length: acc + length)
    return when(found.isNotNull(), transform(end_offsets, build_candidate))


def _select_spans(candidates: Column, models: Mapping[str, SpanModel]) -> Column:
    names = lit([kind.name for kind in PII_KINDS])
    base_flags = lit([kind.is_base for kind in PII_KINDS])
    weights = lit([list(models[kind.name].weights) for kind in PII_KINDS])

    def classify(candidate: Column) -> Column:
        rank = candidate["rank"]
        features = candidate["features"]
        inputs = concat(lit([1]), features)
        logit = array_sum(zip_with(inputs, get(weights, rank), lambda x, w: x * w))
        is_base = get(base_flags, rank)
        is_well_formed = features[LABELERS.index("regex")] > 0
        span = struct(
            get(names, rank).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            is_base.alias("is_base"),
            (1 / (1 + exp(-logit))).alias("probability"),
        )
        return when(when(is_base, is_well_formed).otherwise(logit >= 0), span)

    return array_compact(transform(sort_array(candidates), classify))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. A character array keeps this linear for any span count."""
    names = [kind.name for kind in PII_KINDS]
    placeholders = map_from_arrays(
        lit(names), lit([f"[{name.upper()}]" for name in names])
    )

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # Avoid slice(), which copies the whole array on every call.
            offsets = when(start < end, sequence(start, end - 1))
            return concat_ws(
                "", transform(offsets, lambda offset: get(characters, offset))
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                substring(prev_end, span["start"]), placeholders[span["kind"]]
            )
            return when(span["start"] >= prev_end, segment)

        tail = substring(element_at(max_ends, -1), size(characters))
        return concat_ws("", transform(spans, redact_segment), tail)

    running_max = prefix_scan(spans["end"], lambda a, b: greatest(a, b))
    return let(
        split(text, ""),
        lambda chars: let(running_max, lambda e: rebuild_text(chars, e)),
    )
