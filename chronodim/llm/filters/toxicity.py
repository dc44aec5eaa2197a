"""Toxicity scoring based on clauses matched by the abuse grammar.

A match is *direct* if its word is unambiguously abusive and not down-weighted, or if it targets
someone. Direct matches are not normalized by text length, so abuse is not diluted in a long
document. *Indirect* matches (ambiguous words, negated or quoted abuse) contribute only their
density. The score is a logistic function of both sums.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    exp,
    get,
    lit,
    log1p,
    transform,
    xxhash64,
)

from chronodim.llm.batches import text_slices
from chronodim.llm.expressions import let, split_words
from chronodim.llm.filters.grammar import BARE_HARM, TARGETED, find_matches
from chronodim.llm.filters.lexicon import Lexicon, density, learn_lexicon
from chronodim.llm.learning import fit_logistic
from chronodim.llm.runtime import ship_package, repartition_if_small, stored

_CLAUSE_END = r"[.!?;\n]+"
_TOKEN = re.compile(r"""\w+(?:'t\b)?|[,"“”„«»]""")
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon plus logistic coefficients for the intercept, direct and indirect matches.

    The defaults need no training: they reject one targeted insult or threat, or two untargeted
    insults.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, float, float] = (-4.0, 5.0, 4.0)


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn insults and coefficients from a bounded set of rows with ``text`` and 0/1 ``label``.

    See :func:`chronodim.llm.learning.training_examples`. Most near-duplicates are removed first;
    otherwise every word of a heavily duplicated toxic text would look like an insult. Returns the
    default model if either class is missing.
    """
    ship_package(examples.sparkSession)
    minhash = let(
        split_words("text"),
        lambda words: array_min(
            transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        ),
    )
    deduped = examples.groupBy("label", minhash.alias("family")).agg(
        F.min("text").alias("text")
    )
    examples = repartition_if_small(stored(deduped))
    model = ToxicityModel(learn_lexicon(examples))

    features = _features(col("text"), model.lexicon)
    data = np.array(sorted(examples.select("label", *features).collect())).reshape(
        -1, 4
    )
    if len(set(data[:, 0])) < 2:
        return model
    coefficients = fit_logistic(
        data[:, 1:],
        data[:, 0],
        np.ones(len(data)),
        np.array(model.coefficients),
        _PRIOR_STRENGTH,
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed over the full text; 0.5 or more means toxic.

    Rows are scored independently, without a shuffle. Null and empty texts get the same score as
    any text with no matches.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("toxicity", _score(col(text_col), model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    ship_package(docs.sparkSession)
    return docs.where(_score(col(text_col), model) < threshold)


def _score(text: Column, model: ToxicityModel) -> Column:
    terms = (
        x * weight
        for x, weight in zip(_features(text, model.lexicon), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms)))


def _features(text: Column, lexicon: Lexicon) -> list[Column]:
    @arrow_udf("direct double, indirect double")
    def compute_match_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.StructArray.from_arrays(
                _compute_match_features(texts, lexicon), ["direct", "indirect"]
            )

    weights = compute_match_weights(text)
    return [lit(1.0), log1p(weights["direct"]), log1p(weights["indirect"])]


def _compute_match_features(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total direct match weight and the indirect match density of each text.

    Clauses without an insult or harm verb cannot match, so they are filtered out before parsing.
    """
    lowered = pc.utf8_lower(texts)
    cue_pattern = lexicon.cue_pattern()
    candidate_ids = pc.indices_nonzero(pc.match_substring_regex(lowered, cue_pattern))
    clauses = pc.split_pattern_regex(lowered.take(candidate_ids), _CLAUSE_END)
    has_cue = pc.match_substring_regex(clauses.flatten(), cue_pattern)
    text_ids = candidate_ids.take(
        pc.list_parent_indices(clauses).filter(has_cue)
    ).to_pylist()

    direct, indirect = np.zeros((2, len(texts)))
    for text_id, clause in zip(text_ids, clauses.flatten().filter(has_cue).to_pylist()):
        tokens = _TOKEN.findall(clause.replace("’", "'"))
        for position, weight in find_matches(map(lexicon.role_of, tokens)):
            is_targeted = weight >= BARE_HARM * TARGETED
            is_unambiguous = weight >= 1 and not lexicon.is_everyday(tokens[position])
            (direct if is_targeted or is_unambiguous else indirect)[text_id] += weight
    return direct, density(indirect, pc.utf8_length(texts).to_numpy())
