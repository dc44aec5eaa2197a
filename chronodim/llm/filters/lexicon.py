"""Lexicon for the abuse grammar: built-in word lists plus stems learned from labelled data."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chronodim.llm.batches import row_slices
from chronodim.llm.filters.grammar import Role

# Built-in words by role, in English, German, French and Spanish.
_BUILT_IN = {
    Role.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag
        abschaum arschloch dummkopf mistkerl schwachkopf trottel vollidiot
        abruti connard connasse crétin imbécile salaud salope
        cabrón escoria estúpido gilipollas idiota imbécil pendejo""",
    Role.HARM: """
        hurt kill murder shoot stab strangle torture
        erschießen töten umbringen verprügeln
        égorger frapper tuer
        apuñalar golpear matar matarte""",
    Role.INTENT: """
        going gonna ll shall want will
        werde werden
        allons vais veux
        quiero vamos voy""",
    Role.TARGET: """
        you your yourself yourselves
        bist seid
        toi tu vous
        eres tú usted ustedes""",
    Role.VICTIM: "dich dir euch te",
    Role.NEGATION: """
        aren't don't isn't never no not wasn't won't wouldn't
        kein keine nicht nie
        jamais pas
        jamás nunca""",
    Role.REPORT: """
        called claimed quoted said says shouted told wrote
        nannte sagte schrieb
        dit traité
        dijo escribió llamó""",
    Role.QUOTE: '" “ ” „ « »',
    Role.PAUSE: ", but aber mais pero",
}
# Insults that also have common non-toxic uses.
_AMBIGUOUS_INSULTS = """
    clown disgusting dumb fool garbage loser losers pathetic pig stupid trash ugly useless worthless
    dumm erbärmlich versager widerlich
    débile minable ordure stupide
    asqueroso basura inútil payaso tonto"""

STEM_LENGTHS = range(3, 13)
MAX_STEMS = 2000
# Minimum precision and support (number of toxic documents) of a stem on the training set.
MIN_PRECISION, MIN_TOXIC_DOCUMENTS = 0.6, 3
# Minimum likelihood ratio of a stem against the base rate. The threshold rises with the number of
# toxic documents, since each one adds candidate stems that may correlate by chance.
MIN_LIKELIHOOD_RATIO = 20
# A word is ambiguous if at least this fraction of the documents containing it are clean.
AMBIGUOUS_SHARE = 0.05
# Counts of ambiguous words are normalized to a passage of this many characters.
PASSAGE_CHARS = 1300
_DENSITY_SCORE_SCALE = 1000


def _built_in_roles() -> dict[str, Role]:
    roles = {word: role for role, words in _BUILT_IN.items() for word in words.split()}
    return roles | dict.fromkeys(_AMBIGUOUS_INSULTS.split(), Role.INSULT)


@dataclass(frozen=True)
class Lexicon:
    """Mapping from lower-case words to their grammar roles.

    Attributes:
        stems: Prefixes that mark a word as an insult if it is not in ``roles``.
        everyday: Ambiguous words and stems, which also occur in non-toxic text.
    """

    roles: Mapping[str, Role] = field(default_factory=_built_in_roles)
    stems: tuple[str, ...] = ()
    everyday: frozenset[str] = frozenset(_AMBIGUOUS_INSULTS.split())

    def role_of(self, word: str) -> Role:
        return self.roles.get(word) or (
            Role.INSULT if word.startswith(self.stems) else Role.OTHER
        )

    def is_everyday(self, word: str) -> bool:
        entry = (
            word if word in self.roles else next(filter(word.startswith, self.stems))
        )
        return entry in self.everyday

    def cue_pattern(self) -> str:
        """Return a prefilter regex that matches any lower-case text with an insult or harm verb."""
        words = [
            word
            for word, role in self.roles.items()
            if role in (Role.INSULT, Role.HARM)
        ]
        return "|".join([*words, *self.stems])


def density(counts: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Normalize counts to a per-passage rate; counts for very short texts barely change."""
    return counts * PASSAGE_CHARS / (PASSAGE_CHARS + text_lengths)


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Extend and correct the built-in lexicon from materialized ``text`` and 0/1 ``label`` rows.

    Every word prefix is a candidate stem. A stem is selected if the documents in which it is dense
    are mostly toxic, and significantly more often than the base rate. A built-in insult is dropped
    if those documents are mostly clean.
    """
    n_total, n_toxic = examples.select(count("*"), F.sum("label")).first()
    built_in = Lexicon()
    if not n_toxic or n_toxic == n_total:
        return built_in

    insults = {
        _as_stem(w): w for w, role in built_in.roles.items() if role is Role.INSULT
    }
    precision = expr("(toxic_marks + 0.01) / (toxic_marks + clean_marks + 0.02)")
    log_ratio = col("toxic_marks") * F.log(precision * n_total / n_toxic)
    log_ratio += col("clean_marks") * F.log(
        (1 - precision) * n_total / (n_total - n_toxic)
    )
    is_predictive = (
        (precision >= max(MIN_PRECISION, n_toxic / n_total))
        & (log_ratio >= log(max(n_toxic, MIN_LIKELIHOOD_RATIO)))
        & (col("toxic") >= MIN_TOXIC_DOCUMENTS)
    )
    is_built_in = col("stem").isin(list(insults))
    candidates = (
        _stem_statistics(examples)
        .where(is_built_in | is_predictive)
        .orderBy(is_built_in.desc(), log_ratio.desc(), F.length("stem").desc(), "stem")
        .take(len(insults) + MAX_STEMS)
    )

    roles = dict(built_in.roles)
    stems = []
    ambiguous = set(built_in.everyday)
    seen_stems: list[str] = []
    for row in candidates:
        if any(
            row.stem.startswith(other) or other.startswith(row.stem)
            for other in seen_stems
        ):
            continue
        seen_stems.append(row.stem)
        entry = insults.get(row.stem, row.stem.rstrip())
        if row.stem in insults and row.clean_marks > row.toxic_marks + 1:
            del roles[entry]
        elif row.stem in insults or row.stem.endswith(" "):
            roles.setdefault(entry, Role.INSULT)
        else:
            stems.append(entry)
        prior = entry in ambiguous or row.stem not in insults
        ambiguous = (
            ambiguous | {entry} if _is_ambiguous(row, prior) else ambiguous - {entry}
        )
    return Lexicon(roles, tuple(stems), frozenset(ambiguous))


def _as_stem(word: str) -> str:
    """Convert a whole word to a candidate stem, using a space as the end-of-word marker."""
    return f"{word} "[: STEM_LENGTHS[-1]]


def _is_ambiguous(row: Row, presumed_ambiguous: bool) -> bool:
    """Check the clean fraction, counting ``presumed_ambiguous`` as one extra clean document."""
    n_clean = row.clean + presumed_ambiguous
    return n_clean >= AMBIGUOUS_SHARE * (row.toxic + n_clean)


def _stem_statistics(examples: DataFrame) -> DataFrame:
    """Aggregate document counts and density scores (``*_marks``) per ``stem`` and label.

    A document scores near 1 if the stem is dense in it, and near 0 if it occurs once in a long
    text. Scores are summed as scaled integers, so the result is independent of summation order.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_slices(batches):
            yield from _count_stems(texts, batch["label"].to_numpy() == 1)

    schema = "stem string, toxic long, clean long, toxic_marks long, clean_marks long"
    return (
        examples.select("label", "text")
        .mapInArrow(count_batches, schema)
        .groupBy("stem")
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean")),
            *(
                (F.sum(name) / _DENSITY_SCORE_SCALE).alias(name)
                for name in ("toxic_marks", "clean_marks")
            ),
        )
    )


def _count_stems(texts: pa.Array, is_toxic: np.ndarray) -> Iterator[pa.RecordBatch]:
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    first_word = pc.extract_regex(encoded.dictionary, r"(?P<word>[\pL\pN_]+)")
    words = pc.binary_join_element_wise(first_word.flatten()[0].fill_null(""), "", " ")
    word_lengths = pc.utf8_length(words).to_numpy()
    text_lengths = pc.utf8_length(texts).to_numpy()
    text_ids = pc.list_parent_indices(tokens).to_numpy()
    word_ids = encoded.indices.to_numpy()
    for length in STEM_LENGTHS:
        long_enough = word_lengths[word_ids] >= length
        text_ids = text_ids[long_enough]
        word_ids = word_ids[long_enough]
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        stem_ids = stems.indices.to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            stem_ids[word_ids] * len(texts) + text_ids, return_counts=True
        )
        pair_stem_ids, pair_text_ids = np.divmod(pairs, len(texts))
        squared = density(counts, text_lengths[pair_text_ids]) ** 2
        scores = np.rint(_DENSITY_SCORE_SCALE * squared / (1 + squared))
        toxic_mask = is_toxic[pair_text_ids]
        stats = {
            "toxic": toxic_mask,
            "clean": ~toxic_mask,
            "toxic_marks": scores * toxic_mask,
            "clean_marks": scores * ~toxic_mask,
        }
        unique_stem_ids, groups = np.unique(pair_stem_ids, return_inverse=True)
        sums = {
            name: np.bincount(groups, stat).astype(np.int64)
            for name, stat in stats.items()
        }
        yield pa.record_batch({"stem": stems.dictionary.take(unique_stem_ids), **sums})
