"""PII kinds: the candidate pattern and the three labeling functions for each.

Patterns are Java regular expressions. Their possessive quantifiers and leading lookbehinds do not
change the matches, but keep time linear and stack depth constant on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    conv,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from chronodim.llm.expressions import array_sum

LABELERS = ("regex", "gazetteer", "context")

# Gazetteers: common given names, words that mark a capitalised phrase as a non-person entity,
# titles and salutations, street types, and the prefixes of well-known access keys.
GIVEN_NAMES = """
    Ahmed Alice Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima François Hans Isabel Jacques James Jane Javier Jennifer Jessica John
    José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María
    Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
NON_PERSON_WORDS = """
    Airport Avenue Bank City College Company Foundation Hospital Hotel Inc Institute Licence
    License Ltd Museum Park Road School Street University""".split()
NAME_PREFIXES = "Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora".split()
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Street Way".split()
)
KEY_PREFIXES = "AIza AKIA ghp_ gho_ github_pat_ sk_live_".split()

# Context words indicating that the number that follows is not PII.
NON_PII_CUES = (
    "build|commit|invoice|isbn|model|order|release|section|serial|sku|version"
)

# These characters are rare in prose, and every candidate except a name contains or follows one.
# Digits are listed individually because Java uses a lookup table for single characters, but
# checks ranges sequentially.
_TRIGGER_CHARS = "0123456789@+=:_K"


def prefilter_excerpt(text: Column) -> Column:
    """Reduce a text to its trigger characters, each with up to five following characters."""
    trigger = f"[{_TRIGGER_CHARS}][^{_TRIGGER_CHARS}]{{0,5}}+"
    return array_join(regexp_extract_all(text, lit(f"{trigger}(?:{trigger})*+"), 0), "")


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _match_or_abstain(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


def _abstain(value: Column) -> Column:
    return lit(None).cast("boolean")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = split(reverse(_digits(value)), "").cast("array<int>")
    terms = transform(
        digits, lambda d, i: when(i % 2 == 0, d).otherwise(get(doubled, d))
    )
    has_card_length = length(_digits(value)).between(14, 19)
    return when(has_card_length, array_sum(terms) % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved last, mod 97 is 1."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rotated, ""), lambda c: conv(c, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidates.
        needs: Prefilter regex. It matches the :func:`prefilter_excerpt` of every text that
            contains a candidate, so texts without a match are skipped.
        cues: The context labeler votes for a candidate that follows one of these words.
        is_well_formed: The regex labeler. Returns true, false, or null to abstain.
        known: The gazetteer labeler votes for a candidate that matches this regex.
        impersonal: The gazetteer labeler votes against a candidate that matches this regex.
        is_base: If true, a candidate is PII exactly when it is well formed, regardless of votes.
        prior: Prior probability that a candidate is PII.
    """

    name: str
    pattern: str
    needs: str | None
    cues: str
    is_well_formed: Callable[[Column], Column] = _abstain
    known: str | None = None
    impersonal: str | None = None
    is_base: bool = False
    prior: float = 0.25

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the ``LABELERS`` votes on a candidate: 1 for, -1 against, 0 to abstain."""

        def vote(text: Column, negative: str | None, positive: str | None) -> Column:
            is_neg, is_pos = (
                text.rlike(p) if p else lit(False) for p in (negative, positive)
            )
            return when(is_neg, -1).when(is_pos, 1).otherwise(0)

        def build_cue_pattern(cues: str) -> str:
            return rf"(?iu)(?<!\p{{L}})(?:{cues})(?: (?:at|is|me|no|number|on))*+\W{{0,4}}$"

        return array(
            coalesce(self.is_well_formed(value).cast("int") * 2 - 1, lit(0)),
            vote(value, self.impersonal, self.known),
            vote(
                left_context,
                build_cue_pattern(NON_PII_CUES),
                build_cue_pattern(self.cues),
            ),
        )


_OCTET = "(?:0++|0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))"
_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|téléphone|teléfono"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact|correo|courriel|e-?mail|from|write to",
        is_well_formed=lambda value: lit(True),
        known=r"(?i)@(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\.",
        impersonal="(?i)^(?:admin|info|no-?reply|support)@",
        is_base=True,
        prior=0.5,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        cues="address|client|from|host|ip",
        is_well_formed=_matches(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"),
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        is_base=True,
        prior=0.5,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        needs="[0-9][ -]?[0-9]",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        is_well_formed=_is_card_number,
        known="^(?:3[47]|4|5[1-5]|6011).{10}",
        is_base=True,
        prior=0.5,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=r"\+[0-9]",
        cues=_PHONE_CUES,
        is_well_formed=_is_phone_number,
        known=r"^\+(?:1|33|34|44|49|52|86|91)\b",
        is_base=True,
        prior=0.5,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+])(?<![0-9][ ().-]{1,2})"
        r"(?:\([0-9]{3,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        needs="[0-9]{3}[ .-][0-9]{3}",
        cues=_PHONE_CUES,
        is_well_formed=_match_or_abstain(
            r"^\(?[2-9][0-9]{2}(?:\) ?|-)[2-9][0-9]{2}-[0-9]{4}$"
        ),
        impersonal=r"^\(?8(?:00|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="social security|ssn|tax id",
        is_well_formed=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w.{4})(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs="[0-9]{2} ?[A-Z0-9]{4}",
        cues="account|compte|cuenta|iban|konto",
        is_well_formed=_is_iban,
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        needs="[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
        cues="birth|birthday|born|dob|geboren am|nacid[ao] el|née? le",
    ),
    PiiKind(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        needs=r"[0-9] \p{Lu}\p{Ll}",
        cues="address|deliver to|lives?|living|ship to",
        known=f" {_any_of(STREET_TYPES)}$",
    ),
    PiiKind(
        "secret",
        r"(?<!\w)(?:(?=[A-Za-z]*+[0-9_]|AKIA)\w{16,}+"
        r"""|(?<=[=:][ "']{0,2})[^\s"'=:/][^\s"'=:]{3,}+)""",
        needs="[0-9=:_]|KIA",
        cues="api[ _]?key|passwd|password|passwort|pwd|secret|token",
        is_well_formed=_match_or_abstain(
            "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9]{32,}$"
        ),
        known=rf"^{_any_of(KEY_PREFIXES)}\w{{16}}",
        impersonal=r"(?i)^(?:changeme|example|false|none|null|true|[x*]+)$|^[<{$\[]",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!{_any_of(NAME_PREFIXES)} )"
        r"(\p{Lu}\p{Ll}++)(?! \1(?!\p{L}))(?: \p{Lu}\p{Ll}++){1,3}",
        needs=None,
        cues="|".join([*NAME_PREFIXES, "author", "name", "signed"]),
        known=f"(?:^| ){_any_of(GIVEN_NAMES)} ",
        impersonal=f" {_any_of(NON_PERSON_WORDS)}(?: |$)",
    ),
)
