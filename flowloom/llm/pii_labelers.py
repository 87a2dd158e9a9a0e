"""Recognizers for candidate PII spans, and the noisy labelers that vote on them.

A labeler is a Column expression over a candidate's ``kind``, its ``value`` and the text ``before`` and ``after`` it.
It evaluates to true for PII, false for non-PII, and null to abstain.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    element_at,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# This order breaks ties between spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "address", "name")

# Gazetteers: common given and family names, words that indicate a place, organisation or title, and well-known codes.
GIVEN_NAMES = """
Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
Francisco Hans Isabel James Jane Jean Jennifer Jessica John Jose Joseph José Juan Julia Karen Klaus Laura Linda
Lisa Louis Lucía Luis Manuel Maria Marie Mark Mary María Michael Michel Miguel Mohammed Monika Nathalie Olivia
Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula
Wei William Wolfgang
""".split()
FAMILY_NAMES = """
Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
Hernandez Hoffmann Jackson Johnson Jones Khan Kim Lee Leroy Lopez López Martin Martinez Martínez Meyer Miller
Moore Moreau Müller Nguyen Patel Petit Pérez Rodriguez Rodríguez Schmidt Schneider Singh Smith Sánchez Taylor
Thompson Wagner Wang Weber Williams Wilson
""".split()
NON_PERSON_WORDS = """
Airport Avenue Bank Church City College Commons Company Corporation County Foundation General Hospital Inc
Institute Island License Ltd Museum National New Public River Road Saint San Santa School Software Street United
University Version
""".split()
TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
CARD_ISSUER_PREFIX = "4|5[1-5]|2[2-7]|3[0457]|6[025]"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
NAME_OPENERS = "Dear|Hello|Hi|Contact|Call|Ask|Email|Thanks|Patient|The"
STREET_TYPES = "Street|Avenue|Road|Boulevard|Lane|Drive|Court|Place"

# Context words that precede each kind of PII, and words that precede non-personal numbers and names.
CONTEXT_CUES = {
    "email": "e-?mail|mail|contact|write to|reach|courriel|correo",
    "ip": "ip|address|host|client|logged in",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "address": "address|lives? at|ship to|resides?",
    "name": f"{TITLES}|name|dear|signed|regards|sincerely|contact|patient",
}
NEGATIVE_CUES = "version|release|build|section|order|invoice|serial|isbn|sku|tracking|product|checksum"


class SpanRecognizer(NamedTuple):
    """A regex that finds candidate spans in texts matching ``hint``. Valid ``base`` spans always count as PII."""

    kind: str
    pattern: str
    hint: str
    base: bool = False


_CAPITALISED = r"\p{Lu}\p{Ll}++"

# Lookbehinds and possessive quantifiers keep matching linear-time, even on long runs of letters or digits.
RECOGNIZERS = (
    SpanRecognizer(
        "email",
        r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    SpanRecognizer("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", r"\d", base=True),
    SpanRecognizer("card", r"\d(?:[ -]?\d)++", r"\d", base=True),
    SpanRecognizer("phone", r"\+\d[ ().\d-]+\d", r"\d", base=True),
    SpanRecognizer(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"[\[(]",
    ),
    SpanRecognizer("ip", r"\b\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7}\b", r"\d"),
    SpanRecognizer("card", r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)", r"\d"),
    SpanRecognizer(
        "phone",
        r"(?<![\w.+-])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4})(?!\d)",
        r"\d",
    ),
    SpanRecognizer("ssn", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", r"\d"),
    SpanRecognizer(
        "iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b", r"\d"
    ),
    SpanRecognizer("address", rf"\b\d{{1,5}}(?: {_CAPITALISED}){{2,4}}", r"\d"),
    SpanRecognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}|{NAME_OPENERS})\b)"
        rf"(?:{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}|(?<=\b(?:{TITLES})\.? ){_CAPITALISED})",
        r"\p{Lu}",
    ),
)


def build_labelers() -> dict[str, Column]:
    """Return all labelers keyed by name: three regex, three gazetteer and two context labelers."""
    value, before = col("value"), col("before")
    words = split(value, " ")
    return {
        "regex_checksum": is_valid(),
        "regex_layout": _vote_by_kind(
            email=value.rlike(r"[.\]) ][A-Za-z]{2,}$"),
            ip=~value.rlike(r"^\d(?:\.\d){3}$"),
            card=when(value.rlike(r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}$"), True),
            phone=when(value.rlike(r"^[+(]"), True),
        ),
        "regex_inside_token": when(
            before.rlike(r"[\w/]\z") | col("after").rlike(r"^[\w/]"), False
        ),
        "gazetteer_codes": _vote_by_kind(
            email=lower(regexp_extract(value, r"[.\]) ](\w++)$", 1)).isin(
                TOP_LEVEL_DOMAINS
            ),
            card=when(
                _digit_count().between(12, 19),
                value.rlike(f"^(?:{CARD_ISSUER_PREFIX})"),
            ),
            iban=left(value, lit(2)).isin(IBAN_COUNTRIES),
            address=value.rlike(f" (?:{STREET_TYPES})$"),
        ),
        "gazetteer_given_name": _vote_by_kind(
            name=when(arrays_overlap(words, lit(NON_PERSON_WORDS)), False).when(
                words[0].isin(GIVEN_NAMES), True
            )
        ),
        "gazetteer_family_name": _vote_by_kind(
            name=when(element_at(words, -1).isin(FAMILY_NAMES), True)
        ),
        "context_cue": _vote_by_kind(
            **{
                kind: when(_is_preceded_by_cue(cues), True)
                for kind, cues in CONTEXT_CUES.items()
            }
        ),
        "context_counter_cue": when(_is_preceded_by_cue(NEGATIVE_CUES), False),
    }


def is_valid() -> Column:
    """Return whether the value passes validation for its kind, or null if no check applies."""
    value = col("value")
    return _vote_by_kind(
        email=lit(True),
        ip=when(
            ~value.contains(":"),
            forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        ),
        card=when(_digit_count().between(12, 19), _passes_luhn()).otherwise(False),
        phone=when(value.startswith("+"), _digit_count().between(9, 15)),
        ssn=~value.rlike("^(?:000|666|9)|-00-|-0000"),
        iban=_passes_mod_97(),
    )


def _vote_by_kind(**votes: Column) -> Column:
    return coalesce(*[when(col("kind") == kind, vote) for kind, vote in votes.items()])


def _is_preceded_by_cue(cues: str) -> Column:
    """Return whether a cue appears within the three words before the candidate."""
    return col("before").rlike(rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,2}}\W*+\z")


def _digit_count() -> Column:
    return length(regexp_replace("value", r"\D", ""))


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = reverse(regexp_extract_all("value", lit(r"\d"), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace("value", "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )
