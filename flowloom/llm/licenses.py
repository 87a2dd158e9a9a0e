"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A licence is usually a small part of its document, so each template is compared with every passage.
Treating bigrams as multisets, a passage reaches a coefficient ``t`` against a template of
``n`` bigrams only if it shares at least ``n t / (2 - t)`` of them and has at most ``n (2 - t) / t``.
These size bounds prune most templates and start positions before scoring.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from flowloom.errors import InputError
from flowloom.llm.frames import sanitize_text, with_struct_fields
from flowloom.llm.license_templates import TEMPLATES
from flowloom.llm.tasks import map_texts

# Spellings that licence texts use interchangeably.
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "https": "http",
    "authoris": "authoriz",
    "organis": "organiz",
    "whilst": "while",
}
_WORD = re.compile(r"[^\W_]+")
_EPSILON = 1e-9

Bigram = tuple[str, str]


class _Template(NamedTuple):
    license: str
    bigrams: Counter[Bigram]
    fewest_shared: int
    longest_passage: int


class _Passage(NamedTuple):
    license: str
    dice: float
    strength: float
    first_word: int
    last_word: int


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Annotate each row with the licences found anywhere in its ``text``. ``templates`` are (licence, text) pairs.

    ``matches`` lists the passages that reach ``threshold``, strongest first, each with its ``license``,
    ``dice``, ``start`` and ``end`` (code points, end exclusive). Strength is the template size times the
    cubed coefficient, so a full licence outranks a notice it contains, and a close match outranks a longer,
    related licence. Overlaps are resolved by keeping the strongest passage, with ties broken by start position,
    then licence name. ``license`` and ``dice`` come from the top match, or are null and 0 if there is none.

    Null and empty texts have no matches. Duplicate rows and null ids are scanned normally, and empty input
    produces empty output. No shuffle is required.
    """
    if not 0 < threshold <= 1:
        raise InputError("The Dice threshold must be above 0 and at most 1")
    compiled_templates = [
        _compile_template(name, template_text, threshold)
        for name, template_text in templates
    ]
    inverted_index: dict[Bigram, list[int]] = {}
    for template_id, template in enumerate(compiled_templates):
        for bigram in template.bigrams:
            inverted_index.setdefault(bigram, []).append(template_id)

    def scan_batch(texts: list[str]) -> list[list]:
        return [
            [
                _find_matches(text, compiled_templates, inverted_index, threshold)
                for text in texts
            ]
        ]

    schema = "matches array<struct<license: string, dice: double, start: bigint, end: bigint>>"
    scanned = with_struct_fields(
        documents, map_texts(sanitize_text(), scan_batch, schema)
    )
    best_match = get("matches", 0)
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "dice": coalesce(best_match["dice"], lit(0.0)),
        }
    )


def normalised_words(text: str) -> list[str]:
    """Tokenise text into lowercase words, dropping punctuation and normalising spelling variants."""
    normalised = " ".join(_WORD.findall(text)).lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalised = normalised.replace(variant, canonical)
    return normalised.split()


def _compile_template(name: str, text: str, threshold: float) -> _Template:
    bigrams = Counter(pairwise(normalised_words(text)))
    if not bigrams:
        raise InputError(f"A template of {name} has fewer than two words")
    ratio = threshold / (2 - threshold)
    size = bigrams.total()
    return _Template(
        name,
        bigrams,
        math.ceil(size * ratio - _EPSILON),
        math.floor(size / ratio + _EPSILON),
    )


def _find_matches(
    text: str,
    templates: list[_Template],
    inverted_index: dict[Bigram, list[int]],
    threshold: float,
) -> list[tuple]:
    hits_by_template: defaultdict[int, list[tuple[int, Bigram]]] = defaultdict(list)
    for hit in [
        hit
        for hit in enumerate(pairwise(normalised_words(text)))
        if hit[1] in inverted_index
    ]:
        for template_id in inverted_index[hit[1]]:
            hits_by_template[template_id].append(hit)
    passages = [
        p
        for template_id, hits in hits_by_template.items()
        for p in _find_passages(templates[template_id], hits, threshold)
    ]
    if not passages:
        return []

    word_spans = [word.span() for word in _WORD.finditer(text)]
    matched_positions: set[int] = set()
    matches = []
    for passage in sorted(
        passages, key=lambda p: (-p.strength, p.first_word, p.license)
    ):
        positions = range(passage.first_word, passage.last_word + 1)
        if matched_positions.isdisjoint(positions):
            matched_positions.update(positions)
            matches.append(
                (
                    passage.license,
                    passage.dice,
                    word_spans[positions[0]][0],
                    word_spans[positions[-1]][1],
                )
            )
    return matches


def _find_passages(
    template: _Template, hits: list[tuple[int, Bigram]], threshold: float
) -> Iterator[_Passage]:
    """Yield the highest-scoring passage for each start position, if it reaches the threshold.

    An optimal passage always starts and ends on a matching bigram, so only those positions are checked.
    """
    for hit_index in range(len(hits) - template.fewest_shared + 1):
        start = hits[hit_index][0]
        limit = start + template.longest_passage
        if hits[hit_index + template.fewest_shared - 1][0] >= limit:
            continue
        remaining_counts = dict(template.bigrams)
        size = template.bigrams.total()
        overlap, best = 0, (0.0, 0)
        for position, bigram in hits[hit_index : hit_index + template.longest_passage]:
            if position < limit and remaining_counts[bigram]:
                remaining_counts[bigram] -= 1
                overlap += 1
                best = max(
                    best, (2 * overlap / (size + position - start + 1), position + 1)
                )
        dice, last_word = best
        if dice >= threshold:
            yield _Passage(template.license, dice, size * dice**3, start, last_word)
