"""Tests for license scanning."""

import re
from random import Random

import pytest

from flowloom.errors import InputError
from flowloom.llm import queries
from flowloom.llm.license_templates import MIT, TEMPLATES
from flowloom.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    read_column_by_id,
    make_corpus,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows


def test_size_bound_pruning_has_no_false_negatives(spark):
    rng, template = Random(0), "a b c a b d c".split()
    texts = {
        doc_id: " ".join(rng.choices(["a b", "c", "d", "b d c", "x"], k=12))
        for doc_id in range(300)
    }
    max_scores = {
        doc_id: brute_force.max_dice_coefficient(text.split(), template)
        for doc_id, text in texts.items()
    }
    result_df = scan_licenses(
        make_corpus(spark, texts), [("Toy", " ".join(template))], threshold=0.7
    )
    assert 50 < sum(dice >= 0.7 for dice in max_scores.values()) < 250
    assert_rows(
        result_df.select("doc_id", "dice"),
        [(doc_id, dice * (dice >= 0.7)) for doc_id, dice in max_scores.items()],
    )


def test_distinguishes_similar_license_templates(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 50)}\n{license_text.upper()}\nmore"
        for doc_id, (_, license_text) in enumerate(TEMPLATES)
    }
    result_df = scan_licenses(make_corpus(spark, texts)).selectExpr(
        "doc_id", "matches.license", "dice"
    )
    assert_rows(
        result_df, [(doc_id, [name], 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)]
    )


def test_detects_multiple_modified_licenses_with_offsets(spark):
    notice = "licenced under the *Apache* Licence, version 2.0"
    text = f"😀 İ {notice} {generate_text(1, 50_000)} " + make_near_duplicate(
        MIT, 1, 5
    ).replace(" ", "\n# ")
    (row,) = scan_licenses(make_corpus(spark, {1: text})).collect()
    assert [match.license for match in row.matches] == [
        "MIT",
        "Apache-2.0",
    ] and 0.9 < row.dice < 1
    assert text[row.matches[1].start : row.matches[1].end] == notice


def test_query_detects_declared_licenses_without_false_positives(spark, data_dir):
    license_patterns = {
        r"MIT\W+License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_patterns["reserved"] = "All-Rights-Reserved"
    texts = read_column_by_id(data_dir, "documents", "text")
    for row in queries.document_licenses(spark, data_dir).collect():
        expected = {
            name
            for pattern, name in license_patterns.items()
            if re.search(rf"(?i)\b{pattern}\b", texts[row.doc_id])
        }
        assert {match.license for match in row.matches} == expected


def test_handles_edge_case_rows(odd_documents, no_documents):
    result_df = scan_licenses(odd_documents).select("license", "dice", "matches")
    assert_rows(result_df, [(None, 0.0, [])] * odd_documents.count())
    assert scan_licenses(no_documents).isEmpty()
    with pytest.raises(InputError, match="fewer than two words"):
        scan_licenses(no_documents, [("Toy", "word")])
