"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from flowloom.llm import queries
from flowloom.llm.pii import find_pii_spans, fit_span_model, redact, vote_on_candidates
from flowloom.llm.weak_supervision import estimate_reliabilities, fit_logistic, sigmoid
from tests.llm import brute_force
from tests.llm.support import read_column_by_id, make_corpus
from tests.support import assert_rows

EXPECTED_REDACTIONS = {
    "😀é ann.b@mail.example.com, 10.0.0.7!": "😀é [EMAIL], [IP]!",
    "pay 4111 1111 1111 1111 or ring +1 (202) 555-0143": "pay [CARD] or ring [PHONE]",
    "4111111111111111 5500000000000004 12/30": "[CARD] [CARD] 12/30",
    "user1.2.3.4@example.org twice": "[EMAIL] twice",
    "write to jo [at] example [dot] com": "write to [EMAIL]",
    "Phone: 202-555-0143. SSN 123-45-6789": "Phone: [PHONE]. SSN [SSN]",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "Dear Jane Doe, ask Dr. Quillfeather.": "Dear [NAME], ask Dr. [NAME].",
    "she lives at 12 Maple Street now": "she lives at [ADDRESS] now",
}
TEXTS_WITHOUT_PII = [
    "order 4111111111111112 and invoice 202-555-0143",
    "version 300.1.2.3 of the General Public License, in New York since 1999",
    "It cost +1.5 or 12 Green Apples",
]


def test_base_spans_match_rule_based_reference(spark):
    rng = Random(0)
    parts = [
        "a",
        "é😀",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        "1",
        "25",
        "0256",
        "1.2.",
        "b@c.d",
        "4111111111111111",
    ]
    texts = {doc_id: "".join(rng.choices(parts, k=60)) for doc_id in range(400)}
    expected = [
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in brute_force.find_rule_based_pii_spans(text)
    ]
    assert {span[1] for span in expected} == {"email", "ip", "card", "phone"}
    base_spans_df = find_pii_spans(make_corpus(spark, texts)).filter("base")
    assert_rows(base_spans_df.select("doc_id", "kind", "start", "end"), expected)


def test_classifier_adds_spans_without_false_positives(spark):
    cases = EXPECTED_REDACTIONS | {text: text for text in TEXTS_WITHOUT_PII}
    documents = make_corpus(spark, dict(enumerate(cases)))
    assert_rows(redact(documents, find_pii_spans(documents)), enumerate(cases.values()))


def test_redaction_handles_long_tokens_and_many_spans(spark):
    texts = {
        1: "a" * 300_000 + " @ " + "7" * 300_000,
        2: "x@y" + ".z" * 100_000,
        3: "é a@b.cd " * 20_000,
    }
    documents = make_corpus(spark, texts)
    expected = [(1, texts[1]), (2, "[EMAIL]"), (3, "é [EMAIL] " * 20_000)]
    assert_rows(redact(documents, find_pii_spans(documents)), expected)


def test_pii_spans_query_returns_only_base_spans_and_adjacent_valid_cards(
    spark, data_dir
):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        base = brute_force.find_rule_based_pii_spans(text)
        cards = [
            ("card", *match.span())
            for match in re.finditer(r"\d+", text)
            if brute_force.find_rule_based_pii_spans(match[0])
        ]
        counts = [
            sum(span[0] == kind for span in base)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256(format_spans(base)),
                format_spans(dict.fromkeys(base + cards)),
            )
        )
    assert_rows(queries.pii_spans(spark, data_dir), expected)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, odd_texts):
    redacted_df = redact(odd_documents, find_pii_spans(odd_documents))
    assert redacted_df.columns == odd_documents.columns
    assert_rows(redacted_df.select("doc_id", "text"), odd_texts.items())
    assert redact(no_documents, find_pii_spans(no_documents)).isEmpty()


def test_labeler_contradicting_known_spans_is_downweighted(spark):
    texts = {doc_id: f"order u{doc_id}@example.com" for doc_id in range(200)}
    reliabilities = fit_span_model(
        vote_on_candidates(make_corpus(spark, texts))
    ).reliabilities
    assert (
        reliabilities["context_counter_cue_against"] < 0.6
        and reliabilities["gazetteer_codes_for"] > 0.95
    )


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.25, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < expected, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    actual, _ = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool), 0.25
    )
    assert actual == pytest.approx(expected, abs=0.02)


def test_logistic_regression_recovers_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 3))
    expected = np.array([1.0, -2.0, 0.0])
    actual = fit_logistic(
        features, sigmoid(features @ expected), np.full(500, 100), np.zeros(3)
    )
    assert actual == pytest.approx(expected, abs=0.01)
