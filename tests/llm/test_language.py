"""Tests for language identification."""

import numpy as np
import pytest

from flowloom.llm import queries
from flowloom.llm.language import fit_language_model, identify_languages, ngram_presence
from flowloom.sources.tables import local_frame, write_table
from tests.llm.support import SYLLABLES, read_column_by_id, make_corpus, generate_text
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(300)
    ]
    train_df = local_frame(
        spark,
        [*rows, (None, "xx"), ("123", "xx"), ("word", None)],
        "text string, lang string",
    )
    return fit_language_model(train_df, examples_per_language=60, landmarks=48)


def collect_predictions(documents_df, model):
    predictions_df = identify_languages(documents_df, model).select(
        "doc_id", "lang_pred", "score"
    )
    return {row[0]: row[1:] for row in collect_rows(predictions_df)}


def test_held_out_accuracy(spark, data_dir):
    labels = read_column_by_id(data_dir, "documents", "lang")
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak(spark, small_dir, tmp_path):
    masked_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'secret', lang) AS lang"
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    write_table(documents_df, str(tmp_path), "documents")
    expected = collect_rows(queries.document_languages(spark, small_dir).drop("score"))
    assert_rows(
        queries.document_languages(spark, str(tmp_path)).drop("score"), expected
    )


@pytest.mark.parametrize("stretch_chars", [2, 1000])
def test_kernel_counts_shared_ngrams_once(monkeypatch, stretch_chars):
    monkeypatch.setattr("flowloom.llm.language._STRETCH_CHARS", stretch_chars)

    def extract_ngrams(text):
        return {
            text[i : i + length]
            for length in range(1, 5)
            for i in range(len(text) - length + 1)
        }

    left, right = ngram_presence(["Banana,  BANDANA!", "a bandit"])
    assert left.sum() == len(extract_ngrams(" banana bandana "))
    assert (left & right).sum() == len(
        extract_ngrams(" banana bandana ") & extract_ngrams(" a bandit ")
    )


def test_handles_short_text_unknown_script_and_misleading_prefix(spark, model):
    texts = {
        1: generate_text(999, 3, "el"),
        2: "日本語の文章です",
        3: "thing " * 5000 + generate_text(999, 300, "de"),
    }
    predictions = collect_predictions(make_corpus(spark, texts), model)
    assert model.languages == ("de", "el", "en")
    assert (predictions[1][0], predictions[3][0]) == ("el", "de") and predictions[2][
        1
    ] < 0.3


def test_handles_edge_case_rows(odd_documents, no_documents, model):
    assert identify_languages(odd_documents, model).count() == odd_documents.count()
    predictions = collect_predictions(odd_documents, model)
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 11)} == {("und", 0.0)}
    assert (
        predictions[5][0] == predictions[9][0] == "en"
        and predictions[None][0] in model.languages
    )
    assert collect_predictions(no_documents, model) == {}
    assert set(
        collect_predictions(odd_documents, fit_language_model(no_documents)).values()
    ) == {("und", 0.0)}
    assert fit_language_model(odd_documents).languages == ("en",)


def test_learns_language_from_duplicate_texts_only(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'the same words' AS text", "'en' AS lang"
    )
    assert (
        collect_predictions(
            duplicates_df.limit(1),
            fit_language_model(duplicates_df, examples_per_language=5),
        )[0][0]
        == "en"
    )
