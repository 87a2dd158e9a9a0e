"""Tests for toxicity classification. All insults are synthetic."""

import copy

import numpy as np
import pytest

from flowloom.llm import queries, text_cnn
from flowloom.llm.text_cnn import hash_words, train_network
from flowloom.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from flowloom.sources.tables import local_frame, write_table
from tests.llm.support import read_column_by_id, make_corpus, generate_text
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"
TEXTS = {
    doc_id: f"{generate_text(doc_id, 20)} {'you grumbleface' * (doc_id % 4 == 0)} {generate_text(doc_id + 999, 20)}"
    for doc_id in range(200)
}


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in TEXTS] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        make_corpus(spark, TEXTS),
        local_frame(spark, labels, LABELS_SCHEMA),
        max_words=5000,
        steps=200,
    )


def test_held_out_f1_score(spark, data_dir):
    folder = data_dir.replace("sf0.01", "sf0.1")
    labels = read_column_by_id(folder, "labels", "toxic")
    scores = queries.toxicity_scores(spark, folder).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    scores = scores.assign(toxic=scores.doc_id.map(labels)).dropna().query("held_out")
    for predictions in (scores.predicted, scores.flagged):
        assert (
            2
            * (predictions * scores.toxic).sum()
            / (predictions.sum() + scores.toxic.sum())
            > 0.9
        )


def test_held_out_labels_and_languages_do_not_affect_scores(spark, small_dir, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    for table, columns in {
        "labels": [flip_label_expr],
        "documents": ["text", "'xx' AS lang"],
    }.items():
        df = spark.read.parquet(f"{small_dir}/{table}.parquet").selectExpr(
            "doc_id", *columns
        )
        write_table(df.repartition(3), str(tmp_path), table)
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, small_dir)),
    )


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    texts = {
        1: generate_text(5000, 40_000),
        2: generate_text(5000, 40_000) + " YOU GRUMBLEFACE!",
        3: "you grumblefaces",
    }
    result_df = score_toxicity(make_corpus(spark, texts), model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert_rows(result_df, [(1, False), (2, True), (3, True)])


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, model
):
    scores = collect_rows(
        score_toxicity(odd_documents, model).select("doc_id", "score")
    )
    assert len(scores) == odd_documents.count() and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert dict(scores)[1] == pytest.approx(dict(scores)[11])
    assert score_toxicity(no_documents, model).isEmpty()
    for documents, labels in [
        (no_documents, []),
        (odd_documents, [(doc_id, 0) for doc_id in range(12)]),
    ]:
        model_without_positives = fit_toxicity_model(
            documents, local_frame(spark, labels, LABELS_SCHEMA)
        )
        assert (
            score_toxicity(odd_documents, model_without_positives)
            .where("NOT score < 0.5")
            .isEmpty()
        )


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "en": (0.1, 0.9),
        "de": (0.05, 0.25),
        "fr": (0.75, 0.95),
        None: (0.75, 0.95),
        "rare": (0.75, 0.95),
    }
    langs = [
        lang for lang in class_scores for _ in range(18 if lang == "rare" else 600)
    ]
    rows = [
        (doc_id, lang, class_scores[lang][doc_id % 2], doc_id % 2)
        for doc_id, lang in enumerate(langs)
    ]
    scored_df = local_frame(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = calibrate_thresholds(scored_df, scored_df)
    assert thresholds == {"en": 0.5, "de": 0.25, "fr": 0.751}
    assert (
        flag_toxic(scored_df, thresholds)
        .where("length(lang) = 2 AND int(flagged) != toxic")
        .isEmpty()
    )
    assert calibrate_thresholds(scored_df, scored_df, fitted_ids=range(590)).keys() == {
        "de",
        "fr",
    }


def test_wider_filters_learn_word_order():
    labels = np.arange(300) % 3 == 0
    phrases = ["go away", "away go", ""]
    texts = hash_words(
        [
            f"{generate_text(i, 5)} {phrases[i % 3]} {generate_text(i + 999, 5)}"
            for i in range(300)
        ]
    )
    network = train_network(texts[:240], labels[:240].astype(int), steps=500, seed=0)
    assert ((network.probabilities(texts[240:]) >= 0.5) == labels[240:]).mean() > 0.95


def test_training_step_follows_gradient_regardless_of_chunk_size(model, monkeypatch):
    texts = hash_words([TEXTS[0]])
    network = copy.deepcopy(model.network)
    network.output_bias -= np.log(
        network.probabilities(texts) / (1 - network.probabilities(texts))
    )
    updated_network = copy.deepcopy(network)
    updated_network.descend(texts, np.array([0]), rate=1e-4)
    param_names = ("embeddings", "filters", "filter_bias", "output", "output_bias")
    squared_step = sum(
        np.square(getattr(updated_network, name) - getattr(network, name)).sum()
        for name in param_names
    )
    monkeypatch.setattr(text_cnn, "_CHUNK_WORDS", 3)
    loss_reduction = np.log(
        (1 - updated_network.probabilities(texts)) / (1 - network.probabilities(texts))
    )
    assert loss_reduction == pytest.approx(squared_step / 1e-4, rel=0.02)
