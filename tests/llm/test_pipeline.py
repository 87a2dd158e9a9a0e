"""Tests for the corpus pipeline. All texts and addresses are synthetic."""

import re

import pytest

import corpus_pipeline
from flowloom.llm import frames
from flowloom.sources.tables import local_frame, write_table
from tests.llm.support import DOCUMENTS_SCHEMA, make_near_duplicate, generate_text
from tests.support import assert_rows, final_plan, collect_rows
from tests.test_lost_executors import simulate_executor_loss

BENCHMARK_QUESTION = generate_text(1000, 30)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 120, "de" if doc_id % 2 else "en")
    for doc_id in range(60)
}
INJECTED_DOCS = {
    60: "1234 5678",
    61: "日本語の文章です",
    62: CLEAN_DOCS[0],
    63: make_near_duplicate(CLEAN_DOCS[2], 1, 1),
    64: f"{generate_text(64, 80)} {BENCHMARK_QUESTION} {generate_text(164, 80)}",
    65: f"{generate_text(65, 80)} ann@example.com",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (
            doc_id,
            text,
            None if doc_id in INJECTED_DOCS else "de" if doc_id % 2 else "en",
            f"s{doc_id % 3}",
            len(text),
        )
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    write_table(local_frame(spark, rows, DOCUMENTS_SCHEMA), path, "documents")
    write_table(
        local_frame(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"),
        path,
        "benchmark",
    )
    return path


@pytest.fixture(scope="module")
def outputs(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, apply_stage in corpus_pipeline.STAGES:
        results.append(frames.stored(apply_stage(spark, results[-1], folder), name))
    return results


def test_each_stage_removes_only_its_injected_cases(outputs):
    doc_ids = [{row.doc_id for row in output.collect()} for output in outputs[:5]]
    assert [doc_ids[stage] - doc_ids[stage + 1] for stage in range(4)] == [
        {60, 61},
        {62, 63},
        {64},
        set(),
    ]
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:5])
    redacted = f"{generate_text(65, 80)} [EMAIL]"
    assert_rows(
        outputs[4],
        [
            *collect_rows(outputs[0].where("doc_id < 60")),
            (65, redacted, "en", "s2", len(redacted)),
        ],
    )


def test_mixture_contains_slices_of_cleaned_texts(outputs):
    words = {row.doc_id: row.text.split() for row in outputs[4].collect()}
    pieces = outputs[5].collect()
    assert all(
        row.text.split() == words[row.doc_id][row.first_word :][: row.n_words]
        for row in pieces
    )
    assert sum(row.n_words for row in pieces) == pytest.approx(
        1.5 * sum(map(len, words.values())), abs=2
    )


def test_pipeline_recovers_from_executor_loss_after_every_write(
    spark, folder, outputs, monkeypatch
):
    original_write = frames._written

    def write_with_executor_loss(df, path):
        written_df = original_write(df, path)
        simulate_executor_loss(spark)
        return written_df

    monkeypatch.setattr(frames, "_written", write_with_executor_loss)
    assert_rows(corpus_pipeline.run(spark, folder), collect_rows(outputs[5]))


def test_decontamination_redaction_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, folder, outputs, monkeypatch
):
    plans, original_write = [], frames._written
    monkeypatch.setattr(
        frames,
        "_written",
        lambda df, path: plans.append(final_plan(df)) or original_write(df, path),
    )
    for name, apply_stage in corpus_pipeline.STAGES[2:]:
        frames.stored(apply_stage(spark, outputs[2], folder), name)
    assert len(plans) > 10 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_documents, no_documents, name, apply_stage
):
    result_df = apply_stage(spark, odd_documents, folder)
    assert 9 in {row.doc_id for row in result_df.collect()}
    if name != "mixing":
        assert (
            result_df.dtypes == odd_documents.dtypes
            and result_df.where("score != 'extra' OR row != 'extra'").isEmpty()
        )
    assert apply_stage(spark, no_documents, folder).isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, folder, outputs
):
    unlabelled_df = outputs[0].where("lang IS NULL")
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, folder)
    assert_rows(filtered_df, collect_rows(unlabelled_df.where("doc_id != 60")))
