"""Tests for the positional index and benchmark decontamination."""

from random import Random

import duckdb

from flowloom.llm import queries
from flowloom.llm.decontamination import find_contamination
from flowloom.llm.positional_index import build_index, find_phrases
from flowloom.llm.statements import BENCHMARK_OVERLAP_SQL
from flowloom.sources.tables import local_frame
from tests.llm import brute_force
from tests.llm.support import make_corpus, generate_text
from tests.support import assert_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_overlap(documents_df, texts, items):
    result_df = find_contamination(
        build_index(documents_df),
        local_frame(documents_df.sparkSession, items, BENCHMARK_SCHEMA),
    )
    expected = [
        (doc_id, *overlap, bool(overlap[1]))
        for doc_id, overlap in brute_force.find_benchmark_overlap(texts, items).items()
    ]
    assert_rows(result_df.drop("near_item_ids"), expected)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items"), expected
    )


def test_handles_frequent_terms_duplicates_and_varying_item_lengths(spark):
    rng = Random(0)
    texts = {
        doc_id: " ".join(rng.choices(["a", "B,", "É"], [9, 9, 1], k=150))
        for doc_id in range(40)
    }
    items = [
        (length, " ".join(texts[length].split()[60 : 60 + length]))
        for length in range(5, 25)
    ]
    edge_case_items = [
        (1, "É"),
        (2, "É É"),
        (3, "b-É-b"),
        (4, "é"),
        (4, "É a É"),
        (30, items[-1][1]),
        (None, "a " * 10),
    ]
    assert_overlap(make_corpus(spark, texts), texts, items + edge_case_items)


def test_handles_edge_case_rows(odd_documents, no_documents, odd_texts):
    items = [
        (1, None),
        (2, "..."),
        (3, odd_texts[9][-200:]),
        (4, "ONE"),
        (5, "other version"),
        (6, odd_texts[5]),
    ]
    assert_overlap(odd_documents, odd_texts, items)
    assert_overlap(odd_documents, odd_texts, [])
    assert_overlap(no_documents, {}, items)


def test_stored_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = {
        1: "pad " * 62 + "rare b c d",
        2: "pad " * 61 + "rare b x x c d",
        3: "rare c b d",
        4: "rare b x x x c d",
        5: "b c d b c d",
    }
    build_index(make_corpus(spark, texts), f"{tmp_path}/index")
    postings_df = spark.read.parquet(f"{tmp_path}/index")
    phrases_df = local_frame(
        spark, [(1, ["rare", "b", "c", "d"])], "phrase_id long, terms array<string>"
    )
    result_df = find_phrases(postings_df, phrases_df, slop=2)
    assert_rows(
        result_df.select("doc_id", "start", "distance"),
        [(1, 62, 0), (2, 61, 2), (3, 0, 1)],
    )


def test_near_match_is_reported_but_not_flagged_as_contamination(spark):
    words = generate_text(1, 12).split()
    postings_df = build_index(
        make_corpus(spark, {1: " ".join([*words[:6], "inserted", *words[6:]])})
    )
    result_df = find_contamination(
        postings_df, local_frame(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df, [(1, 13, [], [], [7], False)])
