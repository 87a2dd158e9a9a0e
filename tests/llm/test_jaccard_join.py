"""Tests for the n-gram Jaccard similarity join."""

import numpy as np
from pyspark.sql.functions import col

from flowloom.llm import chosen_path, queries
from flowloom.llm.jaccard_join import join_similar_texts
from flowloom.sources.tables import local_frame
from tests.llm import brute_force
from tests.llm.support import (
    read_column_by_id,
    make_corpus,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force.jaccard_clusters(
        read_column_by_id(data_dir, "documents", "text")
    )
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)


def test_handles_skew_chains_and_shared_passages_with_small_leaf_size(spark):
    words = generate_text(1, 300).split()
    texts = [
        *[generate_text(2, 100)] * 150,
        *[
            make_near_duplicate(generate_text(2, 100), seed, 1 + seed % 2)
            for seed in range(80)
        ],
        *[" ".join(words[start : start + 100]) for start in range(0, 100, 8)],
        *[
            f"{generate_text(3, 40)} {generate_text(seed, 60)}"
            for seed in range(10, 110)
        ],
    ]
    texts = dict(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )
    assert_rows(
        join_similar_texts(make_corpus(spark, texts), leaf_size=8),
        brute_force.jaccard_clusters(texts),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {
        1: " ".join(words),
        2: ", ".join(words[:84]).upper(),
        3: " ".join(words[21:]),
    }
    assert_rows(
        join_similar_texts(make_corpus(spark, texts)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 3, 0, True)],
    )


def test_handles_edge_case_rows(odd_documents, no_documents, odd_texts):
    assert_rows(
        join_similar_texts(odd_documents), brute_force.jaccard_clusters(odd_texts)
    )
    assert join_similar_texts(no_documents).isEmpty()


def test_adds_repetitions_until_pairs_at_threshold_reach_target_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 1)
    rng = np.random.default_rng(0)
    shape = (1000, chosen_path.SIGNATURE_LENGTH)
    originals = rng.integers(8, size=shape)
    near_duplicates = np.where(rng.random(shape) < 0.8, originals, (originals + 1) % 8)
    signatures_df = local_frame(
        spark,
        enumerate(np.vstack([originals, near_duplicates]).tolist()),
        "id long, signature array<int>",
    )
    buckets_df = chosen_path.build_leaf_buckets(
        signatures_df, threshold=0.8, target_recall=0.95, leaf_size=10, seed=1
    )
    collisions_df = (
        buckets_df.groupBy("bucket", (col("id") % 1000).alias("pair"))
        .count()
        .filter("count = 2")
    )
    assert (
        collisions_df.select("pair").distinct().count() >= 950
        and buckets_df.filter("size > 20").isEmpty()
    )
