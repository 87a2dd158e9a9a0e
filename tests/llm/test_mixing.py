"""Tests for weighted source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from flowloom.llm import queries
from flowloom.llm.mixing import cyclic_weights, mix_sources, permute_index
from flowloom.sources.tables import local_frame
from tests.llm import brute_force
from tests.support import assert_rows, collect_rows

SOURCES = ["Big"] * 6 + ["a", "b", "é", None]
WEIGHTS = {"Big": 5, "a": 2, "b": 1, "é": 5, None: 2}
ROWS = [
    (
        doc_id,
        " ".join(f"{doc_id}:{i}" for i in range(doc_id * 7 % 90)),
        SOURCES[doc_id % 10],
    )
    for doc_id in range(400)
]
SETTINGS = {"block_words": 16, "shard_blocks": 50}


@pytest.fixture(scope="module")
def documents(spark):
    return local_frame(spark, ROWS, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def mixture(documents):
    return mix_sources(documents, cyclic_weights(documents), **SETTINGS)


def test_block_word_counts_match_targets_and_reported_usage(mixture):
    sizes = {
        name: sum(len(text.split()) for _, text, source in ROWS if source == name)
        for name in WEIGHTS
    }
    targets = brute_force.mix_targets(sizes, WEIGHTS)
    blocks = mixture.blocks().collect()
    for name, target in targets.items():
        source_blocks = [block.text.split() for block in blocks if block.source == name]
        word_counts = Counter(word for words in source_blocks for word in words)
        assert word_counts.total() == round(target) and len(word_counts) == min(
            round(target), sizes[name]
        )
        assert (
            max(word_counts.values()) <= 2
            and sum(len(words) != 16 for words in source_blocks) <= 2
        )

    sampled_counts = Counter(
        int(word.split(":")[0]) for block in blocks for word in block.text.split()
    )
    expected = [
        (
            doc_id,
            len(text.split()),
            sizes[name],
            targets[name],
            sampled_counts[doc_id],
            name,
        )
        for doc_id, text, name in ROWS
    ]
    assert_rows(mixture.usage(), expected)


def test_source_counts_per_shard_follow_multinomial_distribution(mixture):
    slots = mixture.pieces.select("shard", "slot", "source").distinct().toPandas()
    assert not slots.duplicated(["shard", "slot"]).any()
    share = (slots.source == "Big").mean()
    first_shards = slots[slots.shard < 25]
    counts = (first_shards.source == "Big").groupby(first_shards.shard).sum()
    assert set(first_shards.groupby("shard").size()) == {50}
    assert (
        counts.mean() == pytest.approx(50 * share, abs=2)
        and 0.4 < counts.var() / (50 * share * (1 - share)) < 2
    )


def test_mixture_depends_on_seed_but_not_partitioning(documents, mixture):
    weights = cyclic_weights(documents)
    pieces = set(collect_rows(mixture.pieces))
    assert (
        set(
            collect_rows(
                mix_sources(documents.repartition(5), weights, **SETTINGS).pieces
            )
        )
        == pieces
    )
    assert (
        set(collect_rows(mix_sources(documents, weights, **SETTINGS, seed=1).pieces))
        != pieces
    )


def test_permute_index_produces_valid_permutations_of_any_size(spark):
    indexes_df = spark.sql(
        "SELECT n, sequence(0, n - 1) AS i FROM VALUES 1, 2, 3, 64, 1000 AS sizes(n)"
    )
    shuffled = transform("i", lambda index: permute_index(index, col("n"), lit(7)))
    permutations = dict(collect_rows(indexes_df.select("n", shuffled)))
    assert all(
        sorted(permutation) == list(range(size))
        for size, permutation in permutations.items()
    )
    assert abs(np.corrcoef(permutations[1000][1:], permutations[1000][:-1])[0, 1]) < 0.1


def test_source_mix_usage_query_meets_every_target(spark, small_dir):
    usage = queries.source_mix_usage(spark, small_dir).toPandas()
    sources = usage.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    assert ((sources.taken - sources.target).abs() <= 0.5).all() and (
        usage.taken <= 2 * usage["size"]
    ).all()


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, odd_texts
):
    weights = local_frame(
        spark,
        [(None, 1.0), (None, 2.0), ("absent", 1.0)],
        "source string, weight double",
    )
    mixture = mix_sources(odd_documents, weights, volume=9)
    sizes = {doc_id: len((text or "").split()) for doc_id, text in odd_texts.items()}
    expected = [
        (doc_id, size, 2 * size * (doc_id == 9)) for doc_id, size in sizes.items()
    ]
    assert_rows(mixture.usage().select("doc_id", "size", "taken"), expected)
    assert (
        " ".join(
            row.text
            for row in mixture.texts().where("epoch = 1").orderBy("block").collect()
        )
        == odd_texts[9]
    )
    for no_text_df in (no_documents, odd_documents.where("text IS NULL")):
        assert mix_sources(no_text_df, cyclic_weights(no_text_df)).blocks().isEmpty()
