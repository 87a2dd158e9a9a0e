"""Tests for connected components, tiled comparisons and salted joins."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit, spark_partition_id

from flowloom.llm.components import (
    compare_in_tiles,
    connected_components,
    label_components,
)
from flowloom.llm.frames import identified, salted_join, aggregate_with_salts
from flowloom.sources.tables import local_frame
from tests.llm import brute_force
from tests.support import assert_rows, collect_rows


def test_connected_components_on_chain_clique_and_star_centered_on_max_id(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *combinations(range(100, 106), 2),
        *[(999, leaf) for leaf in range(200, 900)],
        (1, 1),
    ]
    expected = brute_force.classes({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        local_frame(spark, edges + edges[:5], "one long, other long")
    )
    assert_rows(
        result_df,
        [(node, component_id) for node, (component_id, _) in expected.items()],
    )


@given(
    st.permutations(range(12)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
)
def test_in_memory_components_match_brute_force(ids, edges):
    src_indices, dst_indices = np.array(edges, int).reshape(-1, 2).T
    expected = brute_force.classes(ids, [(ids[src], ids[dst]) for src, dst in edges])
    assert label_components(np.array(ids), src_indices, dst_indices).tolist() == [
        expected[node][0] for node in ids
    ]


def test_each_pair_is_compared_in_exactly_one_tile(spark):
    members_df = spark.range(103).selectExpr("id", "id < 100 AS large", "2 AS copies")
    result_df = compare_in_tiles(
        members_df,
        "large",
        lit(7),
        lambda tile, left, right: np.ones((len(left), len(right))),
    )
    assert_rows(
        result_df.groupBy("id").sum("n_links"),
        [(member, 198 if member < 100 else 4) for member in range(103)],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(24_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = salted_join(
        skewed_df,
        aggregate_with_salts(skewed_df, ["key"], ["id"], count("*").alias("size")),
        ["key"],
        ["id"],
    )
    partition_ids, sizes = zip(
        *collect_rows(joined_df.select(spark_partition_id(), "size")), strict=True
    )
    assert (
        Counter(sizes) == {1: 16_000, 8000: 8000}
        and max(Counter(partition_ids).values()) < 3600
    )


def test_deduplicates_by_id_and_preserves_columns(odd_documents, odd_texts):
    deduplicated_df = identified(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), odd_texts.items())
