"""Tests for near-duplicate embedding detection with nearest-neighbour descent (NN-Descent)."""

import math
from dataclasses import replace

import numpy as np
import pytest

from flowloom.errors import InputError
from flowloom.llm import queries
from flowloom.llm.neighbour_descent import DescentConfig, link_similar_vectors
from flowloom.sources.tables import local_frame, write_table
from tests.llm import brute_force
from tests.support import assert_rows, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_finds_pairs_exact_duplicates_and_clusters_exceeding_neighbour_limit(
    spark, tmp_path
):
    rng = np.random.default_rng(0)

    def sample_cluster(centre, count, stddev):
        return centre + rng.normal(0, stddev, (count, 32))

    centres = rng.normal(size=(300, 32))
    nearby_centre = sample_cluster(centres[0], 1, 0.12)
    dense = [
        sample_cluster(centres[0], 60, 0.001),
        sample_cluster(nearby_centre, 60, 0.001),
        sample_cluster(centres[1], 25, 0.1),
    ]
    diffuse = sample_cluster(centres[2], 200, 0.14)
    duplicates = sample_cluster(centres[3], 300, 0)
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                sample_cluster(centres[:100], 100, 0.18),
                *dense,
                diffuse,
                duplicates,
            ]
        )
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    write_table(
        local_frame(spark, rows, EMBEDDINGS_SCHEMA), str(tmp_path), "embeddings"
    )
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_rows(result_df.drop("audited_recall"), brute_force.cosine_clusters(rows))
    assert result_df.first().audited_recall >= 0.99


def test_audit_detects_low_recall_and_descent_recovers_missed_links(spark):
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate(rng.normal(size=(800, 4)))
    ]
    embeddings = local_frame(spark, rows, EMBEDDINGS_SCHEMA)
    single_tree_config = DescentConfig(
        trees=1, group_size=16, neighbours=4, audit_queries=400, target_recall=0.95
    )
    with pytest.raises(InputError, match="Recall is"):
        link_similar_vectors(embeddings, replace(single_tree_config, max_rounds=0))

    links = link_similar_vectors(embeddings, single_tree_config)
    expected = {row[0]: row[1] for row in brute_force.cosine_clusters(rows)}
    actual = dict(collect_rows(links.vectors.select("vec_id", "n_links")))
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.95 * sum(expected.values())
    assert links.edges.filter("cosine < 0.98").isEmpty()
    assert not links.edges.groupBy("id").count().filter("count > 4").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    vectors = [
        *invalid,
        *invalid,
        [1.0, 0.0],
        [2.0, -0.0],
        [1.0, 0.0, 0.0],
        [3.0, 4.0, 5.0],
        [4.0, 3.0, 5.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)] + [
        (-1, [1.0], None),
        (-2, [1.0], None),
    ]
    embeddings = local_frame(
        spark, [*rows, rows[12], (None, [1.0, 0.0], 1)], EMBEDDINGS_SCHEMA
    )
    embeddings = embeddings.selectExpr(
        "*", "'x' AS id", "'x' AS vector", "'x' AS n_links"
    )
    expected = brute_force.cosine_clusters(rows)
    assert (16, 1, 15, False) in expected, "a cosine of exactly 0.98 links"
    assert_rows(link_similar_vectors(embeddings).vectors, expected)
    assert link_similar_vectors(embeddings.limit(0)).vectors.isEmpty()


def test_links_two_groups_with_saturated_neighbour_lists(spark):
    rng = np.random.default_rng(0)
    size = DescentConfig().group_size
    basis_x, basis_y = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    centres = np.repeat(
        [basis_x, math.cos(0.19) * basis_x + math.sin(0.19) * basis_y], size, axis=0
    )
    vectors = centres + rng.normal(0, 1e-6, centres.shape)
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    links = link_similar_vectors(local_frame(spark, rows, EMBEDDINGS_SCHEMA))
    actual = set(collect_rows(links.vectors.select("n_links", "component_id")))
    assert (actual, links.vectors.filter("kept").count(), links.recall) == (
        {(2 * size - 1, 0)},
        1,
        1.0,
    )


def test_saturated_groups_link_to_singletons_and_duplicates_only_within_label(spark):
    rng = np.random.default_rng(0)
    groups = [
        angle + rng.normal(0, 1e-4, count)
        for angle, count in [(0, 150), (0.19, 24), (0.57, 24), (2, 16)]
    ]
    angles = [
        *np.concatenate(groups),
        *groups[0][:3],
        0.38,
        0.38,
        -0.2003,
        2.19,
        2.21,
        4,
    ]
    labelled_angles = [(angle, 1) for angle in angles] + [
        (angle, 2) for angle in np.arange(200) * math.tau / 200
    ]
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], label)
        for vec_id, (angle, label) in enumerate(labelled_angles)
    ]
    low_capacity_config = DescentConfig(neighbours=2, max_neighbours=4, group_size=8)
    links = link_similar_vectors(
        local_frame(spark, rows, EMBEDDINGS_SCHEMA), low_capacity_config
    )
    assert_rows(links.vectors, brute_force.cosine_clusters(rows))
    assert links.recall == 1.0


def test_audits_every_fiftieth_id_including_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 32))
    vectors[150], vectors[8] = vectors[7], vectors[7] + 0.01
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    zero_recall_config = DescentConfig(
        trees=1, group_size=1, audit_queries=1, max_rounds=0
    )
    with pytest.raises(InputError, match="Recall is 0.000"):
        link_similar_vectors(
            local_frame(spark, rows, EMBEDDINGS_SCHEMA), zero_recall_config
        )


def test_recall_is_null_when_audit_finds_no_links(spark, tmp_path):
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(np.eye(4))]
    write_table(
        local_frame(spark, rows, EMBEDDINGS_SCHEMA), str(tmp_path), "embeddings"
    )
    recall_df = queries.embedding_duplicates(spark, str(tmp_path)).select(
        "audited_recall"
    )
    assert (recall_df.dtypes, collect_rows(recall_df)) == (
        [("audited_recall", "double")],
        [(None,)] * 4,
    )
