"""Tests for example blocks, which are built once and reused to train every model and score every fold."""

from itertools import product

import numpy as np
import pytest

from flowloom.models import blocks
from flowloom.models.examples import VALIDATION_FOLD, Examples
from flowloom.models.scoring import fill_non_finite
from flowloom.sources.tables import local_frame


@pytest.fixture(scope="module")
def odd_rows(spark):
    values = [
        float("nan"),
        2.0,
        None,
        -0.0,
        float("inf"),
        -3.0,
        0.0,
        float("-inf"),
        1e-60,
        1e300,
    ]
    combinations = enumerate(product(["DoS", "Benign"], values, values, [1, 0]))
    rows = [
        ("aéZ"[line_no % 3], line_no, line_no % 7 % 3 + 1, *fields)
        for line_no, fields in combinations
    ]
    schema = "file_path string, line_no long, fold_no int, category string, x double, y double, proto_6 tinyint"
    return local_frame(spark, rows, schema)


@pytest.mark.parametrize("trial", [VALIDATION_FOLD, 2])
def test_blocks_preserve_row_order_and_derive_sampling_hashes_from_row_position(
    odd_rows, monkeypatch, trial
):
    monkeypatch.setattr("flowloom.models.examples.partition_count", lambda rows: 11)
    monkeypatch.setattr(blocks, "_BYTES_PER_BLOCK", 50)
    examples = Examples(odd_rows)
    hash_expr = "xxhash64(7L, monotonically_increasing_id())"
    columns = [hash_expr, "label_index", "fold_no", "float(x)", "float(y)", "proto_6"]
    expected = examples.learning_rows(trial).selectExpr(*columns).collect()
    expected_matrix = fill_non_finite(np.array([row[1:] for row in expected], float))

    table = blocks.select_training_blocks(examples.train_blocks, trial, 7).toArrow()
    sorted_blocks = list(
        table.sort_by(
            [("shard_no", "ascending"), ("block_no", "ascending")]
        ).to_struct_array()
    )
    actual_matrix = np.concatenate(
        [blocks.unpack_block(block) for block in sorted_blocks]
    )
    assert [
        row_hash for block in sorted_blocks for row_hash in block["draws"].as_py()
    ] == [row[0] for row in expected]
    assert (
        actual_matrix[actual_matrix[:, 1] != trial].tolist() == expected_matrix.tolist()
    )
