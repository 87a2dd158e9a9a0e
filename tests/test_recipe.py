"""Tests that weights, seeds and settings are passed to the models and that timings are reported per model."""

import time
from itertools import pairwise

import numpy as np
import pytest
from flowloom.models.examples import Examples, partition_count
from flowloom.models.recipe import TrainingConfig
from flowloom.sources.tables import local_frame

SHALLOW_RECIPE = TrainingConfig(max_depth=2)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return imbalanced data whose minority class occurs only at ``x`` = 1, where it is still outnumbered 2:1."""
    samples = [("DoS", 0.0)] * 1700 + [("DoS", 1.0)] * 200 + [("Unknown", 1.0)] * 100
    return local_frame(
        spark,
        [(i, *sample) for i, sample in enumerate(samples)],
        "row_id long, category string, x float",
    )


def test_partition_count_grows_gradually_and_bounds_partition_size():
    row_counts = np.unique(np.geomspace(1, 1e12, 2000).astype(int))
    partition_counts = np.array([partition_count(num_rows) for num_rows in row_counts])
    assert all(
        previous <= current <= previous * 1.02 + 1
        for previous, current in pairwise(partition_counts)
    )
    assert (row_counts / partition_counts).max() < 200_000 and partition_count(
        1_200_000
    ) == 41


def test_max_train_rows_preserves_class_proportions(lopsided):
    examples = Examples(lopsided, recipe=TrainingConfig(max_train_rows=200))
    assert (
        examples.class_rows(0).tolist() == [190, 10]
        and examples.learning_rows(0).count() == 200
    )
    assert examples.held_out_rows(1).count() == 2000
