"""Tests that the optimizations for training forests on large data reduce work without losing information."""

import numpy as np
import pyarrow as pa
import pytest

from flowloom.models import blocks
from flowloom.models.examples import Examples
from tests.support import final_plan

WHOLE_STAGE_CODEGEN_KEY = "spark.sql.codegen.wholeStage"


def make_training_data(
    num_rows: int, num_bins: int
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return a single-feature table with two large classes and one rare class, and the feature's bin edges."""
    rng = np.random.default_rng(0)
    labels = np.append(rng.integers(2, size=num_rows - 3), [2] * 3)
    values = rng.integers(num_bins, size=num_rows)
    columns = {
        "label": labels,
        "draw": rng.integers(-(2**63), 2**63, num_rows),
        "x": values.astype(np.float32),
    }
    return pa.table(columns), [np.arange(num_bins - 1) + 0.5]


@pytest.mark.parametrize("own_setting", [None, "true"])
def test_examples_skip_whole_stage_codegen_and_preserve_session_config(
    spark, own_setting
):
    session = spark.newSession()
    if own_setting:
        session.conf.set(WHOLE_STAGE_CODEGEN_KEY, own_setting)
    with Examples(
        session.range(100).selectExpr(
            "id AS row_id", "string(id % 2) AS category", "id AS x"
        )
    ) as examples:
        assert session.conf.get(WHOLE_STAGE_CODEGEN_KEY, None) == own_setting
        plan = final_plan(examples.train_blocks.select("*"))
    assert "Range" in plan and "*(" not in plan.partition("InMemoryRelation")[2]


def test_shard_batches_are_compressed_before_shuffle():
    num_rows, num_features = 5_000, 40
    inputs = pa.array(
        list(np.eye(num_features, dtype=np.float32)[np.arange(num_rows) % num_features])
    )
    columns = dict.fromkeys(
        ["shard_no", "label", "fold_no"], np.ones(num_rows, np.int32)
    )
    batch = pa.record_batch(columns | {"row_id": np.arange(num_rows), "inputs": inputs})
    (compressed_batch,) = blocks._shard_batches(
        ["row_id"], list(range(num_features)), [batch]
    )
    assert compressed_batch.nbytes < num_rows * num_features
