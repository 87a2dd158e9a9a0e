"""NumPy model inference on batch or streaming DataFrames, one Arrow batch at a time."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flowloom.functions.columns import array_from_template

BLOCK_ROWS = 256
# Maps an input matrix to a score matrix with one column per class.
Scorer = Callable[[np.ndarray], np.ndarray]


def fill_non_finite(values: np.ndarray) -> np.ndarray:
    """Replace NaN (which also represents null) and infinite values with 0."""
    return np.nan_to_num(values, posinf=0, neginf=0)


def score_in_blocks(scorer: Scorer, inputs: np.ndarray) -> np.ndarray:
    """Score rows in padded, fixed-size blocks so that a row's result never depends on its batch."""
    padded = np.pad(inputs, [(0, BLOCK_ROWS - len(inputs) % BLOCK_ROWS), (0, 0)])
    return np.concatenate(
        [scorer(block) for block in padded.reshape(-1, BLOCK_ROWS, inputs.shape[1])]
    )[: len(inputs)]


def class_scores(scorer: Scorer, input_names: Sequence[str]) -> Column:
    """Return an array column of per-class scores."""
    num_inputs = len(input_names)

    @arrow_udf("array<double>")
    def score_batch(inputs: pa.Array) -> pa.Array:
        scores = score_in_blocks(
            scorer,
            fill_non_finite(inputs.flatten().to_numpy(zero_copy_only=False)).reshape(
                -1, num_inputs
            ),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], scores.ravel()
        )

    return score_batch(array_from_template("float({0})", input_names))
