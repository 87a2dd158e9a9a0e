"""Pairwise Pearson and rank correlations, computed over the rows where both features are finite.

MLlib's correlation matrix does not support pairwise deletion of missing values. Instead, each task reduces its
partition to centred moments using matrix products, and Spark merges one row per task and feature pair.

Rows stay in wide format. Most features have low cardinality, so their ranks come from a size-limited broadcast
lookup. Only the remaining features are unpivoted and joined to their ranks with a shuffle.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    struct,
    when,
)

from flowloom.functions.columns import array_from_template, string_array
from flowloom.functions.numbers import is_finite
from flowloom.operators.joins import join_lookup
from flowloom.operators.ordering import with_exclusive_prefix_sum
from flowloom.operators.reshape import to_cells
from flowloom.sources.tables import local_frame, repartition_if_small
from flowloom.sources.workspace import stage_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distinct values, across all features, in the broadcast rank lookup. Each takes 16 bytes.
BROADCAST_VALUES = 2_000_000
# Larger values are scaled down to this magnitude so that sums of squares do not overflow.
_MAX_ABS_VALUE = 1e100
_MEASURES = {"linear_corr": "value", "rank_corr": "rank"}
_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = (
    "measure string, a long, b long, n double, products double, "
    + ", ".join(f"{stat}_{side} double" for side in "ab" for stat in _PER_COLUMN_STATS)
)


def pairwise_correlations(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_rows``, ``linear_corr`` and ``rank_corr`` for each pair with ``feature_a`` < ``feature_b``.

    Each feature is ranked once over all its finite values, and ties get their mean rank. Both correlations are
    null if either feature is constant in the pair's rows. ``flow_id`` must be unique.
    """
    columns = sorted(columns)
    flows = repartition_if_small(flows, "flow_id")
    ranks = stage_to_parquet(_mean_ranks(_finite_cells(flows, columns)), "ranks")
    features = _feature_summaries(ranks)
    offsets, scales = _compute_offsets_and_scales(features, len(columns))

    broadcast_count = np.count_nonzero(
        np.cumsum([feature.value_count for feature in features]) <= BROADCAST_VALUES
    )
    positions = [feature.position for feature in features]
    lookups = flows.sparkSession.sparkContext.broadcast(
        _collect_rank_lookups(ranks, positions[:broadcast_count])
    )
    rows = _with_joined_ranks(flows, columns, ranks, positions[broadcast_count:])
    correlations = _merge_moments(
        rows.mapInArrow(
            lambda batches: _compute_partition_moments(
                batches, lookups, offsets, scales
            ),
            _MOMENTS_SCHEMA,
        )
    )

    names = string_array(columns)
    pairs = local_frame(
        flows.sparkSession,
        np.transpose(np.triu_indices(len(columns), 1)).tolist(),
        "a int, b int",
    )
    return pairs.join(correlations, ["a", "b"], "left").select(
        get(names, "a").alias("feature_a"),
        get(names, "b").alias("feature_b"),
        coalesce("pair_rows", lit(0)).alias("pair_rows"),
        *_MEASURES,
    )


def _finite_cells(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return to_cells(flows, columns, ["flow_id"]).filter(is_finite(col("value")))


def _mean_ranks(cells: DataFrame) -> DataFrame:
    counts = cells.groupBy("position", "value").count()
    cumulative_counts = with_exclusive_prefix_sum(
        counts, "below", col("count"), ["position"], ["value"]
    )
    return cumulative_counts.selectExpr(
        "position", "value", "count", "below + (count + 1) / 2 AS rank"
    )


def _feature_summaries(ranks: DataFrame) -> list[Row]:
    """Collect each feature's cardinality, value nearest to zero and largest magnitude, lowest cardinality first.

    Features with no finite values are omitted.
    """
    summaries = ranks.groupBy("position").agg(
        count("*").alias("value_count"),
        F.min(when(col("value") >= 0, col("value"))).alias("above_zero"),
        F.max(when(col("value") < 0, col("value"))).alias("below_zero"),
        F.max(F.abs("value")).alias("largest"),
    )
    nearest_to_zero_sql = "if(above_zero < -below_zero OR below_zero IS NULL, above_zero, below_zero) AS nearest"
    return sorted(
        summaries.selectExpr(
            "value_count", "position", nearest_to_zero_sql, "largest"
        ).collect()
    )


def _collect_rank_lookups(
    ranks: DataFrame, positions: list[int]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Collect the sorted distinct values and their ranks for each feature in ``positions``."""
    table = (
        ranks.filter(col("position").isin(positions))
        .select("position", "value", "rank")
        .toArrow()
    )
    feature_positions, values, value_ranks = (
        column.to_numpy() for column in table.sort_by("value").columns
    )
    return {
        position: (
            values[feature_positions == position],
            value_ranks[feature_positions == position],
        )
        for position in positions
    }


def _with_joined_ranks(
    flows: DataFrame, columns: Sequence[str], ranks: DataFrame, positions: list[int]
) -> DataFrame:
    """Return each row's ``values`` array, plus a ``cells`` array of ranks for the features in ``positions``, if any."""
    values = (
        array_from_template("double({0})", columns)
        .cast("array<double>")
        .alias("values")
    )
    if not positions:
        return flows.select(values)
    cells = _finite_cells(flows, [columns[position] for position in positions])
    cells = cells.withColumn("position", get(lit(positions), "position"))
    ranked = join_lookup(
        cells,
        ranks.filter(col("position").isin(positions)),
        ["position", "value"],
        "count",
    )
    # A row's cells are spread across partitions, so map-side aggregation would not help. Repartition first.
    by_flow = (
        ranked.select("flow_id", "position", "rank")
        .repartition("flow_id")
        .groupBy("flow_id")
    )
    flow_ranks = by_flow.agg(collect_list(struct("position", "rank")).alias("cells"))
    return (
        flows.select("flow_id", values)
        .join(flow_ranks, "flow_id", "left")
        .drop("flow_id")
    )


def _compute_offsets_and_scales(
    features: Sequence[Row], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-feature offsets and scales for ``value / scale - offset``, which preserves correlations.

    The offset is the scaled value nearest to 0, so subtracting it removes a common shift without losing precision.
    """
    offsets, scales = np.zeros(width), np.ones(width)
    for _, position, nearest_to_zero, max_abs in features:
        scales[position] = max(max_abs / _MAX_ABS_VALUE, 1)
        offsets[position] = nearest_to_zero / scales[position]
    return offsets, scales


class _Moments:
    """Running pairwise statistics. Entry ``[a, b]`` describes column ``a`` over rows where ``b`` is also present."""

    def __init__(self, width: int):
        self.n, self.mean, self.squares, self.products = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, block: np.ndarray, columns: np.ndarray) -> None:
        """Merge rows that have exactly the given columns, using the Chan, Golub and LeVeque (1983) update."""
        index = np.ix_(columns, columns)
        mean = block.mean(axis=0)
        centred = block - mean
        products = centred.T @ centred
        delta = mean[:, None] - self.mean[index]
        weight = len(block) / (self.n[index] + len(block))
        self.products[index] += products + delta * delta.T * self.n[index] * weight
        self.squares[index] += (
            products.diagonal()[:, None] + delta**2 * self.n[index] * weight
        )
        self.mean[index] += delta * weight
        self.n[index] += len(block)
        self.low[index] = np.minimum(self.low[index], block.min(axis=0)[:, None])
        self.high[index] = np.maximum(self.high[index], block.max(axis=0)[:, None])

    def to_batch(self, measure: str) -> pa.RecordBatch:
        """Return a ``_MOMENTS_SCHEMA`` batch with one row per feature pair that has observations."""
        a, b = np.nonzero(np.triu(self.n, 1))
        pair_stats = {
            "a": a,
            "b": b,
            "n": self.n[a, b],
            "products": self.products[a, b],
        }
        side_indices = {"a": (a, b), "b": (b, a)}
        column_stats = {
            f"{stat}_{side}": getattr(self, stat)[index]
            for side, index in side_indices.items()
            for stat in _PER_COLUMN_STATS
        }
        return pa.record_batch(
            {"measure": pa.repeat(measure, len(a))} | pair_stats | column_stats
        )


def _build_value_and_rank_matrices(
    batch: pa.RecordBatch, lookups: dict, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return value and rank matrices with one column per feature. Non-finite values get rank 0."""
    values = (
        batch["values"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), width)
    )
    ranks = np.zeros_like(values)
    for position, (lookup_values, lookup_ranks) in lookups.items():
        ranks[:, position] = lookup_ranks.take(
            lookup_values.searchsorted(values[:, position]), mode="clip"
        )
    if "cells" in batch.column_names:
        cells = batch["cells"].flatten()
        row_indices = batch["cells"].value_parent_indices().to_numpy()
        ranks[row_indices, cells.field("position").to_numpy()] = cells.field(
            "rank"
        ).to_numpy()
    return values, np.where(np.isfinite(values), ranks, 0)


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
    lookups: Broadcast,
    offsets: np.ndarray,
    scales: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to moments, grouping rows by missing-value pattern. Most rows are complete."""
    moments = {measure: _Moments(len(scales)) for measure in _MEASURES.values()}
    for batch in filter(len, batches):
        values, ranks = _build_value_and_rank_matrices(
            batch, lookups.value, len(scales)
        )
        values = values / scales - offsets
        finite_mask = ranks > 0
        pattern_ids = np.unique(
            np.packbits(finite_mask, axis=1), axis=0, return_inverse=True
        )[1].ravel()
        for rows in np.split(
            np.argsort(pattern_ids), np.cumsum(np.bincount(pattern_ids))[:-1]
        ):
            columns = np.flatnonzero(finite_mask[rows[0]])
            moments["value"].add(values[np.ix_(rows, columns)], columns)
            moments["rank"].add(ranks[np.ix_(rows, columns)], columns)
    for measure, stats in moments.items():
        yield stats.to_batch(measure)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Re-centre the partition moments on each pair's global means, sum them and compute the correlations."""
    pair_window = Window.partitionBy("a", "b", "measure")
    n = col("n")
    means = {side: col(f"mean_{side}") for side in "ab"}
    shifted = moments.withColumns(
        {
            f"shift_{side}": mean
            - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
            for side, mean in means.items()
        }
    )
    denominator_sql = " * ".join(
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    per_measure = shifted.groupBy("a", "b", "measure").agg(
        F.sum(n).cast("long").alias("pair_rows"),
        expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        expr(
            f"try_divide(sum(products + n * shift_a * shift_b), {denominator_sql}) AS quotient"
        ),
    )
    correlation = expr(
        "if(both_vary, if(abs(quotient) > 1, signum(quotient), quotient), NULL)"
    )
    return per_measure.groupBy("a", "b", "pair_rows").agg(
        *[
            F.max(when(col("measure") == measure, correlation)).alias(name)
            for name, measure in _MEASURES.items()
        ]
    )
