"""Chosen Path recursive bucketing of MinHash signatures, with a recall guarantee.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is embedded
as ``SIGNATURE_LENGTH`` sampled tokens (its MinHash values). Two sets match at each position with probability
equal to their Jaccard similarity.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowloom.llm.frames import salted_join, stored, aggregate_with_salts

SIGNATURE_LENGTH = 128
_EXPECTED_DEPTH = 4
_SIMILARITY_SAMPLE_TOKENS = 48


def build_leaf_buckets(
    sets: DataFrame, threshold: float, target_recall: float, leaf_size: int, seed: int
) -> DataFrame:
    """Assign sets to buckets so that a similar pair shares a bucket with probability ``target_recall``.

    ``sets`` must have a unique ``id`` and a ``signature``. Returns ``bucket``, ``id`` and ``size``. Independent
    runs are processed in parallel. Recall per run drops with depth, so runs are added until the target is met.
    """
    leaves: list[DataFrame] = []
    depths: list[int] = []
    while recall(depths, threshold, target_recall) < target_recall:
        expected_depths = [max(depths, default=_EXPECTED_DEPTH)]
        n_runs = 1
        while (
            recall(depths + expected_depths * n_runs, threshold, target_recall)
            < target_recall
        ):
            n_runs += 1
        leaves_by_level = _split_recursively(
            sets, range(len(depths), len(depths) + n_runs), threshold, leaf_size, seed
        )
        leaves += leaves_by_level
        depths += [len(leaves_by_level)] * n_runs
    return reduce(DataFrame.unionByName, leaves)


def min_matching_tokens(threshold: float, target_recall: float) -> int:
    """Return how many tokens two sketches must share. This filter may use half of the false-negative budget."""
    return int(
        np.searchsorted(
            np.cumsum(_match_count_pmf(threshold)),
            (1 - target_recall) / 2,
            side="right",
        )
    )


def recall(depths: Sequence[int], threshold: float, target_recall: float) -> float:
    """Return the probability that a pair at the threshold is found by some run and passes the sketch filter.

    ``depths`` holds the depth of each run.
    """
    match_fraction = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = np.ones(SIGNATURE_LENGTH + 1)
    for depth in depths:
        survival_prob = 1.0
        for _ in range(depth):
            branch_miss_prob = 1 - match_fraction * survival_prob
            survival_prob = 1 - branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        miss_prob *= 1 - survival_prob
    return float(
        (_match_count_pmf(threshold) * (1 - miss_prob))[
            min_matching_tokens(threshold, target_recall) :
        ].sum()
    )


def _split_recursively(
    sets: DataFrame, run_ids: range, threshold: float, leaf_size: int, seed: int
) -> list[DataFrame]:
    """Split buckets recursively and return the leaf buckets of each level.

    A bucket is never collected into a single task to be measured or split. Each bucket samples 1 / ``threshold``
    token positions on average and, for each position, partitions its sets into child buckets by token value.
    Singleton buckets are dropped. If a bucket's sets have mean similarity ``s``, splitting saves a fraction
    ``1 - s / threshold`` of each set's comparisons. A bucket is a leaf if that saves at most ``leaf_size``
    comparisons per set, either because it is small or because its sets are all similar.
    """
    signatures = sets.select("id", "signature")
    root_buckets = array(*[xxhash64(lit(seed), lit(run_id)) for run_id in run_ids])
    members = signatures.withColumn("bucket", explode(root_buckets))
    leaves_by_level = []
    while not leaves_by_level or not members.isEmpty():
        child_buckets = _assign_child_buckets(members, threshold)
        bucket_sizes = aggregate_with_salts(
            child_buckets, ["bucket"], ["id"], count("*").alias("size")
        ).filter("size > 1")
        assignments = stored(
            salted_join(child_buckets, bucket_sizes, ["bucket"], ["id"]), "buckets"
        )
        is_small = col("size") <= leaf_size
        if assignments.filter(~is_small).isEmpty():
            return [*leaves_by_level, assignments]

        large_buckets = assignments.filter(~is_small).join(signatures, "id")
        saved_comparisons = count("*") * (1 - _mean_similarity() / threshold)
        leaf_flags = aggregate_with_salts(
            large_buckets,
            ["bucket"],
            ["id"],
            (saved_comparisons <= leaf_size).alias("is_leaf"),
        )
        large_buckets = stored(
            salted_join(large_buckets, leaf_flags, ["bucket"], ["id"]), "large-buckets"
        )
        leaves_by_level.append(
            assignments.filter(is_small).unionByName(
                large_buckets.filter("is_leaf").select(*assignments.columns)
            )
        )
        members = large_buckets.filter("NOT is_leaf")
    return leaves_by_level


def _assign_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    uniform_draw = pmod(xxhash64("bucket"), lit(1 << 20)) / (1 << 20)
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), floor(1 / threshold + uniform_draw)))
    )
    token = col("signature")[pmod(xxhash64("bucket", "branch"), lit(SIGNATURE_LENGTH))]
    return branches.select("id", xxhash64("bucket", "branch", token).alias("bucket"))


def _mean_similarity() -> Column:
    """Build an aggregate that estimates a bucket's mean pairwise similarity from the lowest bit of sampled tokens.

    With bits mapped to -1 or 1, the expected product of two sets' bits equals their similarity.
    """
    squared_means = [
        f"pow(avg(2 * (signature[{position}] & 1) - 1), 2)"
        for position in range(_SIMILARITY_SAMPLE_TOKENS)
    ]
    return expr(f"({' + '.join(squared_means)}) / {_SIMILARITY_SAMPLE_TOKENS}")


def _match_count_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching tokens between two signatures."""
    return np.array(
        [
            math.comb(SIGNATURE_LENGTH, k)
            * similarity**k
            * (1 - similarity) ** (SIGNATURE_LENGTH - k)
            for k in range(SIGNATURE_LENGTH + 1)
        ]
    )
