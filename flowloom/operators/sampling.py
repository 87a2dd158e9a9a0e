"""Exact-size samples, splits and folds, deterministic for a given seed regardless of row order.

Every row gets a *draw*, a seeded 64-bit hash of its key, and each category is split at the draws that
give the target sizes. These cut points are found from histograms of the draws' leading bits, which
read only the key and the category. Rows are then assigned by comparison with a few literals, so
they are never sorted or shuffled, and category skew adds no cost.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from flowloom.errors import InputError
from flowloom.functions.columns import row_key_columns, string_array
from flowloom.schema import DEFAULT_FOLDS, DEFAULT_SEED, SPLIT_NAMES
from flowloom.sources.tables import collect_at_most

logger = logging.getLogger(__name__)

MAX_STRATA = 1_000
_HASH_BITS = 64
_MIN_HASH = -(2 ** (_HASH_BITS - 1))
_BITS_PER_PASS = 12

PartSizes = Callable[[Mapping[str, int]], Mapping[str, list[int]]]


def allocate_proportionally(counts: Mapping[str, int], taken: int) -> dict[str, int]:
    """Allocate ``taken`` rows proportionally across strata by the largest remainder method, breaking ties by name."""
    total = max(sum(counts.values()), 1)
    allocation = {name: taken * count // total for name, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda name: (-(taken * counts[name] % total), name)
    )
    for name in by_remainder[: taken - sum(allocation.values())]:
        allocation[name] += 1
    return allocation


def uniform_sample(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return _stratified_sample(rows, lit("all"), size, f"uniform:{seed}")


def stratified_sample(
    rows: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows stratified by ``category``, or return all rows if there are fewer."""
    return _stratified_sample(rows, col("category"), size, f"stratified:{seed}")


def with_holdout(
    rows: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = 80
) -> DataFrame:
    """Add ``split_name`` (train or test) and ``category_train_rows``, the training row count of the row's category."""
    return holdout_with_counts(rows, seed, train_percent)[0]


def holdout_with_counts(
    rows: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = 80
) -> tuple[DataFrame, dict[str, int]]:
    """Return the ``with_holdout`` result and the per-category row counts already computed for the split."""

    def compute_part_sizes(counts: Mapping[str, int]) -> dict[str, list[int]]:
        train_sizes = allocate_proportionally(
            counts, sum(counts.values()) * train_percent // 100
        )
        return {name: [train_sizes[name]] for name in counts}

    assignment = _assign_parts(
        rows, col("category"), compute_part_sizes, f"holdout:{seed}"
    )
    split_columns = {
        "split_name": get(lit(["train", "test"]), assignment.part),
        "category_train_rows": assignment.sizes[0],
    }
    return rows.withColumns(split_columns), assignment.counts


def with_split(
    rows: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = 70
) -> DataFrame:
    """Add ``split_name``, assigning ``train_percent`` of the rows to train, half of the remainder to val and the rest to test."""

    def compute_part_sizes(counts: Mapping[str, int]) -> dict[str, list[int]]:
        train_sizes = allocate_proportionally(
            counts, sum(counts.values()) * train_percent // 100
        )
        remaining = {name: counts[name] - train_sizes[name] for name in counts}
        val_sizes = allocate_proportionally(remaining, sum(remaining.values()) // 2)
        return {name: [train_sizes[name], val_sizes[name]] for name in counts}

    assignment = _assign_parts(
        rows, col("category"), compute_part_sizes, f"split:{seed}"
    )
    return rows.withColumn("split_name", get(lit(list(SPLIT_NAMES)), assignment.part))


def with_folds(
    rows: DataFrame, num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a one-based ``fold_no``. Fold sizes differ by at most one, both overall and within each category.

    The sizes match a round-robin assignment of rows to folds, one category after another.
    """
    if num_folds < 2:
        raise InputError("Cross-validation needs at least two folds")

    def compute_part_sizes(counts: Mapping[str, int]) -> dict[str, list[int]]:
        offset, fold_sizes = 0, {}
        for name, count in sorted(counts.items()):
            if count < num_folds:
                logger.warning(
                    "Category %r has only %d rows, fewer than the %d folds",
                    name,
                    count,
                    num_folds,
                )
            fold_sizes[name] = [
                len(range((fold - offset) % num_folds, count, num_folds))
                for fold in range(num_folds - 1)
            ]
            offset += count
        return fold_sizes

    return rows.withColumn(
        "fold_no",
        _assign_parts(rows, col("category"), compute_part_sizes, f"folds:{seed}").part
        + 1,
    )


@dataclass(frozen=True)
class _StratifiedAssignment:
    """A row's zero-based part index, its stratum's part sizes (excluding the last), and the row count per stratum."""

    part: Column
    sizes: Column
    counts: dict[str, int]


@dataclass
class _CutPoint:
    """Search state for a cut point, located ``rank`` rows into the hash range beginning at ``start``."""

    stratum: str
    rank: int
    start: int = _MIN_HASH

    def narrow(self, histogram: list[tuple[int, int]], shift: int) -> None:
        """Narrow the search to the bucket of the stratum's histogram that contains the cut point."""
        for bucket, size in histogram:
            if bucket << shift < self.start:
                continue
            if self.rank < size:
                self.start = bucket << shift
                return
            self.rank -= size


def _stratified_sample(
    rows: DataFrame, stratum: Column, size: int, salt: str
) -> DataFrame:
    if size < 0:
        raise InputError("A sample size cannot be negative")

    def compute_part_sizes(counts: Mapping[str, int]) -> dict[str, list[int]]:
        allocation = allocate_proportionally(counts, min(size, sum(counts.values())))
        return {name: [sample_size] for name, sample_size in allocation.items()}

    return rows.filter(_assign_parts(rows, stratum, compute_part_sizes, salt).part == 0)


def _assign_parts(
    rows: DataFrame, stratum: Column, compute_part_sizes: PartSizes, salt: str
) -> _StratifiedAssignment:
    """Split each stratum into parts of the given sizes, plus a final part for the remaining rows."""
    draw = xxhash64(xxhash64(lit(salt)), *row_key_columns(rows))
    draws = rows.select(stratum.alias("stratum"), draw.alias("draw"))
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _collect_histograms(draws, shift)
    if None in histograms:
        raise InputError("Rows without a category cannot be stratified")
    counts = {
        name: sum(size for _, size in histogram)
        for name, histogram in histograms.items()
    }
    sizes = compute_part_sizes(counts)

    cut_points = [
        _CutPoint(name, rank)
        for name in counts
        for rank in accumulate(sizes[name])
        if rank < counts[name]
    ]
    pending = cut_points
    while pending:
        for cut in pending:
            cut.narrow(histograms[cut.stratum], shift)
        pending = [cut for cut in pending if cut.rank > 0]
        if pending:
            histograms, shift = _refine_histograms(draws, pending, histograms, shift)

    # A row's part index is the insertion point of its draw among the inclusive upper bounds of its stratum's parts.
    upper_bounds = {
        name: [
            max(cut.start - 1, _MIN_HASH) for cut in cut_points if cut.stratum == name
        ]
        for name in counts
    }
    insertion_point = array_position(
        sort_array(concat(_lookup_by_stratum(upper_bounds, stratum), array(draw))), draw
    )
    return _StratifiedAssignment(
        (insertion_point - 1).cast("int"), _lookup_by_stratum(sizes, stratum), counts
    )


def _collect_histograms(
    draws: DataFrame, shift: int
) -> dict[str, list[tuple[int, int]]]:
    """Collect each stratum's histogram as ascending ``(draw >> shift, row count)`` pairs."""
    bucket_counts = draws.groupBy(
        "stratum", shiftright("draw", shift).alias("slot")
    ).count()
    histograms = bucket_counts.groupBy("stratum").agg(
        sort_array(collect_list(struct("slot", "count"))).alias("slots")
    )
    strata = collect_at_most(
        histograms.select("stratum", "slots.slot", "slots.count"),
        MAX_STRATA,
        "categories",
    )
    return {
        name: list(zip(buckets, sizes, strict=True)) for name, buckets, sizes in strata
    }


def _refine_histograms(
    draws: DataFrame,
    cut_points: list[_CutPoint],
    histograms: dict[str, list[tuple[int, int]]],
    shift: int,
) -> tuple[dict[str, list[tuple[int, int]]], int]:
    """Split each bucket containing a cut point into at most 4,096 entries; return the new histograms and shift."""
    if shift == 0:
        raise InputError(
            "Rows cannot be drawn in exact numbers because their key is not unique"
        )
    buckets = defaultdict(list)
    for cut in cut_points:
        buckets[cut.stratum].append(cut.start >> shift)
    max_bucket_size = max(
        size
        for name in buckets
        for bucket, size in histograms[name]
        if bucket in buckets[name]
    )
    next_shift = (
        0 if max_bucket_size <= 2 ** _BITS_PER_PASS else max(shift - _BITS_PER_PASS, 0)
    )
    candidates = draws.filter(
        array_contains(
            _lookup_by_stratum(buckets, col("stratum")), shiftright("draw", shift)
        )
    )
    return _collect_histograms(candidates, next_shift), next_shift


def _lookup_by_stratum(mapping: Mapping[str, list[int]], stratum: Column) -> Column:
    """Look up the integer array for a row's stratum, returning null if the stratum is not in ``mapping``."""
    arrays_sql = ", ".join(
        f"array({', '.join(f'{value}L' for value in values)})"
        for values in mapping.values()
    )
    by_stratum = map_from_arrays(
        string_array(mapping),
        expr(f"CAST(array({arrays_sql}) AS array<array<bigint>>)"),
    )
    return try_element_at(by_stratum, stratum)
