"""Exact percentiles of many columns, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module avoids a full
sort or shuffle of the values. The first scan builds a fine-grained histogram. A *span* is a contiguous
range of values, described by its first rank, size, minimum and maximum. Only spans at a target
rank are kept, and most contain a single value. Later scans read only the affected columns and
refine the remaining spans until they do too. Counts are aggregated map-side, so no task processes more
than ``SORT_LIMIT`` values of a span, regardless of skew in the groups or the values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    expr,
    get,
    lit,
    sort_array,
    transform,
)

from flowloom.functions.columns import IS_FINITE, double_array, double_literal, quoted
from flowloom.operators.joins import (
    join_lookup,
    prefilter_by_key_hash,
    estimate_table_bytes,
)
from flowloom.operators.ordering import exclusive_prefix_sum
from flowloom.operators.reshape import with_feature_names, to_cells
from flowloom.sources.workspace import materialize

# Percentiles used in the distribution reports, keyed by output column name.
REPORT_PERCENTILES = {
    "p01": 0.01,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

SORT_LIMIT = 2_000_000
_SLICES_PER_SPAN = 4096
_BUCKET_BITS = 7
# Values beyond this magnitude share a bucket, as rounding them would overflow.
_MAX_BUCKET = 2.0**960
_GROUP_COUNTS = ("value_count", "missing_cells", "infinite_cells")


def percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated percentiles of each column's finite values, per group of non-null ``keys``.

    Returns ``keys``, ``feature``, ``value_count``, ``missing_cells``, ``infinite_cells`` and one
    column for each entry of ``quantiles``. Probabilities 0 and 1 give the minimum and maximum.
    """
    # The second branch handles neighbours whose difference overflows.
    interpolated = expr(
        f"""transform(neighbours, n -> if({IS_FINITE.format("n.above - n.below")},
                n.below + (n.above - n.below) * (n.place % 1),
                n.below * (1 - n.place % 1) + n.above * (n.place % 1)))"""
    )
    result = find_quantile_neighbours(
        rows, columns, list(quantiles.values()), keys
    ).withColumn("interpolated", interpolated)
    quantile_exprs = [
        f"interpolated[{index}] AS {quoted(name)}"
        for index, name in enumerate(quantiles)
    ]
    return with_feature_names(
        result.selectExpr(*keys, "position", *_GROUP_COUNTS, *quantile_exprs), columns
    )


def find_quantile_neighbours(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    count_infinite: bool = False,
) -> DataFrame:
    """Find the values that bracket the requested quantiles of each column, per group of non-null ``keys``.

    Returns ``keys``, ``position``, ``value_count``, ``missing_cells``, ``infinite_cells`` and
    ``neighbours``. For each probability, that array holds the zero-based fractional rank ``place`` and the
    values ``below`` and ``above`` at its floor and ceiling. Both are null for a group without values.
    """
    group_keys = [*keys, "position"]
    targets = double_array(probabilities)
    spans = _bucket_spans(
        to_cells(rows, columns, keys), group_keys, count_infinite
    ).filter(_is_candidate_span(targets))

    is_unresolved = expr("low < high AND size > 2")
    max_span_size = math.inf
    while max_span_size > SORT_LIMIT:
        spans = materialize(spans)
        unresolved = spans.filter(is_unresolved)
        unresolved_positions = sort_array(collect_set("position"))
        max_span_size, positions, spans_bytes = unresolved.agg(
            F.max("size"), unresolved_positions, estimate_table_bytes(spans)
        ).first()
        if not positions:
            break
        span_cells = _join_cells_to_spans(
            unresolved,
            spans_bytes,
            to_cells(rows, [columns[i] for i in positions], keys),
            positions,
        )
        spans = spans.filter(~is_unresolved).unionByName(
            _refine_spans(span_cells, group_keys).filter(_is_candidate_span(targets))
        )

    def value_at(rank: str) -> str:
        matching_spans = f"filter(spans, s -> {rank} >= s.first_rank AND {rank} < s.first_rank + s.size)"
        return f"get(transform({matching_spans}, s -> if({rank} = s.first_rank, s.low, s.high)), 0)"

    grouped_spans = spans.groupBy(*group_keys, *_GROUP_COUNTS).agg(
        expr("collect_list(struct(first_rank, size, low, high)) AS spans"),
        transform(
            targets, lambda probability: probability * (col("value_count") - 1)
        ).alias("places"),
    )
    neighbours = f"struct(place AS place, {value_at('floor(place)')} AS below, {value_at('ceil(place)')} AS above)"
    return grouped_spans.selectExpr(
        *group_keys,
        *_GROUP_COUNTS,
        f"transform(places, place -> {neighbours}) AS neighbours",
    )


def _bucket_id() -> Column:
    """Return a bucket ID shared by all values that round to the same leading significant bits.

    Veltkamp splitting does the rounding in three operations. It gives 64 buckets per power of two,
    so a group has at most about 260,000. Hashing the 64-bit result is one-to-one and avoids
    key collisions in Spark's fast aggregation hash map.
    """
    scaled = f"(value * {double_literal(2.0 ** (53 - _BUCKET_BITS) + 1)})"
    max_bucket = double_literal(_MAX_BUCKET)
    return expr(
        f"""xxhash64(CASE WHEN abs(value) < {max_bucket} THEN {scaled} - ({scaled} - value)
                          WHEN {IS_FINITE.format("value")} THEN signum(value) * {max_bucket}
                          ELSE value END)"""
    )


def _span_aggregates() -> list[Column]:
    return [
        expr("count(*) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    ]


def _bucket_spans(
    cells: DataFrame, group_keys: list[str], count_infinite: bool
) -> DataFrame:
    """Build one span per group and bucket. Values excluded from the ranking produce spans of size 0."""
    ranked_size = f"if({'low IS NOT NULL' if count_infinite else IS_FINITE.format('low')}, size, 0)"
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    histogram = cells.groupBy(*group_keys, _bucket_id().alias("bucket")).agg(
        *_span_aggregates()
    )
    return histogram.selectExpr(
        "* EXCEPT (size)",
        f"sum({ranked_size}) OVER ({partition_by}) AS value_count",
        f"sum(if(low IS NULL, size, 0)) OVER ({partition_by}) AS missing_cells",
        f"sum(if(abs(low) = double('inf'), size, 0)) OVER ({partition_by}) AS infinite_cells",
        f"sum({ranked_size}) OVER ({partition_by} ORDER BY low ROWS UNBOUNDED PRECEDING) - {ranked_size} AS first_rank",
        f"{ranked_size} AS size",
    )


def _join_cells_to_spans(
    spans: DataFrame, spans_bytes: int, cells: DataFrame, positions: list[int]
) -> DataFrame:
    """Join cells to the spans that contain them, dropping the rest. ``cells`` holds only the columns at ``positions``."""
    cells = cells.withColumns(
        {"position": get(lit(positions), "position"), "bucket": _bucket_id()}
    )
    join_keys = [name for name in cells.columns if name != "value"]
    candidates = prefilter_by_key_hash(cells, spans, join_keys, spans_bytes)
    return join_lookup(candidates, spans, join_keys, "size", spans_bytes).filter(
        "value BETWEEN low AND high"
    )


def _refine_spans(span_cells: DataFrame, group_keys: list[str]) -> DataFrame:
    """Split small spans into distinct values and large ones into equal-width slices, given cells joined to their spans."""
    span_keys = [*group_keys, "first_rank"]
    slice_key = expr(
        f"if(size <= {SORT_LIMIT}, value, rint((value - low) / (high - low) * {_SLICES_PER_SPAN}))"
    )
    slices = (
        span_cells.groupBy(
            *span_keys, "bucket", *_GROUP_COUNTS, slice_key.alias("piece")
        )
        .agg(*_span_aggregates())
        .drop("piece")
    )
    return slices.withColumn(
        "first_rank",
        col("first_rank") + exclusive_prefix_sum(col("size"), span_keys, ["low"]),
    )


def _is_candidate_span(probabilities: Column) -> Column:
    """Check whether a span may contain a neighbour of a target quantile, or belongs to a group of at most one value.

    The span's bounds have different insertion points in the sorted probabilities if one lies between them.
    Unlike a lambda, this predicate supports codegen, which matters because it runs on every bucket of every group.
    """

    def insertion_point(rank: str) -> Column:
        relative_rank = expr(f"({rank}) / greatest(value_count - 1, 1)")
        return array_position(
            sort_array(concat(probabilities, array(relative_rank))), relative_rank
        )

    contains_target = insertion_point("first_rank - 1.25D") < insertion_point(
        "first_rank + size + 0.25D"
    )
    return contains_target | (col("value_count") <= 1)
