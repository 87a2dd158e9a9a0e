"""Feature distribution drift between incoming and stored flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, explode, expr, lit

from flowloom.functions.columns import IS_FINITE, aliased_exprs
from flowloom.functions.numbers import is_finite
from flowloom.operators.ordering import with_exclusive_prefix_sums
from flowloom.operators.reshape import aggregate_columns, with_feature_names, to_cells

_GROUP_KEYS = ["category", "position"]


def distribution_drift(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's finite values between two labelled tables, per ``category`` and overall (``all``).

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, and ``outside_values`` counts the incoming values
    outside the stored range. Both are null if either side has no values. Values are pre-aggregated before the
    shuffle and prefix sums are range-partitioned, so no feature or category is processed by a single task.
    """
    value_exprs = aliased_exprs("double({0})", columns)
    combined = stored.selectExpr(
        "category", "false AS is_incoming", *value_exprs
    ).union(incoming.selectExpr("category", "true", *value_exprs))
    cells = to_cells(combined, columns, ["category", "is_incoming"]).filter(
        is_finite(col("value"))
    )
    value_counts = cells.groupBy(*_GROUP_KEYS, "value").agg(
        count_if(~col("is_incoming")).alias("stored"),
        count_if("is_incoming").alias("incoming"),
    )
    cumulative_counts = with_exclusive_prefix_sums(
        _sum_with_overall(value_counts, [*_GROUP_KEYS, "value"]),
        _GROUP_KEYS,
        ["value"],
        stored_below=col("stored"),
        incoming_below=col("incoming"),
    )

    # Small enough to broadcast: one row per column and category, with at most eight categories.
    sample_sizes = _count_sample_sizes(combined, columns)
    cdf_diff_sql = "try_divide(stored_below + stored, stored_values) - try_divide(incoming_below + incoming, incoming_values)"
    out_of_range_sql = (
        "if(stored_below + stored = 0 OR stored_below = stored_values, incoming, 0)"
    )
    distances = (
        cumulative_counts.join(
            broadcast(sample_sizes.filter("stored_values > 0 AND incoming_values > 0")),
            _GROUP_KEYS,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr(f"max(abs({cdf_diff_sql})) AS ks_distance"),
            expr(f"sum({out_of_range_sql}) AS outside_values"),
        )
    )
    return with_feature_names(
        sample_sizes.join(distances, _GROUP_KEYS, "left"), columns
    )


def _count_sample_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    per_side = aggregate_columns(
        df, columns, ["category", "is_incoming"], finite=f"count_if({IS_FINITE})"
    )
    pivoted = per_side.selectExpr(
        *_GROUP_KEYS,
        "if(is_incoming, 0, row_count) AS stored_rows",
        "if(is_incoming, row_count, 0) AS incoming_rows",
        "if(is_incoming, 0, finite) AS stored_values",
        "if(is_incoming, finite, 0) AS incoming_values",
    )
    return _sum_with_overall(pivoted, _GROUP_KEYS)


def _sum_with_overall(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns by ``keys``, counting each row under both its own category and ``all``."""
    exploded = counts.withColumn("category", explode(array("category", lit("all"))))
    return exploded.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts.columns if name not in keys]
    )
