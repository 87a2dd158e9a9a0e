"""Flow profiling: class distribution, per-feature statistics, missing values, distinct counts and top rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, first, isnan, lit

from flowloom.functions.columns import NORMALIZED_DOUBLE, feature_columns, quoted
from flowloom.functions.labels import attack_type, category, explode_labels
from flowloom.functions.numbers import mean_value, percent, sample_std
from flowloom.operators.ordering import (
    top_n,
    top_n_per_group,
    with_exclusive_prefix_sum,
)
from flowloom.operators.reshape import (
    aggregate_columns,
    fill_missing_features,
    with_feature_names,
    to_cells,
)

# A feature with fewer distinct values than this is considered low-cardinality.
LOW_CARDINALITY_THRESHOLD = 100


def class_shares(flows: DataFrame) -> DataFrame:
    """Compute the row count, percentage and rank (largest first) of each category and attack type."""
    file_counts = flows.groupBy("source_file").count()
    counts = (
        file_counts.select(
            explode_labels(category=category(), attack_type=attack_type()), "count"
        )
        .groupBy("label_kind", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "pct", percent(col("row_count"), file_counts.agg(F.sum("count")).scalar())
        )
    )
    ranked = with_exclusive_prefix_sum(
        counts, "rank_no", lit(1), ["label_kind"], [desc("row_count"), "label"]
    )
    return ranked.withColumn("rank_no", (col("rank_no") + 1).cast("int"))


def feature_statistics(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute counts, mean, sample standard deviation and range per group and feature, for batch or streaming input."""
    value = col("value")
    statistics = (
        to_cells(df, columns, keys)
        .groupBy(*keys, "position")
        .agg(
            count("*").alias("row_count"),
            count(value).alias("value_count"),
            mean_value(value).alias("mean_value"),
            sample_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return with_feature_names(statistics, columns)


def pivot_statistics(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``feature_statistics`` to one row per category, with ``<feature>_mean``, ``_std``, ``_min`` and ``_max``."""
    aggregates = [
        first(f"{stat}_value").alias(stat) for stat in ("mean", "std", "min", "max")
    ]
    return (
        statistics.groupBy("category").pivot("feature", list(columns)).agg(*aggregates)
    )


def missing_cells(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the count and percentage of null and NaN values for each group and feature that has any."""
    missing_count = col("missing_cells")
    row_count = col("row_count")
    counts = aggregate_columns(df, columns, keys, filled=f"count({NORMALIZED_DOUBLE})")
    incomplete = counts.withColumn("missing_cells", row_count - col("filled")).filter(
        missing_count > 0
    )
    return with_feature_names(incomplete, columns).select(
        *keys,
        "feature",
        missing_count,
        row_count,
        percent(missing_count, row_count).alias("missing_pct"),
        (missing_count == row_count).alias("all_missing"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count and missing value count of each feature.

    Grouping by feature and value distributes a continuous column across all tasks, while map-side
    aggregation collapses a constant column before the shuffle.
    """
    counts = (
        to_cells(df, columns)
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            count("value").alias("distinct_values"),
            expr("sum(if(value IS NULL, count, 0))").alias("missing_cells"),
            (count("value") < LOW_CARDINALITY_THRESHOLD).alias("few_valued"),
        )
    )
    feature_counts = with_feature_names(counts, columns)
    return fill_missing_features(
        feature_counts, columns, distinct_values=0, missing_cells=0, few_valued=True
    )


def top_rows_by_column(
    df: DataFrame, column: str, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` rows with the largest ``column``, overall or per group, with ``rank_no`` and NaN as null.

    Missing values are excluded, and ties are broken by ascending ``flow_id``. The overall top ``n`` is
    selected from those two columns alone, so only the selected rows are decoded in full.
    """
    value = col(quoted(column))
    candidates = df.filter(value.isNotNull() & ~isnan(value))
    order_by = [value.desc(), "flow_id"]
    if keys:
        top_rows = top_n_per_group(candidates, keys, order_by, n)
    else:
        top_ids = [
            row.flow_id
            for row in candidates.orderBy(*order_by).select("flow_id").take(n)
        ]
        top_rows = top_n(df.filter(col("flow_id").isin(top_ids)), order_by, n)
    return top_rows.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in feature_columns(df)}
    )
