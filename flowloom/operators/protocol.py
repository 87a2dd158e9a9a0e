"""Data quality checks for ``protocol_type``, which should hold integer protocol numbers but is a mean over packets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit, when

from flowloom.functions.numbers import (
    is_finite,
    is_fractional,
    nan_to_null,
    round_half_even,
    percent,
)
from flowloom.operators.ordering import top_n


def value_counts(flows: DataFrame) -> DataFrame:
    """Count rows per ``protocol_value``, as input to all protocol reports. Missing values form one group."""
    value = nan_to_null(col("protocol_type")) + 0.0
    return flows.groupBy(value.alias("protocol_value")).agg(
        count("*").alias("row_count")
    )


def protocol_summary(counts: DataFrame) -> DataFrame:
    """Summarize in one row how many values are integers, and the fractional values' mean distance to an integer.

    Missing and infinite values are not integers, so they count towards ``fractional_rows``.
    """
    value = col("protocol_value")
    row_count = col("row_count")
    fractional_count = when(is_fractional(value), row_count)
    totals = counts.agg(
        coalesce(F.sum(row_count), lit(0)).alias("row_count"),
        coalesce(F.sum(when(value.isNull(), row_count)), lit(0)).alias("missing_rows"),
        count("*").alias("distinct_values"),
        coalesce(
            F.sum(when(is_finite(value) & ~is_fractional(value), row_count)), lit(0)
        ).alias("whole_rows"),
        (
            F.sum(fractional_count * F.abs(value - round_half_even(value)))
            / F.sum(fractional_count)
        ).alias("mean_distance"),
    )
    integer_count = col("whole_rows")
    return totals.select(
        row_count,
        "missing_rows",
        "distinct_values",
        integer_count,
        (row_count - integer_count).alias("fractional_rows"),
        percent(integer_count, row_count).alias("whole_pct"),
        percent(row_count - integer_count, row_count).alias("fractional_pct"),
        "mean_distance",
    )


def frequent_protocols(counts: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent values with their percentage of all rows."""
    top_rows = top_n(counts, [desc("row_count"), asc_nulls_last("protocol_value")], n)
    return _with_percentage(top_rows, counts).select(
        "rank_no", "protocol_value", "row_count", "pct"
    )


def fractional_clusters(counts: DataFrame, n: int = 10) -> DataFrame:
    """Group fractional values by nearest integer and return the ``n`` largest groups with their share of those values."""
    value = col("protocol_value")
    row_count = col("row_count")
    fractional_counts = counts.filter(is_fractional(value))
    clusters = fractional_counts.groupBy(
        round_half_even(value).cast("long").alias("nearest_whole")
    ).agg(
        F.sum(row_count).alias("row_count"),
        (
            F.sum(row_count * F.abs(value - round_half_even(value))) / F.sum(row_count)
        ).alias("mean_distance"),
    )
    top_rows = top_n(clusters, [row_count.desc(), "nearest_whole"], n)
    return _with_percentage(top_rows, fractional_counts).select(
        "nearest_whole", "rank_no", "row_count", "pct", "mean_distance"
    )


def _with_percentage(top_rows: DataFrame, counts: DataFrame) -> DataFrame:
    return top_rows.withColumn(
        "pct", percent(col("row_count"), counts.agg(F.sum("row_count")).scalar())
    )
