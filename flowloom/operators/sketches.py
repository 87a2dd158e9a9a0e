"""Approximate statistics from mergeable sketches, using one scan and a shuffle that does not depend on the values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    when,
)

from flowloom.functions.columns import (
    FINITE_OR_NULL,
    IS_MISSING,
    NORMALIZED_DOUBLE,
    double_array,
    row_fingerprint,
    aliased_exprs,
)
from flowloom.functions.numbers import percent
from flowloom.operators.reshape import aggregate_columns, with_feature_names

ALL_CATEGORIES = "all"

# HyperLogLog precisions, with standard errors of 0.8 % for values and 0.15 % for whole rows.
_VALUE_PRECISION = 14
_ROW_PRECISION = 19
_VALUE_SKETCH = f"hll_sketch_agg({{0}}, {_VALUE_PRECISION})"
# KLL sketch size, for a rank error of about 0.04 %.
_QUANTILE_SKETCH_SIZE = 8192
# Frequent-items sketch size, for a count error of at most 0.2 % of the rows.
_MAX_TRACKED_VALUES = 1500
_TASKS_PER_LANE = 256


def estimated_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the approximate distinct count of each feature as ``distinct_estimate``."""
    sketches = aggregate_columns(
        _hash_columns(rows, columns), columns, [_merge_salt()], sketch=_VALUE_SKETCH
    )
    return with_feature_names(
        sketches.groupBy("position").agg(
            _distinct_estimate().alias("distinct_estimate")
        ),
        columns,
    )


def estimated_distinct_by_category(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each feature's exact ``value_count`` and its ``distinct_estimate``, per category and overall."""
    hashed = _hash_columns(rows, columns, "category")
    sketches = aggregate_columns(
        hashed,
        columns,
        ["category", _merge_salt()],
        value_count="count({0})",
        sketch=_VALUE_SKETCH,
    )
    merged = (
        _with_overall_category(sketches)
        .groupBy("category", "position")
        .agg(
            F.sum("value_count").alias("value_count"),
            _distinct_estimate().alias("distinct_estimate"),
        )
    )
    return with_feature_names(merged, columns)


def estimated_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct row count and duplicate percentage, per category and overall."""
    sketches = (
        rows.select("category", row_fingerprint(columns)[0].alias("content"))
        .groupBy("category", _merge_salt())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("content", _ROW_PRECISION).alias("sketch"),
        )
    )
    row_count = F.sum("row_count")
    estimate = least(_distinct_estimate(), row_count)
    return (
        _with_overall_category(sketches)
        .groupBy("category")
        .agg(
            row_count.alias("row_count"),
            estimate.alias("distinct_estimate"),
            percent(row_count - estimate, row_count).alias("duplicate_pct"),
        )
    )


def estimated_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return approximate percentiles of each column's finite values, along with the exact minimum and maximum."""
    finite = rows.selectExpr(*keys, *aliased_exprs(FINITE_OR_NULL, columns))
    sketch = f"kll_sketch_agg_double({{0}}, {_QUANTILE_SKETCH_SIZE})"
    merged = (
        aggregate_columns(finite, columns, [*keys, _merge_salt()], sketch=sketch)
        .groupBy(*keys, "position")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
    )
    probabilities = {"min_value": 0.0, **quantiles, "max_value": 1.0}
    estimates = kll_sketch_get_quantile_double(
        "sketch", double_array(probabilities.values())
    )
    result = with_feature_names(
        merged.withColumn("estimates", when(col("value_count") > 0, estimates)), columns
    )
    quantile_exprs = [
        get("estimates", index).alias(name) for index, name in enumerate(probabilities)
    ]
    return result.select(*keys, "feature", "value_count", *quantile_exprs)


def estimated_frequent_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find frequent values, including all that occur in at least 1 % of the rows and none below 0.5 %.

    The threshold is the midpoint, so its distance from either bound exceeds the sketch's maximum error.
    """
    threshold = 0.0075
    sketches = aggregate_columns(
        rows.selectExpr(*aliased_exprs(NORMALIZED_DOUBLE, columns)),
        columns,
        [_merge_salt()],
        sketch=f"approx_top_k_accumulate({{0}}, {_MAX_TRACKED_VALUES})",
    )
    merged = sketches.groupBy("position").agg(
        F.sum("row_count").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
    )
    values = merged.selectExpr(
        "position",
        "total_rows",
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_VALUES}))",
    )
    frequent = values.filter(
        col("item").isNotNull() & (col("count") >= threshold * col("total_rows"))
    )
    return with_feature_names(frequent, columns).selectExpr(
        "feature", "item AS feature_value", "count AS count_estimate", "total_rows"
    )


def _merge_salt() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges sketches from every partition."""
    return expr(f"spark_partition_id() div {_TASKS_PER_LANE}").alias("lane")


def _with_overall_category(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn(
        "category", explode(array("category", lit(ALL_CATEGORIES)))
    )


def _hash_columns(rows: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    return rows.selectExpr(
        *keys, *aliased_exprs(f"if({IS_MISSING}, NULL, xxhash64({{0}}))", columns)
    )


def _distinct_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
