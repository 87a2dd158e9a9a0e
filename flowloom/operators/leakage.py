"""Leakage checks for features that identify the capture file or the label instead of describing traffic."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    get,
    grouping,
    posexplode,
    when,
)

from flowloom.functions.columns import NORMALIZED_DOUBLE, double_array, string_array
from flowloom.functions.labels import category
from flowloom.functions.numbers import safe_divide
from flowloom.operators.profile import LOW_CARDINALITY_THRESHOLD, distinct_counts
from flowloom.operators.quantiles import find_quantile_neighbours
from flowloom.operators.reshape import (
    aggregate_columns,
    fill_missing_features,
    with_feature_names,
    to_cells,
)
from flowloom.operators.sketches import estimated_distinct
from flowloom.schema import CATEGORY_KEYWORDS, UNKNOWN_CATEGORY
from flowloom.sources.tables import local_frame

LABELS = ("source_file", "category")
# Sketches are nearly exact at low cardinality, but estimates this close to the threshold get an exact recount.
_ESTIMATE_MARGIN = 10


def find_constant_files(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each feature, count the files where it is constant or entirely missing, and the distinct constants.

    A feature is constant in a file if its minimum equals its maximum, which avoids shuffling raw values.
    """
    ranges = aggregate_columns(
        flows,
        columns,
        ["source_file"],
        low=f"min({NORMALIZED_DOUBLE})",
        high=f"max({NORMALIZED_DOUBLE})",
    )
    constant_value = when(col("low") == col("high"), col("low"))
    counts = ranges.groupBy("position").agg(
        F.count("*").alias("total_files"),
        F.count(constant_value).alias("constant_files"),
        count_if(col("low").isNull()).alias("empty_files"),
        count_distinct(constant_value).alias("constant_values"),
    )
    return fill_missing_features(
        with_feature_names(counts, columns),
        columns,
        **dict.fromkeys(counts.columns[1:], 0),
    )


def value_counts(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each ``value`` per ``source_file`` and column ``position``. The leakage audit needs no other input."""
    return _count_values(to_cells(flows, columns, ["source_file"]))


def ranges_per_file(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the minimum, maximum and exact distinct count per file and feature."""
    ranges = value_counts.groupBy("source_file", "position").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("distinct_values"),
    )
    return with_feature_names(ranges, columns)


def distinct_per_category(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values per category and feature, and those exclusive to that category.

    Each value's categories are encoded as a bitmask, so only one large shuffle is needed.
    """
    category_names = string_array([*CATEGORY_KEYWORDS, UNKNOWN_CATEGORY])
    indexed = value_counts.withColumn(
        "category_no", (array_position(category_names, category()) - 1).cast("int")
    )
    bitmask_counts = (
        indexed.groupBy("position", "value")
        .agg(expr("bit_or(shiftleft(1, category_no))").alias("owners"))
        .groupBy("position", "owners")
        .agg(F.count("value").alias("value_count"))
    )
    counts = (
        bitmask_counts.select(
            "*", posexplode(category_names).alias("category_no", "category")
        )
        .filter("bit_get(owners, category_no) = 1")
        .groupBy("category", "position")
        .agg(
            F.sum("value_count").alias("distinct_values"),
            expr("sum(if(bit_count(owners) = 1, value_count, 0))").alias(
                "exclusive_values"
            ),
        )
    )
    return with_feature_names(counts, columns)


def leakage_summary(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report distinct and constant-file counts per feature, plus NMI with each label for low-cardinality features."""
    distinct_by_position = dict(
        value_counts.groupBy("position").agg(count_distinct("value")).collect()
    )
    counts = [
        (name, distinct_by_position.get(position, 0))
        for position, name in enumerate(columns)
    ]
    low_cardinality = [
        position
        for position, (_, count) in enumerate(counts)
        if count < LOW_CARDINALITY_THRESHOLD
    ]
    mutual_info = with_feature_names(
        _mutual_information_from_counts(
            value_counts.filter(col("position").isin(low_cardinality))
        ),
        columns,
    )
    file_counts = (
        ranges_per_file(value_counts, columns)
        .groupBy("feature")
        .agg(
            count_if(col("distinct_values") == 1).alias("constant_files"),
            F.count("*").alias("total_files"),
        )
    )
    nmi_columns = [f"nmi_{label}" for label in LABELS]
    return (
        local_frame(
            value_counts.sparkSession, counts, "feature string, distinct_values long"
        )
        .join(file_counts, "feature", "left")
        .join(mutual_info.select("feature", *nmi_columns), "feature", "left")
        .fillna(0)
        .withColumns(
            {
                name: when(
                    col("distinct_values") < LOW_CARDINALITY_THRESHOLD, col(name)
                )
                for name in nmi_columns
            }
        )
    )


def find_low_cardinality_columns(flows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with a distinct count below ``LOW_CARDINALITY_THRESHOLD``, without shuffling the others."""
    counts = dict(
        estimated_distinct(flows, columns)
        .select("feature", "distinct_estimate")
        .collect()
    )
    borderline = [
        name
        for name, count in counts.items()
        if abs(count - LOW_CARDINALITY_THRESHOLD) <= _ESTIMATE_MARGIN
    ]
    if borderline:
        counts.update(
            distinct_counts(flows, borderline)
            .select("feature", "distinct_values")
            .collect()
        )
    return [name for name in columns if counts.get(name, 0) < LOW_CARDINALITY_THRESHOLD]


def mutual_information(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute mutual information between each column and each label, both raw and normalized by label entropy."""
    mutual_info = _mutual_information_from_counts(value_counts(flows, columns)).drop(
        "outcomes"
    )
    return fill_missing_features(
        with_feature_names(mutual_info, columns),
        columns,
        **dict.fromkeys(mutual_info.columns[1:], 0),
    )


def binned_mutual_information(
    flows: DataFrame, columns: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute mutual information, normalized by label entropy, after equal-frequency binning of each column.

    A value's bin is ``floor(num_bins * num_smaller / n)``. That equals the number of edges below the value,
    where edge ``b`` is the value of rank ``ceil(b * n / num_bins) - 1``, a neighbour of the quantile
    ``b / num_bins``. This avoids ranking entire columns.
    """
    neighbours = find_quantile_neighbours(
        flows,
        columns,
        [edge_no / num_bins for edge_no in range(1, num_bins)],
        count_infinite=True,
    )
    bin_edges = [
        [
            (
                below
                if (edge_no * row.value_count - 1) // num_bins <= fractional_rank
                else above
            )
            for edge_no, (fractional_rank, below, above) in enumerate(
                row.neighbours, start=1
            )
        ]
        for row in sorted(neighbours.collect(), key=lambda row: row.position)
    ]
    mutual_info = _mutual_information_from_counts(
        _count_values(
            _assign_bins(to_cells(flows, columns, ["source_file"]), bin_edges, num_bins)
        )
    )
    return with_feature_names(mutual_info, columns).select(
        "feature",
        col("outcomes").cast("int").alias("bins"),
        *[f"nmi_{label}" for label in LABELS],
    )


def _assign_bins(
    cells: DataFrame, bin_edges: list[list[float | None]], num_bins: int
) -> DataFrame:
    """Replace each value with its bin index (the number of edges below it), using a binary search in generated code."""
    num_steps = (num_bins - 1).bit_length()
    stride = 2**num_steps
    padded_edges = double_array(
        edge
        for edges in bin_edges
        for edge in edges + [math.inf] * (stride - len(edges))
    )
    value, index = col("value"), col("at")
    indexed = cells.withColumn("at", col("position") * stride)
    for step in (2**power for power in reversed(range(num_steps))):
        indexed = indexed.withColumn(
            "at",
            when(get(padded_edges, index + (step - 1)) < value, index + step).otherwise(
                index
            ),
        )
    return indexed.withColumn("value", when(value.isNotNull(), index % stride)).drop(
        "at"
    )


def _count_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy("position", "value", "source_file").count()


def _mutual_information_from_counts(value_counts: DataFrame) -> DataFrame:
    """Compute mutual information between ``value`` and each label per feature, treating null as its own outcome.

    Mutual information is H(value) + H(label) - H(value, label). Each entropy is a plain sum over
    one marginal of the contingency table, so no join is needed and no marginal has to fit in a single task.
    """
    dimensions = ["value", *LABELS]
    marginals = [
        ["value"],
        *[[label] for label in LABELS],
        *[["value", label] for label in LABELS],
    ]
    contingency = value_counts.withColumn("category", category())
    marginal_counts = contingency.groupingSets(
        [["position", *marginal] for marginal in marginals], "position", *dimensions
    ).agg(
        F.sum("count").alias("count"),
        concat_ws("_", *[when(grouping(name) == 0, name) for name in dimensions]).alias(
            "margin"
        ),
    )
    entropies = marginal_counts.groupBy("position").agg(
        expr("count_if(margin = 'value')").alias("outcomes"),
        expr("count_if(margin = 'value' AND value IS NOT NULL)").alias(
            "distinct_values"
        ),
        *[_entropy("_".join(marginal)) for marginal in marginals],
    )
    mi_by_label = {
        label: expr(
            f"greatest(0D, least(h_value + h_{label} - h_value_{label}, h_value, h_{label}))"
        )
        for label in LABELS
    }
    return entropies.select(
        "position",
        "outcomes",
        "distinct_values",
        *[mi_by_label[label].alias(f"mi_{label}") for label in LABELS],
        *[
            safe_divide(mi_by_label[label], col(f"h_{label}")).alias(f"nmi_{label}")
            for label in LABELS
        ],
    )


def _entropy(marginal: str) -> Column:
    """Build the aggregate ``h_<marginal>``, the entropy of a marginal's counts. It is exactly 0 for a single outcome."""
    count = f"if(margin = '{marginal}', count, NULL)"
    return expr(
        f"if(count({count}) > 1, ln(sum({count})) - sum({count} * ln({count})) / sum({count}), 0D) AS h_{marginal}"
    )
