"""Detect rows with identical features. Duplicates are reported, never removed automatically.

Rows are compared by fingerprint. Duplicate groups are summarized with partial aggregation and never
collected, so even a group that holds a third of the table does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    expr,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from flowloom.functions.columns import (
    FINGERPRINT_COLUMNS,
    feature_columns,
    row_fingerprint,
    numeric_columns,
)
from flowloom.functions.labels import category
from flowloom.functions.numbers import percent
from flowloom.operators.joins import join_lookup
from flowloom.sources.workspace import materialize, stage_to_parquet


def find_duplicate_flows(flows: DataFrame) -> DataFrame:
    """Return every flow in a duplicate group, with the group's ``first_flow_id`` and size (``copies``)."""
    fingerprints = stage_to_parquet(
        flows.select(
            "flow_id", "source_file", *row_fingerprint(feature_columns(flows))
        ),
        "fingerprints",
    )
    groups = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("flow_id").alias("first_flow_id"), count("*").alias("copies")
    )
    return join_lookup(
        fingerprints,
        materialize(groups.filter("copies > 1")),
        FINGERPRINT_COLUMNS,
        "copies",
    ).drop(*FINGERPRINT_COLUMNS)


def repeats(duplicates: DataFrame) -> DataFrame:
    """Return ``find_duplicate_flows`` rows other than each group's lowest ``flow_id``, adding that flow's file."""
    first_occurrences = duplicates.filter("flow_id = first_flow_id").selectExpr(
        "first_flow_id", "source_file AS first_source_file", "copies"
    )
    later_occurrences = duplicates.filter("flow_id != first_flow_id").drop("copies")
    joined = join_lookup(
        later_occurrences, materialize(first_occurrences), ["first_flow_id"], "copies"
    )
    return joined.select("flow_id", "source_file", *first_occurrences.columns)


def count_duplicates_per_file(flows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each file's total and within-file duplicates from ``find_duplicate_flows``, excluding first occurrences."""
    duplicate_counts = (
        duplicates.groupBy("source_file", "first_flow_id")
        .agg(
            expr("count_if(flow_id != first_flow_id)").alias("repeats"),
            count("*").alias("members"),
        )
        .groupBy("source_file")
        .agg(
            F.sum("repeats").alias("duplicate_rows"),
            F.sum(col("members") - 1).alias("within_file_rows"),
        )
    )
    row_counts = flows.groupBy("source_file").agg(count("*").alias("row_count"))
    per_file = row_counts.join(duplicate_counts, "source_file", "left").fillna(0)
    return per_file.withColumn(
        "duplicate_pct", percent(col("duplicate_rows"), col("row_count"))
    )


def find_label_conflicts(duplicates: DataFrame) -> DataFrame:
    """Return one row per ``find_duplicate_flows`` group that spans multiple categories."""
    per_category = (
        duplicates.groupBy("first_flow_id", "source_file")
        .count()
        .groupBy("first_flow_id", category().alias("category"))
        .agg(F.sum("count").alias("members"), count("*").alias("files"))
    )
    groups = per_category.groupBy("first_flow_id").agg(
        F.sum("members").alias("row_count"),
        F.sum("files").alias("file_count"),
        sort_array(collect_list("category")).alias("categories"),
        min_by("category", struct(-col("members"), "category")).alias(
            "majority_category"
        ),
        (F.sum("members") - F.max("members")).alias("minority_rows"),
    )
    return groups.filter(size("categories") > 1)


def count_train_overlap(prepared: DataFrame) -> DataFrame:
    """Count the rows whose features also occur in the train split, per held-out split and category.

    Pre-aggregating leaves at most one row per split and category for each fingerprint, which bounds
    the partition size of the window used in place of a join.
    """
    is_train = col("split_name") == "train"
    row_count = col("count")
    counts = prepared.groupBy(
        *row_fingerprint(numeric_columns(prepared)), "split_name", "category"
    ).count()
    train_labels = collect_list(when(is_train, col("category"))).over(
        Window.partitionBy(*FINGERPRINT_COLUMNS)
    )
    seen_in_train = size("train_labels") > 0
    same_label = array_contains("train_labels", col("category"))
    return (
        counts.withColumn("train_labels", train_labels)
        .filter(~is_train)
        .groupBy("split_name", "category")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(seen_in_train, row_count).otherwise(0)).alias("seen_in_train"),
            F.sum(when(same_label, row_count).otherwise(0)).alias(
                "seen_with_same_label"
            ),
        )
        .withColumn("seen_pct", percent(col("seen_in_train"), col("row_count")))
    )
