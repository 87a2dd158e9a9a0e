"""Exploratory analysis of flows: class distribution, statistics, percentiles, missing values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from flowloom.functions.columns import feature_columns
from flowloom.functions.labels import with_labels
from flowloom.operators import duplicates, profile, sketches
from flowloom.operators.quantiles import REPORT_PERCENTILES, percentiles
from flowloom.plans.reports import Reports
from flowloom.sources.flows import open_flows, read_flows, scan_flows
from flowloom.sources.tables import table_path, write_csv
from flowloom.sources.workspace import materialize, output_folder

# Features included in the short_view report.
SUMMARY_FEATURES = ("header_length", "duration", "rate", "tot_size", "iat")


def explore(spark: SparkSession, source: str, output_dir: str) -> Reports:
    """Profile every numeric column per category and write the ``descriptive_statistics`` CSV."""
    flows = scan_flows(spark, source)
    features = feature_columns(flows)
    stats_df = materialize(
        profile.feature_statistics(with_labels(flows), features, ["category"])
    )
    pivoted_df = (
        profile.pivot_statistics(stats_df, features).coalesce(1).orderBy("category")
    )
    write_csv(pivoted_df, output_dir, "descriptive_statistics")
    return Reports(
        statistics=lambda: stats_df,
        class_shares=lambda: profile.class_shares(flows).orderBy(
            desc("label_kind"), "rank_no"
        ),
        short_view=lambda: stats_df.filter(
            col("feature").isin(*SUMMARY_FEATURES)
        ).orderBy("category", "feature"),
    ).saved(output_dir)


def find_duplicates(spark: SparkSession, source: str) -> Reports:
    """Report duplicate counts per file, individual duplicate flows and duplicates with conflicting categories."""
    flows = open_flows(spark, source)
    duplicates_df = duplicates.find_duplicate_flows(flows)
    return Reports(
        per_file=lambda: duplicates.count_duplicates_per_file(flows, duplicates_df),
        repeats=lambda: duplicates.repeats(duplicates_df),
        label_conflicts=lambda: duplicates.find_label_conflicts(duplicates_df),
    )


def explore_by_category(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the mean, standard deviation, minimum and maximum of each feature per category."""
    return explore(
        spark, table_path(data_dir, "flows"), output_folder(spark, output_dir)
    )["statistics"]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance as the row count, share and rank of each category and attack type."""
    return profile.class_shares(read_flows(spark, data_dir))


def missing_values_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per file and feature."""
    flows = read_flows(spark, data_dir)
    return profile.missing_cells(flows, feature_columns(flows), ["source_file"])


def feature_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact distinct count, to distinguish low-cardinality features from continuous ones."""
    flows = read_flows(spark, data_dir)
    return profile.distinct_counts(flows, feature_columns(flows))


def category_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each feature per category, a summary that is robust to long tails."""
    flows = read_flows(spark, data_dir)
    percentiles_df = percentiles(
        with_labels(flows), feature_columns(flows), REPORT_PERCENTILES, ["category"]
    )
    return percentiles_df.select(
        "category", "feature", "value_count", *REPORT_PERCENTILES
    )


def duplicates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per file, separating within-file duplicates from rows first seen in another file."""
    return find_duplicates(spark, table_path(data_dir, "flows"))["per_file"]


def duplicate_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate flow along with the earlier flow it duplicates."""
    return find_duplicates(spark, table_path(data_dir, "flows"))["repeats"]


def conflicting_label_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of identical flows with conflicting categories, which make some misclassification unavoidable."""
    return find_duplicates(spark, table_path(data_dir, "flows"))["label_conflicts"]


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's distinct count, per category and overall."""
    flows = read_flows(spark, data_dir)
    return sketches.estimated_distinct_by_category(
        with_labels(flows), feature_columns(flows)
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate flow rate, per category and overall."""
    flows = read_flows(spark, data_dir)
    return sketches.estimated_duplicates(with_labels(flows), feature_columns(flows))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's values that occur in roughly 1% of rows or more, with estimated counts."""
    flows = read_flows(spark, data_dir)
    return sketches.estimated_frequent_values(flows, feature_columns(flows))
