"""Data quality audits for label leakage, fractional protocol numbers and outliers.

A ``source`` is a Parquet flow table or a directory of capture files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowloom.errors import InputError
from flowloom.functions.columns import feature_columns
from flowloom.functions.labels import attack_type
from flowloom.operators import capture_checks, leakage, profile, protocol
from flowloom.operators.quantiles import REPORT_PERCENTILES, percentiles
from flowloom.operators.sketches import estimated_percentiles
from flowloom.plans.reports import Reports
from flowloom.schema import SUSPECT_FEATURES
from flowloom.sources.captures import open_captures
from flowloom.sources.flows import open_flows, parse_flows, read_flows, scan_flows
from flowloom.sources.tables import (
    is_table,
    local_frame,
    open_table,
    table_path,
    write_csv,
)
from flowloom.sources.workspace import materialize, output_folder, stage_to_parquet

logger = logging.getLogger(__name__)

TOP_OUTLIER_COUNT = 20
# Features reported for outlier flows, and features whose distributions are compared across files.
REPORT_FEATURES = ("header_length", "duration", "rate", "iat", "protocol_type")
OUTLIER_FEATURES = ("header_length", "iat")


def audit_leakage(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Check whether the six window statistics leak the source file or the category. Scans the flows once."""
    flows = scan_flows(spark, source, SUSPECT_FEATURES)
    suspect_features = [name for name in SUSPECT_FEATURES if name in flows.columns]
    missing_features = [
        name for name in SUSPECT_FEATURES if name not in suspect_features
    ]
    if missing_features:
        logger.warning(
            "The input lacks these suspect features, which are skipped: %s",
            missing_features,
        )
    counts_df = stage_to_parquet(
        leakage.value_counts(flows, suspect_features), "suspect-values"
    )
    return Reports(
        summary=lambda: leakage.leakage_summary(counts_df, suspect_features),
        per_file=lambda: leakage.ranges_per_file(counts_df, suspect_features),
        per_category=lambda: leakage.distinct_per_category(counts_df, suspect_features),
        absent_features=lambda: local_frame(
            spark, [(name,) for name in missing_features], "feature string"
        ),
    ).saved(output_dir)


def audit_protocol(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Count non-integer protocol values in a single scan that loads only the protocol column."""
    flows = (
        open_table(spark, source)
        if is_table(source)
        else open_captures(spark, source).feature("protocol_type")
    )
    counts_df = materialize(protocol.value_counts(flows))
    return Reports(
        summary=lambda: protocol.protocol_summary(counts_df),
        frequent_values=lambda: protocol.frequent_protocols(counts_df),
        fractional_clusters=lambda: protocol.fractional_clusters(counts_df),
    ).saved(output_dir)


def audit_anomalies(spark: SparkSession, source: str, output_dir: str) -> Reports:
    """Write the top flows by header length to the ``top_header_length`` CSV and compare the source files."""
    captures = None if is_table(source) else open_captures(spark, source)
    flows = parse_flows(captures) if captures else open_flows(spark, source)
    if "header_length" not in flows.columns:
        raise InputError(f"{source} has no header length column to audit")
    outliers_df = materialize(
        profile.top_rows_by_column(
            flows, "header_length", TOP_OUTLIER_COUNT
        ).withColumn("attack_type", attack_type())
    )
    write_csv(outliers_df, output_dir, "top_header_length")
    report_columns = [name for name in REPORT_FEATURES if name in flows.columns]
    features_df = flows.select(
        "source_file", *[name for name in OUTLIER_FEATURES if name in flows.columns]
    )
    reports = {
        "extreme_flows": lambda: outliers_df.select(
            "flow_id", "rank_no", "source_file", "attack_type", *report_columns
        ),
        "file_percentiles": lambda: _percentiles_per_file(
            stage_to_parquet(features_df, "unruly") if captures else features_df
        ),
    }
    if captures:
        reports["header_order"] = lambda: capture_checks.header_order_differences(
            captures
        )
        reports["header_sets"] = lambda: capture_checks.header_set_differences(captures)
    return Reports(**reports).saved(output_dir)


def leakage_audit(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report each suspect feature's cardinality, the files where it is constant and how well it predicts the labels."""
    return audit_leakage(
        spark, table_path(data_dir, "flows"), output_folder(spark, output_dir)
    )["summary"]


def suspect_ranges_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and distinct count of each suspect feature per file."""
    return audit_leakage(spark, table_path(data_dir, "flows"))["per_file"]


def suspect_distinct_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each suspect feature's distinct values per category, and those exclusive to that category."""
    return audit_leakage(spark, table_path(data_dir, "flows"))["per_category"]


def constant_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files in which each feature is constant, a sign that it leaks the source file."""
    flows = read_flows(spark, data_dir)
    return leakage.find_constant_files(flows, feature_columns(flows))


def label_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each low-cardinality feature's mutual information with the source file and the category."""
    flows = read_flows(spark, data_dir)
    return leakage.mutual_information(
        flows, leakage.find_low_cardinality_columns(flows, feature_columns(flows))
    )


def binned_label_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous feature's mutual information with the source file and the category, using 50 bins."""
    flows = read_flows(spark, data_dir)
    features = feature_columns(flows)
    low_cardinality_features = leakage.find_low_cardinality_columns(flows, features)
    return leakage.binned_mutual_information(
        flows, [name for name in features if name not in low_cardinality_features]
    )


def protocol_audit(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report the number of fractional protocol values and their distance from the nearest integer."""
    return audit_protocol(
        spark, table_path(data_dir, "flows"), output_folder(spark, output_dir)
    )["summary"]


def fractional_protocol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fractional protocol values by nearest integer and return the ten largest groups."""
    return audit_protocol(spark, table_path(data_dir, "flows"))["fractional_clusters"]


def top_protocol_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent protocol values, read directly from the raw captures."""
    captures = open_captures(spark, table_path(data_dir, "capture_lines"))
    return protocol.frequent_protocols(
        protocol.value_counts(captures.feature("protocol_type"))
    )


def anomaly_audit(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the top 20 flows by header length."""
    return audit_anomalies(
        spark, table_path(data_dir, "flows"), output_folder(spark, output_dir)
    )["extreme_flows"]


def top_header_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 flows by header length per file, since one file can dominate the overall ranking."""
    top_df = profile.top_rows_by_column(
        read_flows(spark, data_dir), "header_length", TOP_OUTLIER_COUNT, ["source_file"]
    )
    return top_df.select("flow_id", "source_file", "rank_no", *REPORT_FEATURES)


def file_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, minimum and maximum of header length and inter-arrival time per file."""
    return _percentiles_per_file(read_flows(spark, data_dir))


def approx_file_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``file_percentiles`` in a single scan, with a rank error within 0.1% of each file's row count."""
    flows = read_flows(spark, data_dir)
    return estimated_percentiles(
        flows, OUTLIER_FEATURES, REPORT_PERCENTILES, ["source_file"]
    )


def _percentiles_per_file(flows: DataFrame) -> DataFrame:
    probabilities = {"min_value": 0.0, **REPORT_PERCENTILES, "max_value": 1.0}
    percentiles_df = percentiles(
        flows,
        [name for name in OUTLIER_FEATURES if name in flows.columns],
        probabilities,
        ["source_file"],
    )
    return percentiles_df.select(
        "source_file", "feature", "value_count", *probabilities
    )
