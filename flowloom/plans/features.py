"""Audits for feature drift since fitting and for redundant features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowloom.functions.columns import feature_columns
from flowloom.functions.labels import with_labels
from flowloom.operators.correlation import pairwise_correlations
from flowloom.operators.drift import distribution_drift
from flowloom.plans.reports import Reports
from flowloom.sources.flows import open_flows
from flowloom.sources.tables import table_path


def audit_drift(
    spark: SparkSession, source: str, stored_flows: str, output_dir: str = ""
) -> Reports:
    """Measure per-feature drift between stored and incoming flows to help decide when to refit.

    Incoming flows are deduplicated first. Stored features missing from the incoming flows are filled with nulls.
    """
    stored_df = with_labels(open_flows(spark, stored_flows))
    incoming_df = with_labels(open_flows(spark, source)).dropDuplicates(
        ["flow_id", "category"]
    )
    features = feature_columns(stored_df)
    missing_columns = {
        name: lit(None) for name in features if name not in incoming_df.columns
    }
    return Reports(
        drift=lambda: distribution_drift(
            stored_df, incoming_df.withColumns(missing_columns), features
        )
    ).saved(output_dir)


def audit_redundancy(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Find redundant features using pairwise linear and rank correlations."""
    flows = open_flows(spark, source)
    return Reports(
        correlations=lambda: pairwise_correlations(flows, feature_columns(flows))
    ).saved(output_dir)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between stored and incoming flows, per feature and category."""
    return audit_drift(
        spark, table_path(data_dir, "incoming_flows"), table_path(data_dir, "flows")
    )["drift"]


def feature_redundancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations for each feature pair, over the rows where both values are finite."""
    return audit_redundancy(spark, table_path(data_dir, "flows"))["correlations"]
