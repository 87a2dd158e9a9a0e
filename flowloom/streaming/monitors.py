"""Streaming aggregations over flows and predictions that tolerate late and duplicate records.

A ``source`` is a Parquet file or a growing folder of Parquet files. Each job processes the available
data and returns; with ``follow`` it runs continuously.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from flowloom.functions.columns import (
    FINGERPRINT_COLUMNS,
    IS_MISSING,
    count_matching_columns,
    feature_columns,
    row_fingerprint,
)
from flowloom.functions.labels import category
from flowloom.functions.numbers import is_fractional
from flowloom.operators import metrics
from flowloom.operators.metrics import EVALUATION, OUTCOME
from flowloom.operators.profile import feature_statistics
from flowloom.plans.reports import Reports
from flowloom.sources.tables import table_path
from flowloom.sources.workspace import output_folder
from flowloom.streaming.runtime import (
    KeyedTable,
    deduplicate_stream,
    for_each_batch,
    read_stream,
)

_HOUR_MICROS = 3_600_000_000


def monitor_hourly_counts(
    spark: SparkSession, source: str, output_dir: str, follow: bool = False
) -> Reports:
    """Maintain flow and file counts per UTC hour and category."""
    return _upsert_summary(
        hourly_counts(read_stream(spark, source)),
        ["hour_start", "category"],
        output_dir,
        follow,
    )


def monitor_statistics(
    spark: SparkSession, source: str, output_dir: str, follow: bool = False
) -> Reports:
    """Maintain the mean, standard deviation, minimum and maximum of every feature per category."""
    flows = deduplicate_stream(
        read_stream(spark, source).withColumn("category", category())
    )
    statistics = feature_statistics(flows, feature_columns(flows), ["category"]).drop(
        "row_count"
    )
    return _upsert_summary(statistics, ["category", "feature"], output_dir, follow)


def monitor_quality(
    spark: SparkSession, source: str, output_dir: str, follow: bool = False
) -> Reports:
    """Track redelivered rows, duplicate feature rows, missing cells, negative IATs and fractional protocols by file."""
    return _upsert_summary(
        quality_counts(read_stream(spark, source)), ["source_file"], output_dir, follow
    )


def monitor_predictions(
    spark: SparkSession, source: str, output_dir: str, follow: bool = False
) -> Reports:
    """Maintain each evaluation's accuracy and averaged F1 as its predictions arrive.

    The stream maintains confusion counts. Each micro-batch rescores only the evaluations it updated.
    """
    counts = KeyedTable(spark, f"{output_dir}/confusion", [*EVALUATION, *OUTCOME])
    scores = KeyedTable(spark, f"{output_dir}/table", EVALUATION)

    def upsert_batch(changes: DataFrame, batch_no: int) -> None:
        counts.upsert(changes, batch_no)
        affected_counts = counts.read().join(
            counts.written_by(batch_no), list(EVALUATION), "left_semi"
        )
        scores.upsert(evaluation_scores(affected_counts), batch_no)

    predictions = read_stream(spark, source).select(*EVALUATION, "row_id", *OUTCOME)
    deduplicated = deduplicate_stream(predictions, [*EVALUATION, "row_id"])
    for_each_batch(
        metrics.confusion(deduplicated, EVALUATION), upsert_batch, output_dir, follow
    )
    return Reports(table=scores.read)


def hourly_counts(flows: DataFrame) -> DataFrame:
    """Count distinct flows and files per hour and category. Flows without a timestamp have a null hour.

    Streams do not support distinct counts, so flows and files are deduplicated separately and then summed.
    """
    micros = unix_micros("captured_at")
    hourly_flows = flows.select(
        timestamp_micros(micros - pmod(micros, lit(_HOUR_MICROS))).alias("hour_start"),
        category().alias("category"),
        "flow_id",
        "source_file",
    )
    return _union_and_sum(
        ["hour_start", "category"],
        (deduplicate_stream(hourly_flows.drop("source_file")), {"flow_count": lit(1)}),
        (
            deduplicate_stream(
                hourly_flows.drop("flow_id"), ["hour_start", "source_file"]
            ),
            {"file_count": lit(1)},
        ),
    )


def quality_counts(flows: DataFrame) -> DataFrame:
    """Compute data quality counts per file. Rows are reduced to check results and a fingerprint before any shuffle."""
    features = feature_columns(flows)
    checks = {
        "missing_cells": count_matching_columns(IS_MISSING, features),
        "negative_iat_flows": col("iat") < 0,
        "fractional_protocol_flows": is_fractional(col("protocol_type")),
        "undated_flows": col("captured_at").isNull(),
    }
    check_columns = [check.cast("int").alias(name) for name, check in checks.items()]
    check_results = flows.select("flow_id", "source_file", *check_columns)
    distinct_rows = deduplicate_stream(
        flows.select("source_file", *row_fingerprint(features)),
        ["source_file", *FINGERPRINT_COLUMNS],
    )
    # duplicate_flows = flows - distinct feature rows, so add 1 per flow and -1 per distinct row.
    flow_counters = {
        "flow_count": lit(1),
        "duplicate_flows": lit(1),
        **{name: col(name) for name in checks},
    }
    return _union_and_sum(
        ["source_file"],
        (flows, {"received_rows": lit(1)}),
        (deduplicate_stream(check_results), flow_counters),
        (distinct_rows, {"duplicate_flows": lit(-1)}),
    )


def evaluation_scores(counts: DataFrame) -> DataFrame:
    """Compute overall scores per evaluation from confusion counts, skipping rows with a null label or prediction."""
    is_valid = col("true_category").isNotNull() & col("predicted_category").isNotNull()
    row_counts = counts.groupBy(*EVALUATION).agg(
        F.sum(when(is_valid, col("row_count")).otherwise(0)).alias("scored_rows"),
        F.sum(when(~is_valid, col("row_count")).otherwise(0)).alias("skipped_rows"),
    )
    scores = (
        metrics.class_report(counts.filter(is_valid), EVALUATION)
        .groupBy(*EVALUATION)
        .agg(*metrics.overall_scores())
    )
    return row_counts.join(scores.drop("scored_rows"), list(EVALUATION), "left")


def stream_hourly_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all incoming flows and return flow and file counts per hour and category."""
    return monitor_hourly_counts(
        spark, _incoming_flows_path(data_dir), output_folder(spark, output_dir)
    )["table"]


def stream_category_statistics(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all incoming flows and return the statistics of every feature per category."""
    return monitor_statistics(
        spark, _incoming_flows_path(data_dir), output_folder(spark, output_dir)
    )["table"]


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all incoming flows and return data quality counts per file."""
    return monitor_quality(
        spark, _incoming_flows_path(data_dir), output_folder(spark, output_dir)
    )["table"]


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all predictions and return the accuracy and averaged F1 of every evaluation."""
    return monitor_predictions(
        spark, table_path(data_dir, "predictions"), output_folder(spark, output_dir)
    )["table"]


def _incoming_flows_path(data_dir: str) -> str:
    return table_path(data_dir, "incoming_flows")


def _union_and_sum(
    keys: Sequence[str], *branches: tuple[DataFrame, dict[str, Column]]
) -> DataFrame:
    """Union the branches and sum their named counters per key in a single streaming aggregation."""
    names = list(dict.fromkeys(name for _, counters in branches for name in counters))
    branch_dfs = [
        df.select(
            *keys,
            *[
                coalesce(counters.get(name, lit(0)), lit(0)).alias(name)
                for name in names
            ],
        )
        for df, counters in branches
    ]
    return (
        reduce(DataFrame.union, branch_dfs)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in names])
    )


def _upsert_summary(
    summary: DataFrame, keys: Sequence[str], output_dir: str, follow: bool
) -> Reports:
    table = KeyedTable(summary.sparkSession, f"{output_dir}/table", keys)
    for_each_batch(summary, table.upsert, output_dir, follow)
    return Reports(table=table.read)
