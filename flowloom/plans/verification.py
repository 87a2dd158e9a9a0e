"""Data quality checks to run on the prepared train, validation and test sets before training."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators import duplicates, split_checks
from flowloom.plans.reports import Reports, memoize_table
from flowloom.sources.splits import (
    combine_splits,
    read_text_column_names,
    read_split_files,
)
from flowloom.sources.tables import is_table, open_table, table_path
from flowloom.sources.workspace import materialize, output_folder

logger = logging.getLogger(__name__)

_SAVED_REPORTS = (
    "summary",
    "findings",
    "label_shares",
    "missing_cells",
    "columns",
    "indicators",
)


def verify(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Verify a directory of CSV splits or a table of prepared flows. Failed checks only log warnings.

    Each CSV split is validated against its own header. ``findings`` lists empty splits, headers that differ
    from the training set's, missing labels and text in numeric columns. If ``output_dir`` is set, all reports
    are saved except ``scaling`` and ``seen_in_train``, which require extra passes over the data.
    """
    if is_table(source):
        prepared = open_table(spark, source)
        count_cells = partial(split_checks.table_cells, prepared)
    else:
        files = read_split_files(spark, source)
        text_columns = read_text_column_names(spark, source)
        prepared = combine_splits(files, text_columns)
        count_cells = partial(split_checks.file_cells, files, text_columns)
    stats = memoize_table(lambda: materialize(count_cells()))
    label_counts = memoize_table(
        lambda: materialize(split_checks.label_counts(prepared))
    )
    return Reports(
        summary=lambda: _warn_on_invalid_cells(
            materialize(split_checks.split_summary(stats(), label_counts()))
        ),
        findings=lambda: _warn_on_layout_issues(
            materialize(split_checks.find_layout_issues(stats()))
        ),
        label_shares=lambda: split_checks.label_shares(label_counts()),
        missing_cells=lambda: stats()
        .filter("missing_cells > 0")
        .select("split_name", "column_name", "missing_cells"),
        columns=lambda: stats()
        .select("split_name", "position", "column_name")
        .dropna(),
        indicators=lambda: split_checks.indicator_values(
            prepared, None if is_table(source) else stats()
        ),
        scaling=lambda: split_checks.scaling_summary(prepared),
        seen_in_train=lambda: duplicates.count_train_overlap(prepared),
    ).saved(output_dir, *_SAVED_REPORTS)


def verify_splits(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Summarise each split's shape, labels, missing values, dropped-column check and protocol indicators."""
    return verify(
        spark, table_path(data_dir, "prepared_flows"), output_folder(spark, output_dir)
    )["summary"]


def split_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's percentage per split and overall, to verify stratification."""
    return _run_verification(spark, data_dir)["label_shares"]


def split_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing value counts per split for the columns that have any."""
    return _run_verification(spark, data_dir)["missing_cells"]


def one_hot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every protocol indicator contains only 0 and 1 in every split."""
    return _run_verification(spark, data_dir)["indicators"]


def split_scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scaled features have a similar centre and spread across splits."""
    return _run_verification(spark, data_dir)["scaling"]


def cross_split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out rows that also occur in the training set, since this leakage inflates model scores."""
    return _run_verification(spark, data_dir)["seen_in_train"]


def _run_verification(spark: SparkSession, data_dir: str) -> Reports:
    return verify(spark, table_path(data_dir, "prepared_flows"))


def _warn_on_invalid_cells(summary: DataFrame) -> DataFrame:
    invalid_splits = summary.filter(
        "missing_cells > 0 OR header_length_status = 'FAIL' OR bad_proto_cells > 0"
    )
    for split in invalid_splits.toLocalIterator():
        logger.warning(
            "Split %r: %d missing cells, %d bad indicator cells, header length check %s",
            split.split_name,
            split.missing_cells,
            split.bad_proto_cells,
            split.header_length_status,
        )
    return summary


def _warn_on_layout_issues(findings: DataFrame) -> DataFrame:
    for split_name, finding, columns in findings.toLocalIterator():
        logger.warning(
            "Split %r: %s %s", split_name, finding.replace("_", " "), ", ".join(columns)
        )
    return findings
