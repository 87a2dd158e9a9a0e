"""Jobs that count, validate and ingest raw capture files.

A ``source`` is a landing directory of ``*_train.pcap.csv`` files, or a Parquet table of their lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from flowloom.operators import capture_checks
from flowloom.plans.reports import Reports, memoize_table
from flowloom.session import run_concurrently
from flowloom.sources.captures import Captures, open_captures
from flowloom.sources.flows import infer_capture_columns, parsed_tables
from flowloom.sources.folders import list_files
from flowloom.sources.tables import read_table, table_path, write_table
from flowloom.sources.workspace import materialize, output_folder


def count_captures(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Union captures by column name, label rows by file name, and report row counts and rejected lines."""
    captures = open_captures(spark, source)
    counts_df = materialize(capture_checks.count_lines(captures))
    return Reports(
        label_counts=lambda: capture_checks.label_counts(counts_df).orderBy(
            desc("label_kind"), desc("row_count")
        ),
        rejected_lines=lambda: counts_df.filter("rejected IS NOT NULL").select(
            "file_path", "rejected.*"
        ),
        labelled_rows=lambda: captures.flows(infer_capture_columns(captures).numeric),
    ).saved(output_dir, "label_counts", "rejected_lines")


def take_inventory(spark: SparkSession, folder: str) -> Reports:
    """List a landing directory's files, identifying captures with their labels and data and rejected line counts."""
    listing_df = list_files(spark, folder)
    captures = open_captures(spark, folder, required=False)
    return Reports(
        inventory=lambda: capture_checks.build_inventory(listing_df, captures)
    )


def validate(spark: SparkSession, source: str, output_dir: str = "") -> Reports:
    """Validate captures before use: column types, missing values, duplicates, header mismatches and malformed lines."""
    return validation_reports(open_captures(spark, source), output_dir)


def validation_reports(captures: Captures, output_dir: str = "") -> Reports:
    """Build the reports for ``validate``. Findings never fail a job or modify the data."""
    get_column_report = memoize_table(lambda: capture_checks.column_report(captures))
    row_totals = [
        F.max(name).alias(name)
        for name in ("row_count", "duplicate_rows", "duplicate_pct")
    ]
    return Reports(
        columns=get_column_report,
        totals=lambda: get_column_report().agg(
            *row_totals, F.sum("missing_cells").alias("missing_cells")
        ),
        header_sets=lambda: capture_checks.header_set_differences(captures),
        header_order=lambda: capture_checks.header_order_differences(captures),
        rejected_lines=captures.rejected_lines,
        faulty_lines=lambda: capture_checks.faulty_lines(captures),
    ).saved(output_dir, "columns", "totals", "header_sets", "rejected_lines")


def ingest(
    spark: SparkSession,
    source: str,
    output_dir: str,
    all_columns: bool = False,
    keep_text: bool = False,
) -> Reports:
    """Parse captures into ``flows.parquet`` and write rejected lines to ``quarantine.parquet``, overwriting both.

    The table has the 45 standard features by default. ``all_columns`` keeps every numeric column in the files,
    and ``keep_text`` keeps their text columns as well. ``losses.parquet`` records what was dropped from each file.
    """
    return store_captures(
        open_captures(spark, source), output_dir, all_columns, keep_text
    )


def store_captures(
    captures: Captures,
    output_dir: str,
    all_columns: bool = False,
    keep_text: bool = False,
) -> Reports:
    """Parse captures and write the output tables concurrently. See ``ingest`` for details."""
    tables = parsed_tables(captures, all_columns, keep_text)
    writers = {
        name: memoize_table(partial(write_table, df, output_dir, name))
        for name, df in tables.items()
    }
    run_concurrently(captures.lines.sparkSession, writers.values())
    return Reports(**writers)


def load_and_count(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Count data rows and capture files overall, per category and per attack type."""
    source = table_path(data_dir, "capture_lines")
    return count_captures(spark, source, output_folder(spark, output_dir))[
        "label_counts"
    ]


def validate_captures(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report each column's missing and non-numeric counts, type and status, plus the overall duplicate row count."""
    return validate(
        spark, table_path(data_dir, "capture_lines"), output_folder(spark, output_dir)
    )["columns"]


def ingest_captures(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Ingest the captures and return the typed, labelled flow table with each row's source file and line number."""
    return ingest(
        spark, table_path(data_dir, "capture_lines"), output_folder(spark, output_dir)
    )["flows"]


def capture_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed files, with labels and counts of header fields, data rows and rejected lines for captures."""
    return capture_checks.build_inventory(
        read_table(spark, data_dir, "capture_files"), _load_captures(spark, data_dir)
    )


def malformed_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that are malformed or contain text in a numeric column."""
    return capture_checks.faulty_lines(_load_captures(spark, data_dir))


def header_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's missing and extra columns relative to the first capture."""
    return capture_checks.header_set_differences(_load_captures(spark, data_dir))


def header_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture's column order against the first capture and report the first mismatch."""
    return capture_checks.header_order_differences(_load_captures(spark, data_dir))


def ingest_losses_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what ingestion drops from each capture: non-numeric values in standard columns, and extra columns."""
    return capture_checks.ingest_losses(_load_captures(spark, data_dir))


def _load_captures(spark: SparkSession, data_dir: str) -> Captures:
    return open_captures(spark, table_path(data_dir, "capture_lines"))
