"""Read flows from a Parquet table or a folder of raw captures."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowloom.operators.capture_checks import (
    column_names,
    ingest_losses,
    count_text_fields,
)
from flowloom.operators.joins import join_lookup
from flowloom.operators.ordering import with_exclusive_prefix_sum
from flowloom.schema import HEADER_TO_FEATURE, RESERVED_COLUMNS, STANDARD_HEADERS
from flowloom.sources.captures import Captures, open_captures
from flowloom.sources.tables import collect_at_most, is_table, open_table, table_path
from flowloom.sources.workspace import materialize, stage_to_parquet

logger = logging.getLogger(__name__)

MAX_COLUMNS = 2_000


class CaptureColumns(NamedTuple):
    """Inferred capture columns: ``numeric`` maps column names to headers, ``text`` lists the retained text headers."""

    numeric: dict[str, str]
    text: list[str]


def open_flows(spark: SparkSession, source: str, keep_text: bool = False) -> DataFrame:
    """Load ``flow_id``, ``source_file`` and features from a table or capture folder, for multi-pass jobs.

    A folder is parsed once and its numeric columns are staged to Parquet. ``keep_text`` also includes text columns.
    """
    if not is_table(source):
        return stage_to_parquet(
            parse_flows(open_captures(spark, source), keep_text), "flows"
        )
    df = open_table(spark, source)
    if "flow_id" in df.columns:
        return df
    return _with_flow_id(
        df, df.groupBy("file_path").agg(F.max("line_no").alias("file_lines"))
    )


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``flows`` table in ``data_dir``, which may also be the output folder of an ingest job."""
    return open_flows(spark, table_path(data_dir, "flows"))


def scan_flows(
    spark: SparkSession, source: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Read flows for a single-pass job, without adding IDs. Folders are parsed lazily, only ``features`` if given."""
    if is_table(source):
        return open_table(spark, source)
    captures = open_captures(spark, source)
    if features is None:
        return captures.flows(infer_capture_columns(captures).numeric)
    standard_columns = _standard_columns(header_names(captures))
    return captures.flows(
        {name: header for name, header in standard_columns.items() if name in features}
    )


def parse_flows(captures: Captures, keep_text: bool = False) -> DataFrame:
    """Parse a folder's captures into flows with inferred columns. Each action on the result parses them again."""
    numeric, text = infer_capture_columns(captures, keep_text)
    line_counts = captures.headers.selectExpr("file_path", "line_count AS file_lines")
    return _with_flow_id(captures.flows(numeric, text), line_counts)


def parsed_tables(
    captures: Captures, all_columns: bool = False, keep_text: bool = False
) -> dict[str, DataFrame]:
    """Build the tables every loader writes: typed ``flows``, ``quarantine`` (malformed lines) and per-file ``losses``.

    Flows have the 45 standard features by default. ``all_columns`` selects every numeric column in the
    files instead, and ``keep_text`` selects both the numeric and the text columns.
    """
    numeric, text = (
        infer_capture_columns(captures, keep_text)
        if all_columns or keep_text
        else (STANDARD_HEADERS, [])
    )
    return {
        "flows": captures.flows(numeric, text),
        "quarantine": captures.rejected_lines(),
        "losses": ingest_losses(captures, numeric, text),
    }


def infer_capture_columns(
    captures: Captures, keep_text: bool = False
) -> CaptureColumns:
    """Return the standard columns present and any extra numeric columns, plus text columns if ``keep_text`` is set."""
    headers = header_names(captures)
    columns = CaptureColumns(_standard_columns(headers), [])
    extra_headers = sorted(headers - set(HEADER_TO_FEATURE))
    if not extra_headers:
        return columns
    text_headers = headers_with_text(captures)
    for header in extra_headers:
        if header.lower() in {
            "",
            *RESERVED_COLUMNS,
            *map(str.lower, [*columns.numeric, *columns.text]),
        }:
            logger.warning("Column %r has no name of its own and is left out", header)
        elif header not in text_headers:
            columns.numeric[header] = header
        elif keep_text:
            columns.text.append(header)
        else:
            logger.warning(
                "Column %r holds text and is left out; keep_text carries it along",
                header,
            )
    return columns


def header_names(captures: Captures) -> set[str]:
    """Return the distinct column names across all capture headers."""
    return _collect_column_names(column_names(captures))


def headers_with_text(captures: Captures) -> set[str]:
    """Return the headers of columns that contain text in at least one data row."""
    return _collect_column_names(
        count_text_fields(captures).select("column_name").distinct()
    )


def _collect_column_names(names_df: DataFrame) -> set[str]:
    return {
        row.column_name
        for row in collect_at_most(names_df, MAX_COLUMNS, "column names")
    }


def _with_flow_id(df: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Replace ``file_path`` and ``line_no`` with a unique ``flow_id`` that preserves their sort order."""
    offsets = materialize(
        with_exclusive_prefix_sum(
            line_counts, "file_start", col("file_lines"), [], ["file_path"]
        )
    )
    joined = join_lookup(df, offsets, ["file_path"], "file_lines")
    flow_id = (col("file_start") + col("line_no")).alias("flow_id")
    return joined.select(flow_id, "*").drop(
        "file_path", "line_no", "file_lines", "file_start"
    )


def _standard_columns(headers: set[str]) -> dict[str, str]:
    return {
        feature: header
        for feature, header in STANDARD_HEADERS.items()
        if header in headers
    }
