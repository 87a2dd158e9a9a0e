"""Parse capture files into typed rows, resolving columns by header name rather than by position."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from flowloom.errors import InputError
from flowloom.functions import cells
from flowloom.functions.columns import (
    FINGERPRINT_COLUMNS,
    hash_values,
    quoted,
    string_array,
)
from flowloom.functions.labels import base_name, is_capture, with_labels
from flowloom.operators.joins import join_lookup, estimate_table_bytes
from flowloom.operators.ordering import exclusive_prefix_sum
from flowloom.schema import CAPTURE_SUFFIX, LABEL_COLUMNS, STANDARD_HEADERS
from flowloom.sources.folders import scan_files, scan_folder
from flowloom.sources.tables import is_table, open_table, repartition_if_small
from flowloom.sources.workspace import materialize

FILES_PER_LOAD = 10_000
_FILE_SPLIT_KEYS = ("file_path", "split_start")


def open_captures(
    spark: SparkSession, source: str, required: bool = True
) -> "Captures":
    """Open the captures in a landing directory or in a Parquet table of capture lines.

    If ``required`` is set, a directory without captures raises ``InputError``, since the path is probably wrong.
    """
    if is_table(source):
        return Captures.from_lines(open_table(spark, source))
    captures = Captures.from_scan(scan_folder(spark, source))
    if required and captures.headers.isEmpty():
        raise InputError(
            f"No *{CAPTURE_SUFFIX} file with any content was found in {source}"
        )
    return captures


@dataclass(frozen=True)
class LandingFolder:
    """A directory of captures from which each load reads only the files it needs."""

    spark: SparkSession
    path: str

    def only(self, files: DataFrame) -> "Captures":
        """Open the captures whose ``file_path`` is in ``files``. Pass at most one load from ``split_into_loads``."""
        paths = sorted(row.file_path for row in files.select("file_path").collect())
        return Captures.from_scan(scan_files(self.spark, self.path, paths))


def split_into_loads(files: DataFrame) -> list[DataFrame]:
    """Hash-partition a file listing by base name into one or more loads of about ``FILES_PER_LOAD`` files."""
    num_loads = max(math.ceil(files.count() / FILES_PER_LOAD), 1)
    return [
        files.filter(pmod(xxhash64(base_name()), lit(num_loads)) == bucket)
        for bucket in range(num_loads)
    ]


@dataclass(frozen=True)
class Captures:
    """The raw ``lines`` of capture files and the ``splits`` metadata needed to parse them.

    An input split is the part of a file that one task reads. Its row holds the file's header and ``shift``,
    the offset from a line's ``read_no`` to its line number in the file. Lines are joined to this metadata rather
    than grouped by file, so a large capture is processed in parallel and all column layouts share one plan.
    Text is parsed directly from the scan without being copied, and large inputs are not shuffled.
    """

    lines: DataFrame
    splits: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Captures":
        """Detect headers in rows of ``file_path``, ``line_no`` and ``line_text``, ignoring non-capture files."""
        capture_lines = lines.filter(is_capture()).withColumn("split_start", lit(0))
        return cls._indexed(
            capture_lines.withColumnRenamed("line_no", "read_no"), lit(0)
        )

    @classmethod
    def from_scan(cls, lines: DataFrame) -> "Captures":
        """Detect headers in a file scan, numbering lines consecutively across each file's input splits."""
        preceding_line_count = exclusive_prefix_sum(
            col("split_lines"), ["file_path"], ["split_start"]
        )
        return cls._indexed(lines, preceding_line_count + 1 - col("first_read_no"))

    @classmethod
    def _indexed(cls, lines: DataFrame, shift: Column) -> "Captures":
        is_non_blank = ~cells.is_blank(col("line_text"))
        non_blank_read_no = when(is_non_blank, col("read_no"))
        split_stats = lines.groupBy(*_FILE_SPLIT_KEYS).agg(
            count("*").alias("split_lines"),
            F.min("read_no").alias("first_read_no"),
            F.min(non_blank_read_no).alias("first_filled_no"),
            min_by("line_text", non_blank_read_no).alias("first_text"),
        )
        header_candidate = struct(
            (col("first_filled_no") + col("shift")).alias("line_no"), "first_text"
        )
        file_window = Window.partitionBy("file_path")
        splits = (
            split_stats.withColumns(
                {"shift": shift, "line_count": F.sum("split_lines").over(file_window)}
            )
            .filter(col("first_filled_no").isNotNull())
            .withColumn("header", F.min(header_candidate).over(file_window))
            .select(
                *_FILE_SPLIT_KEYS,
                "split_lines",
                "shift",
                "line_count",
                col("header.line_no").alias("header_line_no"),
                (col("header") == header_candidate).alias("holds_header"),
                cells.parse_header(col("header.first_text")).alias("names"),
            )
        )
        has_duplicate_names = size(array_distinct("names")) < size("names")
        split_metadata = splits.withColumns(
            {"repeats_names": has_duplicate_names, "layout": xxhash64("names")}
        )
        return cls(lines.filter(is_non_blank), materialize(split_metadata))

    @property
    def headers(self) -> DataFrame:
        """One row per capture with a header: ``file_path``, ``line_count`` and the header's ``names``."""
        return self.splits.filter("holds_header").select(
            "file_path", "line_count", "names"
        )

    @cached_property
    def layouts(self) -> DataFrame:
        """A small table of distinct headers: the ``layout`` hash, ``names``, ``repeats_names`` and ``layout_lines``."""
        by_layout = self.splits.groupBy("layout", "names", "repeats_names")
        return materialize(by_layout.agg(F.sum("split_lines").alias("layout_lines")))

    @cached_property
    def split_lookup(self) -> tuple[DataFrame, int]:
        """The split lookup table (six numeric columns regardless of header width) and its estimated size in bytes."""
        lookup = self.splits.select(
            *hash_values(*_FILE_SPLIT_KEYS),
            "split_lines",
            "shift",
            "header_line_no",
            "layout",
        )
        return lookup, lookup.agg(estimate_table_bytes(lookup)).first()[0]

    def only(self, files: DataFrame) -> "Captures":
        """Filter to the captures whose ``file_path`` is in ``files``."""
        return Captures(
            self.lines, materialize(self.splits.join(files, "file_path", "left_semi"))
        )

    def body(self, **layout_exprs: Column) -> DataFrame:
        """Return non-blank body lines with ``line_no``, ``expected_cells``, ``found_cells`` and ``rejected``.

        Header lines are excluded. A line is rejected if it has an unclosed quote, which leaves ``found_cells`` null,
        or more fields than its header. ``layout_exprs`` adds columns computed once per layout from ``names``.
        """
        lookup, lookup_bytes = self.split_lookup
        keyed_df = repartition_if_small(self.lines, "file_path", "read_no").select(
            "*", *hash_values(*_FILE_SPLIT_KEYS)
        )
        body_lines = (
            join_lookup(
                keyed_df, lookup, FINGERPRINT_COLUMNS, "split_lines", lookup_bytes
            )
            .withColumn("line_no", col("read_no") + col("shift"))
            .filter(col("line_no") > col("header_line_no"))
        )
        layouts = self.layouts.withColumns(
            {"expected_cells": size("names"), **layout_exprs}
        ).drop("names")
        return (
            join_lookup(body_lines, layouts, ["layout"], "layout_lines")
            .withColumn("found_cells", cells.count_fields(col("line_text")))
            .withColumn(
                "rejected",
                coalesce(col("found_cells") > col("expected_cells"), lit(True)),
            )
        )

    def data_lines(self, **layout_exprs: Column) -> DataFrame:
        """Return the lines of ``body`` that are not rejected."""
        return self.body(**layout_exprs).filter(~col("rejected"))

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines for quarantine, with file path, line number, ``reason`` and full text."""
        rejected_df = self.body().filter("rejected")
        return rejected_df.select(
            "file_path", "line_no", malformed_line_reason().alias("reason"), "line_text"
        )

    def line_counts(self) -> DataFrame:
        """Count ``header_cells``, ``data_rows`` and ``rejected_lines`` for every capture with a header."""
        counts = (
            self.body()
            .groupBy("file_path")
            .agg(
                count("*").alias("body_lines"),
                count_if("rejected").alias("rejected_lines"),
            )
        )
        return self.headers.join(counts, "file_path", "left").selectExpr(
            "file_path",
            "size(names) AS header_cells",
            "coalesce(body_lines - rejected_lines, 0) AS data_rows",
            "coalesce(rejected_lines, 0) AS rejected_lines",
        )

    def flows(
        self,
        columns: Mapping[str, str] = STANDARD_HEADERS,
        text_headers: Sequence[str] = (),
        text_aliases: Sequence[str] = (),
    ) -> DataFrame:
        """Return one labelled row per data line. ``columns`` maps each numeric output column to its header.

        A numeric value is null if its field is missing, non-numeric or absent from the line or file. The fields
        in ``text_headers`` are appended as string columns, named by ``text_aliases`` or, by default, their headers.
        """
        positions = {
            f"text_at_{index}": _header_index(lit(header))
            for index, header in enumerate(text_headers)
        }
        parsed_df = with_labels(
            self.parsed(list(columns.values()), **positions).withColumn(
                "source_file", base_name()
            )
        )
        numeric_exprs = [
            f"get(chosen_numbers, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ]
        text_columns = zip(positions, text_aliases or text_headers, strict=True)
        text_exprs = [
            f"get(line_cells, {position_col}) AS {quoted(name)}"
            for position_col, name in text_columns
        ]
        return parsed_df.withColumn(
            "line_cells", cells.parse_fields(col("line_text"))
        ).selectExpr(
            "file_path",
            "line_no",
            "source_file",
            *LABEL_COLUMNS,
            *numeric_exprs,
            *text_exprs,
        )

    def parsed(self, headers: Sequence[str], **layout_exprs: Column) -> DataFrame:
        """Parse each data line into ``numbers`` and select the values for ``headers`` as ``chosen_numbers``."""
        target_headers = string_array(headers)
        # Positions are null for files that already match the target layout, so their fields are not reordered.
        positions = when(
            col("names") != target_headers, transform(target_headers, _header_index)
        )
        lines = self.data_lines(positions=positions, **layout_exprs)
        return lines.withColumn(
            "numbers", cells.parse_numeric_fields(col("line_text"))
        ).withColumn(
            "chosen_numbers",
            expr(
                "if(positions IS NULL, numbers, transform(positions, at -> get(numbers, at)))"
            ),
        )

    def feature(self, name: str) -> DataFrame:
        """Extract one standard feature from every data line without casting the other fields."""
        lines = self.data_lines(position=_header_index(lit(STANDARD_HEADERS[name])))
        return lines.select(
            cells.parse_number_at(col("line_text"), col("position")).alias(name)
        )


def malformed_line_reason() -> Column:
    """Return the reason a line of ``Captures.body`` is malformed, or null if it is well formed."""
    actual_count = col("found_cells")
    expected_count = col("expected_cells")
    return (
        when(actual_count.isNull(), "open_quote")
        .when(actual_count > expected_count, "too_many_cells")
        .when(actual_count < expected_count, "too_few_cells")
    )


def deduplicated_header_names() -> Column:
    """Return a header's ``names`` with duplicates set to null, since only the first occurrence is used."""
    deduplicated = transform(
        "names", lambda name, position: when(_header_index(name) == position, name)
    )
    return when(col("repeats_names"), deduplicated).otherwise(col("names"))


def _header_index(header: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``header`` in a file's ``names``, or -1 if absent."""
    return (array_position("names", header) - 1).cast("int")
