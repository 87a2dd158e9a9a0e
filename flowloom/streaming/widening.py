"""A flow table that handles schema drift by accepting any column found in incoming captures.

Each row stores its values in two maps keyed by header, ``numbers`` and ``texts``. Unlike column names, map keys are
case-sensitive (``Rate`` vs. ``rate``). A header can be numeric in some rows and text in others, and a new header
requires no schema change.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    create_map,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    when,
    zip_with,
)

from flowloom.functions import cells
from flowloom.functions.columns import string_array
from flowloom.functions.labels import base_name, with_labels
from flowloom.operators.capture_checks import column_names
from flowloom.plans.reports import Reports
from flowloom.schema import LABEL_COLUMNS
from flowloom.sources.batches import BatchedTables
from flowloom.sources.captures import Captures, deduplicated_header_names
from flowloom.sources.tables import table_path
from flowloom.sources.workspace import output_folder
from flowloom.streaming.ingest import MAX_BATCHES, ingest_new_captures


def watch_all_cells(
    spark: SparkSession,
    source: str,
    output_dir: str,
    follow: bool = False,
    max_batches: int = MAX_BATCHES,
) -> Reports:
    """Append each new capture to a table that stores every cell, numeric or text, under its exact header.

    Files are ingested as in ``watch_captures``. Read a column as ``numbers['Tot size']``; a missing cell has no entry.
    The ``columns`` report lists every header with the load in which it first appeared.
    """
    tables = BatchedTables(spark, output_dir)

    def parse_batch(captures: Captures) -> dict[str, DataFrame]:
        committed_batches = tables.batches()
        new_columns_df = column_names(captures)
        if committed_batches:
            new_columns_df = new_columns_df.join(
                tables.read("columns"), "column_name", "left_anti"
            )
        return {
            "flows": _parse_cells_by_header(captures),
            "quarantine": captures.rejected_lines(),
            "columns": new_columns_df.select(
                "column_name", lit(committed_batches.stop).alias("load_no")
            ),
        }

    ingest_new_captures(source, tables, parse_batch, follow, max_batches)
    return Reports(
        cells=lambda: _summarize_cells(tables.read("flows"), tables.read("columns")),
        columns=lambda: tables.read("columns").drop("batch_no"),
        flows=lambda: tables.read("flows"),
        quarantine=lambda: tables.read("quarantine"),
    )


def evolving_capture_load(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all captures, then summarize the numeric, text and missing cells per header and category."""
    return watch_all_cells(
        spark, table_path(data_dir, "capture_lines"), output_folder(spark, output_dir)
    )["cells"]


def _parse_cells_by_header(captures: Captures) -> DataFrame:
    def build_header_map(values: Column) -> Column:
        entries = zip_with(
            "headers",
            values,
            lambda name, value: when(
                name.isNotNull() & value.isNotNull(), struct(name, value)
            ),
        )
        return map_from_entries(array_compact(entries))

    line = col("line_text")
    text_values = transform(
        cells.parse_fields(line), lambda cell: when(cells.is_text(cell), cell)
    )
    lines_df = with_labels(
        captures.data_lines(headers=deduplicated_header_names()).withColumn(
            "source_file", base_name()
        )
    )
    return lines_df.select(
        "file_path",
        "line_no",
        "source_file",
        *LABEL_COLUMNS,
        build_header_map(cells.parse_numeric_fields(line)).alias("numbers"),
        when(cells.is_decimal_line(line), create_map())
        .otherwise(build_header_map(text_values))
        .alias("texts"),
    )


def _summarize_cells(flows: DataFrame, columns: DataFrame) -> DataFrame:
    group_keys = ["category", "column_name"]

    def aggregate_cells(map_column: str, *agg_exprs: str) -> DataFrame:
        exploded_df = flows.select(
            "category", explode(map_column).alias("column_name", "cell")
        )
        return exploded_df.groupBy(*group_keys).agg(*map(expr, agg_exprs))

    numeric_stats_df = aggregate_cells(
        "numbers",
        "count(*) AS number_cells",
        "min(cell) AS min_value",
        "max(cell) AS max_value",
    )
    text_stats_df = aggregate_cells(
        "texts", "count(*) AS text_cells", "max(cell) AS max_text"
    )
    # Safe to collect: the labels allow only seven categories.
    row_counts = dict(flows.groupBy("category").count().collect())
    row_count_map = map_from_arrays(
        string_array(row_counts), lit(list(row_counts.values())).cast("array<bigint>")
    )
    return (
        columns.select(
            "column_name", explode(row_count_map).alias("category", "row_count")
        )
        .join(numeric_stats_df, group_keys, "left")
        .join(text_stats_df, group_keys, "left")
        .fillna(0, ["number_cells", "text_cells"])
        .withColumn("missing_cells", expr("row_count - number_cells - text_cells"))
        .select(
            *group_keys,
            "number_cells",
            "text_cells",
            "missing_cells",
            "min_value",
            "max_value",
            "max_text",
        )
    )
