"""Preprocess captures with arbitrary columns, preserving their original headers.

Headers may be empty, differ only in case or collide with internal column names. Columns therefore use
positional aliases during processing, and the original headers are restored only on write.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, posexplode, when

from flowloom.functions import cells
from flowloom.functions.columns import (
    array_from_template,
    column_exprs,
    quoted,
    string_array,
)
from flowloom.operators.preparation import Preparation
from flowloom.plans.preprocessing import split_and_prepare
from flowloom.plans.reports import Reports
from flowloom.schema import DEFAULT_SEED, LABEL_COLUMNS, SPLIT_NAMES, STANDARD_HEADERS
from flowloom.session import run_concurrently
from flowloom.sources.captures import open_captures
from flowloom.sources.files import escape_glob
from flowloom.sources.flows import header_names, headers_with_text
from flowloom.sources.splits import write_text_column_names
from flowloom.sources.tables import CSV_OPTIONS, local_frame, table_path, write_csv
from flowloom.sources.workspace import output_folder, stage_to_parquet

# Preparation references these two columns by name and treats their non-numeric values as missing.
_TRANSFORMED_HEADERS = {
    STANDARD_HEADERS[name]: name for name in ("iat", "protocol_type")
}
_EXCLUDED_HEADERS = {STANDARD_HEADERS["header_length"], *LABEL_COLUMNS}


class _OutputColumn(NamedTuple):
    """Header, role and scaling parameters of an output column."""

    header: str
    role: str
    median: float | None = None
    divisor: float | None = None


def preprocess_as_headed(
    spark: SparkSession, source: str, output_dir: str, seed: int = DEFAULT_SEED
) -> Reports:
    """Write 70/15/15 CSV splits with all capture columns under their original headers.

    Columns containing any text pass through unchanged; the rest are transformed as in ``preprocess``.
    Labels and protocol indicators replace columns of the same name. The ``columns`` report profiles the written files.
    """
    captures = open_captures(spark, source)
    included_headers = sorted(header_names(captures) - _EXCLUDED_HEADERS)
    text_headers = headers_with_text(captures) - set(_TRANSFORMED_HEADERS)
    headers = {
        _TRANSFORMED_HEADERS.get(header, f"column_{i}"): header
        for i, header in enumerate(included_headers)
    }
    numeric_columns = {
        name: header for name, header in headers.items() if header not in text_headers
    }
    text_columns = {
        name: header for name, header in headers.items() if header in text_headers
    }

    flows = stage_to_parquet(
        captures.flows(
            numeric_columns, list(text_columns.values()), list(text_columns)
        ),
        "flows",
    )
    prepared, preparation = split_and_prepare(flows, seed)
    columns = _build_output_columns(headers, preparation)
    run_concurrently(
        spark,
        [
            partial(_write_split, prepared, columns, output_dir, name)
            for name in SPLIT_NAMES
        ],
    )
    write_text_column_names(
        spark,
        output_dir,
        [column.header for column in columns.values() if column.role == "text"],
    )

    reader = spark.read.options(**CSV_OPTIONS).schema(
        ", ".join(column_exprs("{0} string", columns))
    )
    output_df = reader.csv(
        [escape_glob(f"{output_dir}/{name}") for name in SPLIT_NAMES]
    )
    return Reports(
        columns=lambda: _summarize_output_columns(output_df, list(columns.values())),
        quarantine=captures.rejected_lines,
    ).saved(output_dir)


def preprocess_own_columns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, output_dir: str = ""
) -> DataFrame:
    """Write splits with all capture columns and return each column's role, scaling parameters and statistics."""
    source = table_path(data_dir, "capture_lines")
    return preprocess_as_headed(spark, source, output_folder(spark, output_dir), seed)[
        "columns"
    ]


def _build_output_columns(
    headers: Mapping[str, str], preparation: Preparation
) -> dict[str, _OutputColumn]:
    derived_columns = {name: _OutputColumn(name, "label") for name in LABEL_COLUMNS}
    derived_columns |= {
        name: _OutputColumn(name, "indicator")
        for name in preparation.vocabulary.columns
    }
    scaling = preparation.scaler.parameters
    source_columns = {
        name: (
            _OutputColumn(header, "scaled", *scaling[name])
            if name in scaling
            else _OutputColumn(header, "text")
        )
        for name, header in headers.items()
        if name != "protocol_type" and header not in derived_columns
    }
    return source_columns | derived_columns


def _write_split(
    prepared: DataFrame,
    columns: Mapping[str, _OutputColumn],
    output_dir: str,
    split_name: str,
) -> None:
    split_df = prepared.filter(col("split_name") == split_name).selectExpr(
        *map(quoted, columns)
    )
    write_csv(
        split_df.toDF(*[column.header for column in columns.values()]),
        output_dir,
        split_name,
    )


def _summarize_output_columns(
    output_df: DataFrame, columns: Sequence[_OutputColumn]
) -> DataFrame:
    cell = col("cell")
    role = get(string_array(column.role for column in columns), "position")
    scaled_value = when(role == "scaled", cell.try_cast("float"))
    is_missing = cell.isNull() | cell.isin("", *cells.MISSING_WORDS)
    column_stats = (
        output_df.select(
            posexplode(array_from_template("{0}", output_df.columns)).alias(
                "position", "cell"
            )
        )
        .groupBy("position")
        .agg(
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_cells"),
            count_if(
                role.isin("text", "label") & ~is_missing & cells.is_text(cell)
            ).alias("text_cells"),
            F.min(scaled_value).alias("min_value"),
            F.max(scaled_value).alias("max_value"),
            count_if(cell == "1").alias("ones"),
        )
    )
    column_metadata = local_frame(
        output_df.sparkSession,
        [(position, *column) for position, column in enumerate(columns)],
        "position int, column_name string, column_role string, median_value double, divisor double",
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "column_name",
        "column_role",
        *column_exprs(
            "coalesce({0}, 0) AS {0}", ["row_count", "missing_cells", "text_cells"]
        ),
        "median_value",
        "divisor",
        "min_value",
        "max_value",
        "if(column_role = 'indicator', coalesce(ones, 0), NULL) AS one_rows",
    )
