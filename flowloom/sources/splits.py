"""Read and write the train, validation and test splits as CSV."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from flowloom.errors import InputError
from flowloom.functions.columns import quoted, text_columns
from flowloom.schema import (
    HEADER_TO_FEATURE,
    LABEL_COLUMNS,
    SPLIT_NAMES,
    STANDARD_HEADERS,
)
from flowloom.session import run_concurrently
from flowloom.sources.files import exists, read_json, write_json
from flowloom.sources.tables import is_table, open_table, read_csv, write_csv
from flowloom.sources.workspace import stage_to_parquet


def write_splits(
    df: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    original_headers: bool = False,
) -> None:
    """Write the columns to ``train``, ``val`` and ``test`` by ``split_name``, replacing existing outputs.

    The splits are written separately and concurrently, so an empty split still gets a header. With
    ``original_headers``, features use their capture header names, such as ``Tot size``.
    """
    aliases = STANDARD_HEADERS if original_headers else {}
    select_exprs = [
        f"{quoted(name)} AS {quoted(aliases.get(name, name))}" for name in columns
    ]
    splits = {
        name: df.filter(col("split_name") == name).selectExpr(*select_exprs)
        for name in SPLIT_NAMES
    }
    run_concurrently(
        df.sparkSession,
        [partial(write_csv, split, output_dir, name) for name, split in splits.items()],
    )
    write_text_column_names(
        df.sparkSession,
        output_dir,
        [name for name in text_columns(df) if name in columns],
    )


def write_text_column_names(
    spark: SparkSession, folder: str, headers: Sequence[str]
) -> None:
    """Record which columns of the splits are intentionally text, so readers do not treat them as features."""
    write_json(
        spark,
        _text_columns_path(folder),
        [HEADER_TO_FEATURE.get(header, header) for header in headers],
    )


def read_split_files(
    spark: SparkSession, folder: str, names: Sequence[str] = SPLIT_NAMES
) -> dict[str, DataFrame]:
    """Read each named split as strings using its own header, renaming standard headers to their feature names.

    A split is either a folder of part files, such as ``train``, or a single file, such as ``train.csv``.
    """

    def read_split(name: str) -> DataFrame:
        path = next(
            (
                path
                for path in (f"{folder}/{name}", f"{folder}/{name}.csv")
                if exists(spark, path)
            ),
            None,
        )
        if path is None:
            raise InputError(f"{folder} holds neither {name} nor {name}.csv")
        raw_df = read_csv(spark, path)
        return raw_df.toDF(
            *[HEADER_TO_FEATURE.get(header, header) for header in raw_df.columns]
        )

    return dict(
        zip(
            names,
            run_concurrently(spark, [partial(read_split, name) for name in names]),
            strict=True,
        )
    )


def read_text_column_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the non-numeric columns of the splits: the labels and any text columns retained by preprocessing."""
    return [*LABEL_COLUMNS, *(read_json(spark, _text_columns_path(folder)) or [])]


def combine_splits(
    splits: Mapping[str, DataFrame], text_column_names: Sequence[str]
) -> DataFrame:
    """Union the splits by column name and add ``split_name``. Missing columns and labels are filled with nulls.

    Columns not in ``text_column_names`` are cast to float, so an accidentally scaled indicator can be detected.
    """

    def build_cast_expr(name: str) -> str:
        return (
            quoted(name)
            if name in text_column_names
            else f"try_cast({quoted(name)} AS float) AS {quoted(name)}"
        )

    typed_dfs = [
        df.selectExpr(f"'{name}' AS split_name", *map(build_cast_expr, df.columns))
        for name, df in splits.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), typed_dfs
    )
    missing_labels = [name for name in LABEL_COLUMNS if name not in combined.columns]
    return combined.withColumns(dict.fromkeys(missing_labels, lit(None).cast("string")))


def read_splits(
    spark: SparkSession, folder: str, names: Sequence[str] = SPLIT_NAMES
) -> DataFrame:
    """Read the named splits from a folder into a single typed DataFrame."""
    return combine_splits(
        read_split_files(spark, folder, names), read_text_column_names(spark, folder)
    )


def open_splits(
    spark: SparkSession, source: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Load preprocessed rows with ``row_id`` and ``split_name`` from a Parquet table or a folder of CSV splits.

    If ``names`` is given, only those splits are read. CSV rows have no key, so IDs are generated and
    staged once to keep them stable across task retries.
    """
    if is_table(source):
        table = open_table(spark, source)
        return table.filter(col("split_name").isin(*names)) if names else table
    df = read_splits(spark, source, names or SPLIT_NAMES)
    return stage_to_parquet(
        df.select(monotonically_increasing_id().alias("row_id"), "*"), "splits"
    )


def _text_columns_path(folder: str) -> str:
    return f"{folder}/text_columns.json"
