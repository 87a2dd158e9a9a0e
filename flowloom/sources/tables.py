"""Read and write Parquet and CSV tables, and transfer small datasets between Spark and Python."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.errors import InputError
from flowloom.sources.files import escape_glob, archive_existing_output

# Use RFC 4180 quoting and preserve leading and trailing whitespace in labels.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether a source path is a Parquet table. Any other path is treated as CSV."""
    return path.rstrip("/").endswith(".parquet")


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``."""
    try:
        return spark.read.parquet(escape_glob(path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"There is no Parquet data at {path}") from None
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return open_table(spark, table_path(data_dir, name))


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the named Parquet table and read it back. Any existing table is moved by ``archive_existing_output``."""
    path = table_path(output_dir, name)
    rows.write.parquet(archive_existing_output(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or output folder as strings. Fails if the part files have mismatched headers."""
    return spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(
        escape_glob(path)
    )


def write_csv(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write the named CSV output as a folder of part files with headers, archiving any existing output."""
    rows.write.options(**CSV_OPTIONS).csv(
        archive_existing_output(rows.sparkSession, f"{output_dir}/{name}")
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid running a job on Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that must be small, such as a class list. Raise ``InputError`` if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise InputError(f"The input has more than {max_rows:,} {description}")
    return collected


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key if the input files are too small to split across cores. Return large inputs unchanged.

    Use this before work that costs far more per row than a shuffle, such as parsing or writing text.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    partitions = min(cores, estimated_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(partitions, *keys)
        if partitions > 1 + 2 * estimated_bytes // _MIN_SPLIT_BYTES
        else rows
    )
