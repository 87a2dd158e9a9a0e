"""Test helpers for comparing results against reference SQL or Python values and for writing input files."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flowloom.statements import load_statements


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(load_statements()[query_name]).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the query's reference SQL output."""
    expected = run_reference_sql(query_name, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, _to_tuples(expected))


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result matches the expected rows in any order, comparing floats with a tolerance."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples(result.toArrow())


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table from `data_dir` into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def read_csv_output(folder: Path) -> pd.DataFrame:
    """Read all CSV part files in a folder into one pandas DataFrame, without using Spark."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(folder.glob("*.csv"))], ignore_index=True
    )


def write_files(folder: Path, contents: dict[str, str]) -> str:
    """Write text files under a folder and return the folder's path."""
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_landing_folder(
    folder: Path, data_dir: str, path_filter: Callable[[str], bool] = bool
) -> str:
    """Recreate the raw files described by the capture tables, including their modification times."""
    lines = read_pandas(data_dir, "capture_lines").sort_values("line_no")
    mtimes = dict(read_pandas(data_dir, "capture_files").itertuples(index=False))
    contents = dict.fromkeys(mtimes, "") | dict(
        lines.groupby("file_path")["line_text"].agg("\n".join) + "\n"
    )
    write_files(
        folder, {path: text for path, text in contents.items() if path_filter(path)}
    )
    for path in filter(path_filter, mtimes):
        os.utime(folder / path, (mtimes[path].timestamp(),) * 2)
    return str(folder)


def final_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float | list) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-12)
    return type(one) is type(other) and one == other
