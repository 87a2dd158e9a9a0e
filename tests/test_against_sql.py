"""Tests that every query with reference SQL matches DuckDB on both regular and edge-case tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowloom.operators import joins, quantiles
from flowloom.queries import named_queries
from flowloom.statements import load_statements
from tests.support import assert_matches_sql

QUERIES = named_queries()
# These queries return per-feature rows or global aggregates even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "load_and_count": 1,
    "protocol_audit": 1,
    "leakage_audit": 6,
    "feature_distinct_counts": 45,
    "constant_feature_scan": 45,
    "label_information": 45,
    "feature_redundancy_audit": 990,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, odd_dir):
    folder = tmp_path_factory.mktemp("empty-tables")
    for path in Path(odd_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", load_statements())
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, folder), name, folder)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_captures",
        "validate_captures",
        "incremental_capture_load",
        "duplicate_flow_rows",
        "file_percentiles",
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 3)
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)
