"""Sketch estimates stay within their stated error bounds, checked against exact results from pandas."""

import math

import numpy as np
import pytest

from flowloom.operators import sketches
from flowloom.operators.quantiles import REPORT_PERCENTILES
from flowloom.plans import audits, exploration
from flowloom.schema import CATEGORY_KEYWORDS, FEATURES
from tests.support import read_pandas


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flows(folder):
    pdf = read_pandas(folder, "flows")
    pdf[list(FEATURES)] += 0.0
    categories = [
        next((word for word in CATEGORY_KEYWORDS if word in name), "Unknown")
        for name in pdf.source_file
    ]
    return pdf.assign(category=categories)


def group_by_category_and_overall(flows):
    return {**dict(list(flows.groupby("category"))), "all": flows}


def assert_percentiles_close(row, values, percentiles):
    sorted_values = np.sort(values[np.isfinite(values)])
    assert row.value_count == len(sorted_values)
    last_index = len(sorted_values) - 1
    for name, quantile in percentiles.items():
        if last_index < 0:
            assert row[name] is None
        else:
            low = math.floor((quantile - 0.001) * last_index)
            high = math.ceil((quantile + 0.001) * last_index)
            assert sorted_values[low] <= row[name] <= sorted_values[high]


def test_distinct_counts(spark, folder, flows):
    groups = group_by_category_and_overall(flows)
    results = exploration.approx_distinct_counts(spark, folder).collect()
    assert len(results) == len(groups) * len(FEATURES)
    for category, feature, value_count, estimate in results:
        values = groups[category][feature]
        assert value_count == values.count()
        assert abs(estimate - values.nunique()) <= max(2, 0.05 * values.nunique())
        assert (estimate == 0) == (value_count == 0)


def test_duplicate_rate(spark, folder, flows):
    groups = group_by_category_and_overall(flows)
    results = exploration.approx_duplicate_rate(spark, folder).collect()
    assert {row.category: row.row_count for row in results} == {
        name: len(group) for name, group in groups.items()
    }
    for category, row_count, estimate, duplicate_pct in results:
        exact_count = len(groups[category].drop_duplicates(list(FEATURES)))
        assert (
            abs(estimate - exact_count) <= max(3, 0.01 * exact_count)
            and estimate <= row_count
        )
        assert duplicate_pct == pytest.approx(100 * (row_count - estimate) / row_count)


def test_file_percentiles(spark, folder, flows):
    results = audits.approx_file_percentiles(spark, folder).collect()
    assert len(results) == 2 * flows.source_file.nunique()
    for row in results:
        values = flows[flows.source_file == row.source_file][row.feature].to_numpy()
        assert_percentiles_close(row, values, REPORT_PERCENTILES)
        finite_values = values[np.isfinite(values)]
        assert (row.min_value, row.max_value) == (
            min(finite_values, default=None),
            max(finite_values, default=None),
        )


def test_frequent_values(spark, folder, flows):
    result_pdf = exploration.approx_frequent_values(spark, folder).toPandas()
    assert set(result_pdf.total_rows) == {len(flows)}
    for feature in FEATURES:
        exact_counts = flows[feature].value_counts()
        frequent_pdf = result_pdf[result_pdf.feature == feature]
        assert set(exact_counts[exact_counts >= 0.01 * len(flows)].index) <= set(
            frequent_pdf.feature_value
        )
        for value, estimate in zip(
            frequent_pdf.feature_value, frequent_pdf.count_estimate, strict=True
        ):
            assert exact_counts[value] >= 0.005 * len(flows)
            assert abs(estimate - exact_counts[value]) <= 0.005 * len(flows)


def test_error_bounds_hold_when_merging_sketches_at_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_LANE", 3)
    n_rows = 1_000_000
    df = spark.range(n_rows, numPartitions=16).selectExpr(
        "'DoS' AS category",
        "double(id) AS ramp",
        "double(if(id % 100 = 0, -1, if(id % 250 = 1, -2, id))) AS spiked",
    )
    percentile_row = sketches.estimated_percentiles(
        df, ["ramp"], REPORT_PERCENTILES
    ).first()
    assert_percentiles_close(percentile_row, np.arange(n_rows), REPORT_PERCENTILES)
    assert (percentile_row.min_value, percentile_row.max_value) == (0, n_rows - 1)
    assert sketches.estimated_distinct(
        df, ["ramp"]
    ).first().distinct_estimate == pytest.approx(n_rows, rel=0.05)
    assert sketches.estimated_duplicates(
        df, ["ramp"]
    ).first().distinct_estimate == pytest.approx(n_rows, rel=0.01)
    (heavy_hitter,) = sketches.estimated_frequent_values(
        df, ["ramp", "spiked"]
    ).collect()
    assert (
        heavy_hitter.feature_value == -1
        and abs(heavy_hitter.count_estimate - n_rows / 100) <= 0.002 * n_rows
    )
