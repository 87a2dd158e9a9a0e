"""Tests that training rows are sorted by their feature signs, which are computed once per row."""

from itertools import product

from pyspark.sql.functions import array, signum

from flowloom.models.examples import VALIDATION_FOLD, Examples
from flowloom.sources.tables import local_frame


def test_rows_are_sorted_by_precomputed_feature_signs(spark):
    values = [float("nan"), 2.0, None, -0.0, float("inf"), -3.0, 0.0, float("-inf")]
    rows = [
        (row_id, *fields)
        for row_id, fields in enumerate(
            product(["DoS", "Benign"], values, values, [1, 0])
        )
    ]
    df = local_frame(
        spark, rows, "row_id long, category string, x float, y double, proto_6 tinyint"
    )
    sorted_df = Examples(df).learning_rows(VALIDATION_FOLD)

    expected_df = df.orderBy(
        "category", array(*map(signum, ["proto_6", "x", "y"])), "row_id"
    )
    assert [row.row_id for row in sorted_df.collect()] == [
        row.row_id for row in expected_df.collect()
    ]
    (sort_node,) = [
        line
        for line in sorted_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .split("\n")
        if "Sort [" in line
    ]
    assert "(" not in sort_node
