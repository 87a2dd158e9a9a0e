"""Tests that correlations do not depend on the rank join strategy and that low-cardinality data is not exploded."""

import numpy as np
import pandas as pd
import pytest

from flowloom.operators import correlation
from flowloom.sources.tables import local_frame

FEATURES = ["absent", "fine", "flag", "graded", "tied"]


@pytest.fixture(scope="module")
def flows(spark):
    rng = np.random.default_rng(0)
    edge_cases = [None, float("nan"), float("inf"), float("-inf"), -0.0]

    def make_features(base):
        values = [
            base,
            float(base > rng.normal()),
            round(base + rng.normal(), 1),
            max(base + rng.normal(), 0.0),
        ]
        return [
            None,
            *[
                (
                    edge_cases[rng.integers(len(edge_cases))]
                    if rng.random() < 0.2
                    else value
                )
                for value in values
            ],
        ]

    rows = [(flow_id, *make_features(rng.normal())) for flow_id in range(400)] + [
        (400, *[None] * len(FEATURES))
    ]
    return local_frame(
        spark, rows, "flow_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    )


def test_low_cardinality_features_are_not_exploded_and_regrouped(flows):
    plan = (
        correlation.pairwise_correlations(flows, FEATURES)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "posexplode" not in plan and "collect_list" not in plan


@pytest.mark.parametrize("broadcast_values", [0, 100, 10_000])
def test_correlations_match_pandas_for_any_broadcast_threshold(
    flows, monkeypatch, broadcast_values
):
    monkeypatch.setattr(correlation, "BROADCAST_VALUES", broadcast_values)
    pdf = flows.toPandas()[FEATURES].astype(float).replace([np.inf, -np.inf], np.nan)
    not_null = pdf.notna().astype(int)
    expected = {
        "pair_rows": not_null.T @ not_null,
        "linear_corr": pdf.corr(),
        "rank_corr": pdf.rank().corr(),
    }

    actual = correlation.pairwise_correlations(flows, FEATURES).toPandas()
    pairs = pd.MultiIndex.from_frame(actual[["feature_a", "feature_b"]])
    assert len(set(pairs)) == len(actual) == 10
    for name, matrix in expected.items():
        np.testing.assert_allclose(
            actual[name], [matrix.at[pair] for pair in pairs], atol=1e-12
        )
