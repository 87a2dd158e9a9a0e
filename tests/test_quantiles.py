"""Tests that exact percentiles match NumPy, regardless of the value distribution or the number of range splits."""

import math
from itertools import pairwise

import numpy as np
import pytest

from flowloom.operators import quantiles
from flowloom.sources.tables import local_frame

QUANTILE_PROBABILITIES = {
    "low": 0.0,
    "p01": 0.01,
    "p33": 1 / 3,
    "p50": 0.5,
    "p99": 0.99,
    "high": 1.0,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(0, 6, 3000),
        "both signs": rng.normal(0, 1, 3000),
        "one bucket": 1e9 + rng.random(3000),
        "neighbouring doubles": 1 + rng.integers(0, 40, 2000) * 2.0**-52,
        "nested clusters": np.concatenate(
            [1 + rng.random(2000) * 1e-11, 1 + rng.random(50) * 1e-3]
        ),
        "mostly one value": np.concatenate(
            [np.full(2000, 7.0), 7 + rng.normal(0, 1e-3, 1000)]
        ),
        "huge": rng.uniform(1e290, 1e308, 500) * rng.choice([-1, 1], 500),
        "tiny": rng.integers(-300, 300, 500) * 5e-324,
        "single": np.array([-2.5]),
    }


@pytest.mark.parametrize("sort_limit", [quantiles.SORT_LIMIT, 10])
def test_percentiles_match_numpy(spark, groups, monkeypatch, sort_limit):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", sort_limit)
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, -math.inf]
    ]
    df = local_frame(spark, [*rows, ("nothing", math.inf)], "name string, x double")
    actual = {
        row.name: row
        for row in quantiles.percentiles(
            df, ["x"], QUANTILE_PROBABILITIES, ["name"]
        ).collect()
    }
    for name, values in groups.items():
        row = actual[name]
        assert (row.value_count, row.missing_cells, row.infinite_cells) == (
            len(values),
            2,
            1,
        )
        expected = np.quantile(values, list(QUANTILE_PROBABILITIES.values()))
        np.testing.assert_allclose(
            [row[column] for column in QUANTILE_PROBABILITIES],
            expected,
            rtol=1e-13,
            atol=1e-323,
        )
    assert (actual["nothing"].value_count, actual["nothing"].p50) == (0, None)


def test_quantile_neighbours_are_exact_for_every_rank(spark, groups, monkeypatch):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 10)
    values = [
        *np.concatenate([group[:60] for group in groups.values()]).tolist(),
        math.inf,
        math.inf,
        -math.inf,
    ]
    df = local_frame(spark, [(value,) for value in values], "x double")
    midpoints = [(rank + 0.5) / (len(values) - 1) for rank in range(len(values) - 1)]
    neighbours = (
        quantiles.find_quantile_neighbours(df, ["x"], midpoints, count_infinite=True)
        .first()
        .neighbours
    )
    assert [(pair.below, pair.above) for pair in neighbours] == list(
        pairwise(sorted(values))
    )
