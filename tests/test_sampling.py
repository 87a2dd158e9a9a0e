"""Samples, splits and folds have exact sizes, are unbiased, and do not depend on input order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit

from flowloom.errors import InputError
from flowloom.operators import sampling
from tests.support import final_plan, collect_rows

CLASS_COUNTS = {"DDoS": 6001, "Benign": 2500, "DoS": 1489, "Recon": 3, "Spoofing": 1}
TOTAL_ROWS = sum(CLASS_COUNTS.values())


@pytest.fixture(scope="module")
def rows(spark):
    ends = [
        sum(list(CLASS_COUNTS.values())[: index + 1])
        for index in range(len(CLASS_COUNTS))
    ]
    cases = " ".join(
        f"WHEN id < {end} THEN '{name}'"
        for name, end in zip(CLASS_COUNTS, ends, strict=True)
    )
    return spark.range(TOTAL_ROWS).selectExpr(
        "id AS flow_id", f"CASE {cases} END AS category"
    )


def test_allocation_uses_largest_remainder_and_breaks_ties_by_name():
    assert sampling.allocate_proportionally({"a": 5, "b": 3, "c": 2}, 7) == {
        "a": 4,
        "b": 2,
        "c": 1,
    }
    assert sampling.allocate_proportionally({"DoS": 1, "DDoS": 1, "MQTT": 1}, 1) == {
        "DoS": 0,
        "DDoS": 1,
        "MQTT": 0,
    }
    assert sampling.allocate_proportionally({"a": 0}, 0) == {"a": 0}


def test_train_val_test_split_is_stratified_with_exact_sizes(rows):
    counts = Counter(
        collect_rows(sampling.with_split(rows).select("split_name", "category"))
    )
    n_train, n_val = (
        sum(counts[split, name] for name in CLASS_COUNTS) for split in ("train", "val")
    )
    assert (n_train, n_val, counts.total()) == (
        TOTAL_ROWS * 7 // 10,
        (TOTAL_ROWS - n_train) // 2,
        TOTAL_ROWS,
    )
    for name, size in CLASS_COUNTS.items():
        assert abs(counts["train", name] - size * n_train / TOTAL_ROWS) < 1
        assert (
            abs(
                counts["val", name]
                - (size - counts["train", name]) * n_val / (TOTAL_ROWS - n_train)
            )
            < 1
        )


def test_split_is_deterministic_for_same_seed_and_keys(rows):
    baseline = sorted(collect_rows(sampling.with_split(rows)))
    reordered_df = (
        rows.repartition(5)
        .sortWithinPartitions(desc("flow_id"))
        .withColumn("rate", lit(1.0))
    )
    assert (
        sorted(collect_rows(sampling.with_split(reordered_df).drop("rate"))) == baseline
    )
    assert sorted(collect_rows(sampling.with_split(rows, seed=1))) != baseline


def test_folds_are_independent_of_histogram_pass_count(rows, monkeypatch):
    baseline = sorted(collect_rows(sampling.with_folds(rows)))
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    assert sorted(collect_rows(sampling.with_folds(rows))) == baseline


def test_folds_are_balanced_overall_and_per_category(rows, caplog):
    counts = Counter(
        collect_rows(sampling.with_folds(rows).select("category", "fold_no"))
    )
    assert [
        sum(counts[name, fold] for name in CLASS_COUNTS) for fold in range(1, 6)
    ] == [1999, 1999, 1999, 1999, 1998]
    for name in CLASS_COUNTS:
        fold_sizes = [counts[name, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert "'Recon' has only 3 rows" in caplog.text


@pytest.mark.parametrize("draw", [sampling.uniform_sample, sampling.stratified_sample])
def test_samples_have_exact_size_and_uniform_coverage(rows, draw):
    sample_df = draw(rows, 2000)
    decile_counts = Counter(
        flow_id * 10 // TOTAL_ROWS
        for flow_id in {row.flow_id for row in sample_df.collect()}
    )
    assert decile_counts.total() == 2000
    assert all(
        abs(decile_counts[decile] - 200) < 4 * math.sqrt(200) for decile in range(10)
    )
    assert sample_df.columns == rows.columns
    assert [draw(sample_df, size).count() for size in (0, 77, 5000)] == [0, 77, 2000]
    assert draw(rows.limit(0), 10).count() == 0


def test_split_assignment_avoids_shuffle_and_sort(rows):
    plan = final_plan(sampling.with_split(rows))
    assert "Exchange" not in plan and "Sort" not in plan


def test_rejects_duplicate_keys_and_null_labels(rows):
    with pytest.raises(InputError, match="not unique"):
        sampling.with_holdout(rows.withColumn("flow_id", lit(1)))
    with pytest.raises(InputError, match="without a category"):
        sampling.with_holdout(rows.replace("Recon", None))
