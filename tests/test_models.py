"""Tests that the baseline models learn, report consistent metrics and are free of data leakage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flowloom.errors import InputError
from flowloom.plans import ablation
from flowloom.schema import FEATURES
from flowloom.sources.tables import local_frame, table_path
from tests.support import read_pandas, write_files


def macro_f1(predictions: pd.DataFrame) -> float:
    y_true = predictions.category
    y_pred = predictions.predicted_category
    class_masks = [(y_true == label, y_pred == label) for label in y_true.unique()]
    return float(
        np.mean(
            [
                2 * (actual & pred).sum() / (actual.sum() + pred.sum())
                for actual, pred in class_masks
            ]
        )
    )


def read_split(data_dir: str, split_name: str) -> pd.DataFrame:
    prepared_pdf = read_pandas(data_dir, "prepared_flows")
    return prepared_pdf[prepared_pdf.split_name == split_name]


@pytest.fixture(scope="module")
def clouds(spark):
    """Return two overlapping Gaussian clusters with imbalanced class sizes."""
    rng = np.random.default_rng(0)
    labels = ["DoS"] * 3000 + ["Benign"] * 1000
    rows = [
        (row_id, label, *rng.normal(1.5 * (label == "DoS"), 1, 2).tolist())
        for row_id, label in enumerate(labels)
    ]
    return local_frame(spark, rows, "row_id long, category string, x float, y float")


def test_header_length_ablation(spark, data_dir):
    reports = ablation.ablate_header_length(spark, table_path(data_dir, "flows"))
    metrics_pdf = reports["per_category"].toPandas()
    assert metrics_pdf.test_rows.sum() == np.ceil(metrics_pdf.row_count.sum() / 5)
    assert ((metrics_pdf.test_rows - metrics_pdf.row_count / 5).abs() <= 1).all()
    assert (
        min(
            np.average(
                metrics_pdf[["f1_with", "f1_without"]],
                weights=metrics_pdf.test_rows,
                axis=0,
            )
        )
        >= 0.85
    )
    assert list(metrics_pdf.f1_delta) == list(
        metrics_pdf.f1_with - metrics_pdf.f1_without
    )
    assert reports["averages"].where("accuracy > 0.85").count() == 2
    assert reports["header_length_rank"].count() == 1


def test_ablation_requires_header_length_column(spark, tmp_path):
    with pytest.raises(InputError, match="no header length"):
        ablation.ablate_header_length(
            spark, write_files(tmp_path, {"DoS_train.pcap.csv": "IAT\n1\n"})
        )


def test_feature_importances_favor_timing_features(spark, data_dir):
    ranked_pdf = (
        ablation.forest_feature_importance(spark, data_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    importances = ranked_pdf.set_index("feature").importance
    assert (
        sorted(importances.index) == sorted(FEATURES)
        and importances.is_monotonic_decreasing
    )
    assert importances.sum() == pytest.approx(1) and importances["app_smtp"] == 0
    assert importances[["duration", "rate", "src_rate", "iat"]].sum() >= 0.2
    assert importances[["ece_share", "cwr_share", "net_igmp"]].max() < 0.01


def test_suspect_feature_ablation(spark, data_dir):
    metrics_pdf = ablation.suspect_feature_ablation(spark, data_dir).toPandas()
    assert sorted(metrics_pdf.groupby("dropped").input_count.first()) == [
        55,
        *[60] * 6,
        61,
    ]
    baseline = metrics_pdf[metrics_pdf.dropped == "none"].set_index("category").class_f1
    assert list(metrics_pdf.f1_delta) == list(
        metrics_pdf.class_f1 - metrics_pdf.category.map(baseline)
    )
    for _, group in metrics_pdf.groupby("dropped"):
        assert np.average(group.class_f1, weights=group.val_rows) >= 0.85
