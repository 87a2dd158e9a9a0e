"""Small cases with hand-computed expected values, so that they cannot share a bug with the SQL statements."""

import math

import pytest

from flowloom.plans import audits, exploration, results, verification
from flowloom.sources.tables import local_frame, write_table
from tests.support import assert_rows


@pytest.fixture
def folder_with(spark, tmp_path):
    def write(table, schema, rows):
        write_table(local_frame(spark, rows, schema), str(tmp_path), table)
        return str(tmp_path)

    return write


@pytest.fixture
def scores(folder_with):
    schema = "training_id long, epoch_no int, row_id long, true_category string, scores array<float>"
    return lambda rows: folder_with("epoch_scores", schema, rows)


@pytest.fixture
def predictions(folder_with):
    ground_truth = {
        1: ("syn", "DoS"),
        2: ("syn", "DoS"),
        3: ("syn", "DoS"),
        4: ("idle", "Benign"),
    }
    rf_predictions = [
        (1, "DoS"),
        (1, "DoS"),
        (2, "Recon"),
        (3, "Benign"),
        (4, "Benign"),
    ]
    sgd_predictions = [(1, "DoS"), (2, "DoS"), (3, "Benign"), (4, None)]
    rows = [
        (7, model, row_id, *ground_truth[row_id], predicted)
        for model, model_predictions in {
            "RF (Single)": rf_predictions,
            "SGD (Single)": sgd_predictions,
        }.items()
        for row_id, predicted in model_predictions
    ]
    label_schema = "attack_type string, true_category string, predicted_category string"
    return folder_with(
        "predictions",
        f"run_id long, model_name string, row_id long, {label_schema}",
        rows,
    )


def test_early_stopping_triggers_after_three_epochs_without_improvement(spark, scores):
    benign_scores = {
        1: [0.25, 0.5, 0.5, 0.25, 0.125, 1.0],
        2: [0.25, 0.125, 0.125, 1.0],
    }
    input_dir = scores(
        (training_id, epoch_no, 1, "Benign", [score, 0.75, 0, 0, 0, 0])
        for training_id, curve in benign_scores.items()
        for epoch_no, score in enumerate(curve, start=1)
    )
    expected = [(1, 5, True, 2, math.log(2), 0.0), (2, 4, False, 4, 0.0, 1.0)]
    assert_rows(results.early_stopping_epochs(spark, input_dir), expected)


def test_epoch_metrics_handle_ties_zero_scores_and_invalid_rows(spark, scores):
    input_dir = scores(
        [
            (1, 1, 1, "Benign", [0.5, 0.5, 0, 0, 0, 0]),
            (1, 1, 2, "DDoS", [0.5, 0.5, 0, 0, 0, 0]),
            (1, 1, 3, "DDoS", [0, 0, 1, 0, 0, 0]),
            (1, 1, 4, "Unknown", [1, 0, 0, 0, 0, 0]),
            (1, 1, 5, "Benign", [1, 0]),
        ]
    )
    expected_f1 = [
        (1, 1, "Benign", 1, 2, 1, 2 / 3),
        (1, 1, "DDoS", 2, 0, 0, 0.0),
        (1, 1, "DoS", 0, 1, 0, 0.0),
    ]
    assert_rows(results.epoch_f1_scores(spark, input_dir), expected_f1)
    assert_rows(
        results.epoch_loss_curve(spark, input_dir),
        [(1, 1, 3, (2 * math.log(2) + math.log(1e7)) / 3, 1 / 3)],
    )


def test_binned_label_information_is_one_for_category_and_half_for_file(
    spark, folder_with
):
    rows = [
        (n, f"{'Benign' if n < 100 else 'DoS'}{n % 2}", float(n**3), float(n % 7))
        for n in range(200)
    ]
    input_dir = folder_with(
        "flows", "flow_id long, source_file string, rate double, number double", rows
    )
    assert_rows(
        audits.binned_label_information(spark, input_dir), [("rate", 50, 0.5, 1.0)]
    )


def test_paired_comparison_uses_only_rows_predicted_by_both_models(spark, predictions):
    expected = [(7, "RF (Single)", "SGD (Single)", 3, 1, 0, 1, 1, -1 / 3)]
    assert_rows(results.paired_model_comparison(spark, predictions), expected)


def test_recall_and_top_misclassification_per_attack_type(spark, predictions):
    expected = [
        (7, "RF", "syn", 3, 1, 1 / 3, 1, "Benign"),
        (7, "RF", "idle", 1, 1, 1.0, 0, None),
        (7, "SGD", "syn", 3, 2, 2 / 3, 1, "Benign"),
    ]
    assert_rows(results.recall_by_attack_type(spark, predictions), expected)


def test_confusion_matrix_is_square_and_zero_filled(spark, predictions):
    labels = ["Benign", "DoS", "Recon"]
    nonzero = {("Benign", "Benign"): (1, 1.0)} | {
        ("DoS", pred): (1, 1 / 3) for pred in labels
    }
    rf_df = (
        results.confusion_counts(spark, predictions)
        .filter("model_name LIKE 'RF%'")
        .drop("run_id", "model_name")
    )
    assert_rows(
        rf_df,
        [
            (true, pred, *nonzero.get((true, pred), (0, 0.0)))
            for true in labels
            for pred in labels
        ],
    )


def test_finds_duplicate_flows_with_conflicting_labels(spark, folder_with):
    rows = [
        (1, "DoS-a", 0.0),
        (2, "DoS-a", -0.0),
        (3, "Benign", 0.0),
        (4, "Recon", None),
        (5, "MQTT", math.nan),
        (6, "DoS-a", 1.0),
        (7, "DoS-b", 1.0),
    ]
    input_dir = folder_with(
        "flows", "flow_id long, source_file string, rate double", rows
    )
    expected = [
        (1, 3, 2, ["Benign", "DoS"], "DoS", 1),
        (4, 2, 2, ["MQTT", "Recon"], "MQTT", 1),
    ]
    assert_rows(exploration.conflicting_label_duplicates(spark, input_dir), expected)


def test_finds_held_out_rows_duplicated_in_train_split(spark, folder_with):
    train = [("train", "DoS", 1.0), ("train", "DoS", 1.0), ("train", "Benign", None)]
    held_out = [("val", "DoS", value) for value in (1.0, 1.0, math.nan, 2.0)] + [
        ("test", "DoS", 2.0)
    ]
    input_dir = folder_with(
        "prepared_flows",
        "split_name string, category string, rate float",
        train + held_out,
    )
    expected = [("val", "DoS", 4, 3, 2, 75.0), ("test", "DoS", 1, 0, 0, 0.0)]
    assert_rows(verification.cross_split_duplicates(spark, input_dir), expected)


def test_models_are_ranked_by_mean_fold_score_then_name(spark, folder_with):
    f1_by_model = {
        "SGD (CV Fold 1)": 0.7,
        "RF (CV Fold 1)": 0.6,
        "RF (CV Fold 2)": 0.8,
        "RF (CV Fold 3)": math.nan,
        "RF (Single)": 0.9,
        "LSTM (Single)": 1.0,
    }
    schema = "experiment_id long, model_name string, macro_f1 double"
    input_dir = folder_with(
        "model_results",
        schema,
        [(1, *model_score) for model_score in f1_by_model.items()],
    )
    expected = [
        (1, "RF", 2, 0.7, math.sqrt(0.02), 0.6, 0.9, 1),
        (1, "SGD", 1, 0.7, None, 0.7, None, 2),
    ]
    assert_rows(results.cv_model_ranking(spark, input_dir), expected)
