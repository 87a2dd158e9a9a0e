"""Tests for drift, correlation and alert curves on inputs small enough to verify by hand."""

import math

from flowloom.operators import epochs
from flowloom.operators.correlation import pairwise_correlations
from flowloom.operators.drift import distribution_drift
from flowloom.sources.tables import local_frame
from tests.support import assert_rows


def test_drift_compares_finite_values_and_requires_both_samples(spark):
    schema = "category string, rate double"
    baseline = [("DoS", value) for value in (0.0, 1.0, 2.0, 3.0, math.nan)]
    incoming = [("DoS", value) for value in (-0.0, 3.0, 3.0, 9.0, math.inf, None)] + [
        ("Recon", -1.0)
    ]
    assert_rows(
        distribution_drift(
            local_frame(spark, baseline, schema),
            local_frame(spark, incoming, schema),
            ["rate"],
        ),
        [
            ("DoS", "rate", 5, 6, 4, 4, 3 / 4 - 1 / 4, 1),
            ("Recon", "rate", 0, 1, 0, 1, None, None),
            ("all", "rate", 5, 7, 4, 5, 3 / 4 - 2 / 5, 2),
        ],
    )


def test_correlations_use_pairwise_deletion_and_rank_each_column_once(spark):
    # ``far`` has a large offset, the squares of ``huge`` overflow, and ``step`` varies only where ``far`` is missing.
    rows = [
        (1, 1e12 + 1, 1e200, 5.0),
        (2, 1e12 + 2, 2e200, 5.0),
        (3, math.nan, 3e200, 7.0),
        (4, 1e12 + 3, 6e200, 5.0),
        (5, None, math.inf, None),
    ]
    flows_df = local_frame(
        spark, rows, "flow_id long, far double, huge double, step double"
    )
    assert_rows(
        pairwise_correlations(flows_df, ["step", "far", "huge"]),
        [
            ("far", "huge", 3, 5 / math.sqrt(2 * 14), 3 / math.sqrt(2 * 14 / 3)),
            ("far", "step", 3, None, None),
            ("huge", "step", 4, 0.0, 1 / math.sqrt(5 * 3)),
        ],
    )


def test_tied_scores_share_a_threshold_and_count_half_in_auc(spark):
    scored = [
        (1, "DoS", 0.0),
        (1, "Recon", -0.0),
        (1, "DoS", 0.5),
        (1, "Benign", 0.5),
        (1, "Benign", 1.0),
    ]
    rows = [
        (training_id, 1, label, [score])
        for training_id, label, score in [*scored, (2, "DoS", 0.25)]
    ]
    schema = "training_id long, epoch_no int, true_category string, scores array<float>"
    assert_rows(
        epochs.alert_curve(local_frame(spark, rows, schema)),
        [
            (1, 1, 1, 0.0, 2, 0, 2 / 3, 0.0, 5.5 / 6),
            (1, 2, 1, 0.5, 3, 1, 1.0, 0.5, 5.5 / 6),
            (1, 3, 1, 1.0, 3, 2, 1.0, 1.0, 5.5 / 6),
            (2, 1, 1, 0.25, 1, 0, 1.0, None, None),
        ],
    )
