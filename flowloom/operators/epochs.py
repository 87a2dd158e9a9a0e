"""Learning curves computed from the class probabilities that a neural network logged after each epoch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    rint,
    row_number,
    size,
    when,
)

from flowloom.functions.columns import IS_FINITE
from flowloom.operators.joins import join_lookup
from flowloom.operators.metrics import class_report, confusion
from flowloom.operators.ordering import with_exclusive_prefix_sums
from flowloom.schema import BENIGN_CATEGORY, CATEGORIES, EARLY_STOPPING_PATIENCE
from flowloom.sources.workspace import materialize, stage_to_parquet

EPOCH_KEYS = ("training_id", "epoch_no")
MIN_SCORE = 1e-7
# Losses are summed in fixed point with this unit, so identical epochs tie regardless of summation order.
_LOSS_UNIT = 1e-16


def filter_valid_scores(epoch_scores: DataFrame) -> DataFrame:
    """Keep rows with a known label and one finite score per category; add ``predicted_category`` and ``true_score``."""
    categories = lit(list(CATEGORIES))
    all_finite = " AND ".join(
        IS_FINITE.format(f"get(scores, {index})") for index in range(len(CATEGORIES))
    )
    well_formed = epoch_scores.filter(
        col("true_category").isin(*CATEGORIES) & (size("scores") == len(CATEGORIES))
    )
    predicted_position = array_position("scores", array_max("scores")).cast("int")
    true_position = array_position(categories, col("true_category")).cast("int")
    return well_formed.filter(all_finite).withColumns(
        {
            "predicted_category": get(categories, predicted_position - 1),
            "true_score": get("scores", true_position - 1).cast("double"),
        }
    )


def f1_per_epoch(epoch_scores: DataFrame) -> DataFrame:
    """Compute counts and F1 per training run, epoch and category."""
    report = class_report(
        confusion(filter_valid_scores(epoch_scores), EPOCH_KEYS), EPOCH_KEYS
    )
    return report.drop("class_precision", "class_recall")


def loss_per_epoch(epoch_scores: DataFrame) -> DataFrame:
    """Compute mean cross-entropy ``loss`` and ``accuracy`` per training run and epoch."""
    clipped = least(greatest("true_score", lit(MIN_SCORE)), lit(1.0))
    loss_units = rint(-log(clipped) / _LOSS_UNIT).cast("long").cast("decimal(18,0)")
    return (
        filter_valid_scores(epoch_scores)
        .groupBy(*EPOCH_KEYS)
        .agg(
            count("*").alias("scored_rows"),
            (avg(loss_units).cast("double") * _LOSS_UNIT).alias("loss"),
            expr("count_if(predicted_category = true_category) / count(*)").alias(
                "accuracy"
            ),
        )
    )


def find_early_stopping_points(
    losses: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return each run's early stopping epoch and its best epoch up to that point, given ``loss_per_epoch`` output."""
    epoch_window = Window.partitionBy("training_id").orderBy("epoch_no")
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    step = col("step")
    improves = col("improves")
    patience_exhausted = col("exhausted")
    flagged = (
        losses.withColumn("step", row_number().over(epoch_window))
        .withColumn(
            "improves",
            coalesce(col("loss") < F.min("loss").over(preceding_window), lit(True)),
        )
        .withColumn(
            "exhausted",
            step - F.max(when(improves, step)).over(epoch_window) >= patience,
        )
        .withColumn(
            "after_stop",
            coalesce(bool_or(patience_exhausted).over(preceding_window), lit(False)),
        )
    )
    best_columns = {
        "best_epoch": "epoch_no",
        "best_loss": "loss",
        "best_accuracy": "accuracy",
    }
    return (
        flagged.filter("NOT after_stop")
        .groupBy("training_id")
        .agg(
            F.max("epoch_no").alias("stop_epoch"),
            bool_or(patience_exhausted).alias("stopped_early"),
            *[
                max_by(source, when(improves, step)).alias(name)
                for name, source in best_columns.items()
            ],
        )
    )


def best_epoch_scores(epoch_scores: DataFrame) -> DataFrame:
    """Return the valid scores of each training run's best epoch, as selected by early stopping."""
    losses = materialize(loss_per_epoch(epoch_scores))
    best_epochs = find_early_stopping_points(losses).selectExpr(
        "training_id", "best_epoch AS epoch_no"
    )
    best_epoch_counts = materialize(
        losses.join(best_epochs, list(EPOCH_KEYS)).select(*EPOCH_KEYS, "scored_rows")
    )
    return join_lookup(
        filter_valid_scores(epoch_scores), best_epoch_counts, EPOCH_KEYS, "scored_rows"
    ).drop("scored_rows")


def alert_curve(valid_scores: DataFrame) -> DataFrame:
    """Compute each epoch's ROC curve from valid scores. A row alerts if its Benign score is at most ``threshold``.

    Each distinct score is one point. Detection rate is null without attacks, false alarm rate is null without
    benign rows, and ``roc_auc`` gives ties half weight. Prefix sums are range-partitioned to handle skew when one
    training run holds most of the rows.
    """
    threshold = expr(f"get(scores, {CATEGORIES.index(BENIGN_CATEGORY)}) + 0F").alias(
        "threshold"
    )
    is_benign = col("true_category") == BENIGN_CATEGORY
    threshold_counts = valid_scores.groupBy(*EPOCH_KEYS, threshold).agg(
        count_if(~is_benign).alias("attacks"), count_if(is_benign).alias("benign")
    )
    sum_exprs = {
        "points_below": lit(1),
        "attacks_below": col("attacks"),
        "benign_below": col("benign"),
    }
    points = stage_to_parquet(
        with_exclusive_prefix_sums(
            threshold_counts, EPOCH_KEYS, ["threshold"], **sum_exprs
        ),
        "points",
    )
    totals = points.groupBy(*EPOCH_KEYS).agg(
        count("*").alias("all_points"),
        F.sum("attacks").alias("all_attacks"),
        F.sum("benign").alias("all_benign"),
        expr("sum(benign * (attacks_below + attacks / 2)) AS ordered_pairs"),
    )
    return join_lookup(
        points, materialize(totals), EPOCH_KEYS, "all_points"
    ).selectExpr(
        "training_id",
        "points_below + 1 AS point_no",
        "epoch_no",
        "threshold",
        "attacks_below + attacks AS detected_attacks",
        "benign_below + benign AS false_alarms",
        "try_divide(detected_attacks, all_attacks) AS detection_rate",
        "try_divide(false_alarms, all_benign) AS false_alarm_rate",
        "try_divide(ordered_pairs, double(all_attacks) * all_benign) AS roc_auc",
    )
