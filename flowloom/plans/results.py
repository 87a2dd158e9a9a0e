"""Model evaluation reports built from logged predictions, scores and result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from flowloom.operators import epochs, experiments, metrics
from flowloom.operators.metrics import EVALUATION
from flowloom.plans.reports import Reports
from flowloom.sources.comparisons import COMPARISON_OUTPUT, open_comparison
from flowloom.sources.files import archive_existing_output
from flowloom.sources.tables import open_table, read_table, table_path, write_csv
from flowloom.sources.workspace import materialize, output_folder


def report_cross_validation(
    spark: SparkSession, source: str, output_dir: str
) -> Reports:
    """Summarise the folds in a comparison CSV or table; write each experiment's Markdown table to ``markdown``."""
    report_lines = materialize(
        experiments.cross_validation_report(open_comparison(spark, source))
    )
    tables = experiments.markdown_tables(report_lines)
    sections = tables.select(
        format_string("## Experiment %d\n\n%s\n", "experiment_id", "markdown")
    )
    sections.write.text(archive_existing_output(spark, f"{output_dir}/markdown"))
    return Reports(lines=lambda: report_lines, markdown=lambda: tables)


def compare_predictions(spark: SparkSession, source: str, output_dir: str) -> Reports:
    """Build the model comparison from a Parquet table of predictions; write the CSV ``model_comparison``."""
    report = _build_class_report(open_table(spark, source))
    comparison = materialize(metrics.comparison(report, EVALUATION))
    write_csv(comparison, output_dir, COMPARISON_OUTPUT)
    return Reports(comparison=lambda: comparison, per_category=lambda: report)


def aggregate_cv_results(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the cross-fold mean and standard deviation of each model's per-category metrics, with Markdown rows."""
    source = table_path(data_dir, "model_results")
    return report_cross_validation(spark, source, output_folder(spark, output_dir))[
        "lines"
    ]


def cv_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's models by cross-validated macro F1 and include their single-split scores."""
    return experiments.model_ranking(read_table(spark, data_dir, "model_results"))


def model_comparison_table(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return one row per evaluation with its accuracy, averaged F1 and per-category metrics."""
    source = table_path(data_dir, "predictions")
    return compare_predictions(spark, source, output_folder(spark, output_dir))[
        "comparison"
    ]


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per evaluation and category."""
    return _build_class_report(read_table(spark, data_dir, "predictions"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix for each evaluation, including zero counts."""
    predictions = metrics.scored_once(read_table(spark, data_dir, "predictions"))
    return metrics.full_confusion(
        metrics.confusion(predictions, EVALUATION), EVALUATION
    )


def cv_summary_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-fold mean and standard deviation of each model's per-category metrics from predictions."""
    return metrics.fold_summary(
        _build_class_report(read_table(spark, data_dir, "predictions"))
    )


def recall_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attack types that a model misclassifies or predicts as benign, which category metrics hide."""
    return metrics.attack_type_recall(
        metrics.scored_once(read_table(spark, data_dir, "predictions"), "attack_type")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a run's models pairwise on rows that both scored, counting where both, one or neither is correct."""
    return metrics.paired_outcomes(read_table(spark, data_dir, "predictions"))


def epoch_f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category F1 for each logged epoch to track how rare classes are learned."""
    return epochs.f1_per_epoch(read_table(spark, data_dir, "epoch_scores"))


def epoch_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation loss and accuracy for each logged epoch, as input to early stopping."""
    return epochs.loss_per_epoch(read_table(spark, data_dir, "epoch_scores"))


def early_stopping_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stopping epoch and best epoch of each logged training run, using a patience of three."""
    return epochs.find_early_stopping_points(epoch_loss_curve(spark, data_dir))


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detected attacks and false positives per alert threshold at each training run's best epoch."""
    best_epoch_scores = epochs.best_epoch_scores(
        read_table(spark, data_dir, "epoch_scores")
    )
    return epochs.alert_curve(best_epoch_scores).withColumnRenamed(
        "epoch_no", "best_epoch"
    )


def _build_class_report(predictions: DataFrame) -> DataFrame:
    return metrics.class_report(
        metrics.confusion(metrics.scored_once(predictions), EVALUATION), EVALUATION
    )
