"""Summaries of saved model comparisons: the cross-validation report and the model ranking."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from flowloom.functions.labels import base_model, evaluation_suffix, is_fold
from flowloom.functions.numbers import finite_or_null, is_finite, sample_std
from flowloom.schema import BASE_MODELS, CLASS_METRICS, metric_column

# Report layout: categories in display order, minority categories shown in bold, and the table header.
REPORT_CATEGORIES = ("Benign", "Spoofing", "Recon", "MQTT", "DoS", "DDoS")
BOLD_CATEGORIES = ("Spoofing", "Recon")
REPORT_HEADING = (
    "| Model | Class | Precision (Mean ± Std) | Recall (Mean ± Std) | F1 (Mean ± Std) |",
    "| :--- | :--- | :--- | :--- | :--- |",
)


def cross_validation_report(results: DataFrame) -> DataFrame:
    """Report each metric's mean and standard deviation across folds, per experiment, model and category.

    Each result row is expanded to all 18 report lines of its experiment but only contributes to those of its own
    model. This keeps the lines of models without folds and needs only a single aggregation.
    """
    stack_args = ", ".join(
        f"'{model}', '{category}', {line_no}, "
        + ", ".join(metric_column(category, metric) for metric in CLASS_METRICS)
        for line_no, (model, category) in enumerate(
            product(BASE_MODELS, REPORT_CATEGORIES), start=1
        )
    )
    line_keys = ["base_model", "category", "line_no"]
    stacked = results.withColumn("fold_of", when(is_fold(), base_model())).selectExpr(
        "experiment_id",
        "fold_of",
        f"stack({len(BASE_MODELS) * len(REPORT_CATEGORIES)}, {stack_args}) AS ({', '.join([*line_keys, *CLASS_METRICS])})",
    )
    matches_model = col("fold_of") == col("base_model")
    masked = stacked.withColumns(
        {
            metric: when(matches_model, finite_or_null(col(metric)))
            for metric in CLASS_METRICS
        }
    )
    agg_exprs = [
        agg_expr
        for metric in CLASS_METRICS
        for agg_expr in (
            avg(metric).alias(f"{metric}_mean"),
            sample_std(col(metric)).alias(f"{metric}_std"),
        )
    ]
    summary = masked.groupBy("experiment_id", *line_keys).agg(
        count_if(matches_model).alias("fold_rows"), *agg_exprs
    )
    return summary.withColumn("report_line", _format_report_line())


def markdown_tables(report: DataFrame) -> DataFrame:
    """Render each experiment's table header and 18 report lines as a single ``markdown`` string."""
    lines = sort_array(collect_list(struct("line_no", "report_line")))["report_line"]
    return report.groupBy("experiment_id").agg(
        concat_ws("\n", lit(list(REPORT_HEADING)), lines).alias("markdown")
    )


def model_ranking(results: DataFrame) -> DataFrame:
    """Rank each experiment's models by mean macro F1 across folds, and include their single-split score."""
    score = col("macro_f1")
    is_single_split = col("model_name") == concat(
        base_model(), lit(evaluation_suffix(0))
    )
    scores = results.filter(is_finite(score)).select(
        "experiment_id",
        base_model().alias("base_model"),
        when(is_fold(), score).alias("fold_f1"),
        when(is_single_split, score).alias("single_f1"),
    )
    model_stats = scores.groupBy("experiment_id", "base_model").agg(
        count("fold_f1").alias("fold_rows"),
        avg("fold_f1").alias("cv_mean"),
        sample_std(col("fold_f1")).alias("cv_std"),
        F.min("fold_f1").alias("cv_worst"),
        avg("single_f1").alias("single_f1"),
    )
    # Round so that means differing only by floating-point summation order are treated as ties.
    rank_window = Window.partitionBy("experiment_id").orderBy(
        F.round("cv_mean", 9).desc(), "base_model"
    )
    return model_stats.filter("fold_rows > 0").withColumn(
        "rank_no", row_number().over(rank_window)
    )


def _format_report_line() -> Column:
    def format_metric(name: str) -> Column:
        return expr(f"coalesce(format_number({name}, '0.0000'), 'nan')")

    category = col("category")
    category_label = when(
        category.isin(*BOLD_CATEGORIES), concat(lit("**"), category, lit("**"))
    ).otherwise(category)
    formatted_metrics = [
        concat_ws(
            " ± ", format_metric(f"{metric}_mean"), format_metric(f"{metric}_std")
        )
        for metric in CLASS_METRICS
    ]
    return concat(
        lit("| "),
        concat_ws(" | ", "base_model", category_label, *formatted_metrics),
        lit(" |"),
    )
