"""Random forest feature importance and feature ablation experiments."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from flowloom.errors import InputError
from flowloom.functions.columns import feature_columns, aliased_exprs
from flowloom.functions.labels import with_labels
from flowloom.models.evaluation import ablate
from flowloom.models.examples import Examples
from flowloom.models.forest import ABLATION_TREES, fit_forest
from flowloom.models.recipe import DEFAULT_TRAINING_CONFIG, TrainingConfig
from flowloom.operators import cleaning, metrics
from flowloom.operators.preparation import Scaler
from flowloom.operators.quantiles import QUARTILES, percentiles
from flowloom.operators.sampling import holdout_with_counts, uniform_sample
from flowloom.plans.reports import Reports
from flowloom.schema import CLASS_METRICS, DEFAULT_SEED, SUSPECT_FEATURES
from flowloom.session import run_concurrently
from flowloom.sources.flows import open_flows, read_flows
from flowloom.sources.splits import open_splits
from flowloom.sources.tables import local_frame, table_path
from flowloom.sources.workspace import output_folder, stage_to_parquet

NO_FEATURES_DROPPED = "none"


def ablate_header_length(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    sample_rows: int = 0,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    output_dir: str = "",
) -> Reports:
    """Compare random forests trained with and without header length on the same 80/20 split of raw flows.

    Uses all flows by default. Set ``sample_rows`` for a faster run on a uniform sample.
    """
    flows = open_flows(spark, source)
    if sample_rows:
        flows = stage_to_parquet(uniform_sample(flows, sample_rows, seed), "sample")
    variants = {NO_FEATURES_DROPPED: [], "header_length": ["header_length"]}
    train_df, test_df, category_counts = _prepare_scaled_holdout(flows, seed)
    models, report = ablate(train_df, test_df, variants, seed, recipe)
    agg_exprs = [
        *metrics.overall_scores(),
        *metrics.averages("precision"),
        *metrics.averages("recall"),
    ]
    return Reports(
        per_category=lambda: _compare_ablation_metrics(category_counts, report),
        averages=lambda: report.groupBy("dropped").agg(*agg_exprs),
        importances=lambda: models[NO_FEATURES_DROPPED].importances(spark),
        header_length_rank=lambda: models[NO_FEATURES_DROPPED]
        .importances(spark)
        .filter("feature = 'header_length'"),
    ).saved(output_dir)


def ablate_suspects(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Reports:
    """Retrain the random forest on prepared splits, dropping each suspect feature in turn and then all six."""
    splits_df = open_splits(spark, source, ["train", "val"])
    train_df = splits_df.filter("split_name = 'train'")
    val_df = splits_df.filter("split_name = 'val'")
    variants = {
        NO_FEATURES_DROPPED: [],
        **{name: [name] for name in SUSPECT_FEATURES},
        "all_six": SUSPECT_FEATURES,
    }
    models, report = ablate(train_df, val_df, variants, seed, recipe)
    input_counts = [
        (variant, len(model.input_names)) for variant, model in models.items()
    ]
    metrics_df = report.join(
        local_frame(spark, input_counts, "dropped string, input_count int"), "dropped"
    )
    baseline_f1 = when(col("dropped") == NO_FEATURES_DROPPED, col("class_f1"))
    return Reports(
        per_category=lambda: metrics_df.filter("true_rows > 0").select(
            "dropped",
            "category",
            "input_count",
            col("true_rows").alias("val_rows"),
            "class_f1",
            (
                col("class_f1")
                - F.max(baseline_f1).over(Window.partitionBy("category"))
            ).alias("f1_delta"),
        ),
        averages=lambda: report.groupBy("dropped").agg(*metrics.overall_scores()),
    )


def header_length_ablation(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    output_dir: str = "",
) -> DataFrame:
    """Return per-category metrics for random forests trained with and without header length."""
    source = table_path(data_dir, "flows")
    output_dir = output_folder(spark, output_dir)
    return ablate_header_length(
        spark, source, seed, recipe=recipe, output_dir=output_dir
    )["per_category"]


def suspect_feature_ablation(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Return per-category F1 and its change from the baseline when suspect features are dropped."""
    return ablate_suspects(spark, table_path(data_dir, "prepared_flows"), seed, recipe)[
        "per_category"
    ]


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Rank all features by importance in a random forest trained to predict the category."""
    train_df, _, _ = _prepare_scaled_holdout(read_flows(spark, data_dir), seed)
    with Examples(train_df, balanced=False, recipe=recipe, seed=seed) as examples:
        return fit_forest(examples, seed=seed, trees=ABLATION_TREES).importances(spark)


def _prepare_scaled_holdout(
    flows: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return cleaned train and test splits with all features scaled, plus row counts per category."""
    if "header_length" not in flows.columns:
        raise InputError(
            "The input has no header length column, so there is nothing to compare"
        )
    flows = cleaning.clip_iat(flows)
    (header_cap, scaler), (splits_df, category_counts) = run_concurrently(
        flows.sparkSession,
        [
            lambda: _fit_cap_and_scaler(flows),
            lambda: holdout_with_counts(with_labels(flows), seed),
        ],
    )
    log_header_df = cleaning.with_capped_header(splits_df, header_cap).withColumn(
        "header_length", col("header_log")
    )
    scaled_df = scaler.apply(
        log_header_df.drop("category_train_rows", "header_capped", "header_log")
    )
    return (
        scaled_df.filter("split_name = 'train'"),
        scaled_df.filter("split_name = 'test'"),
        category_counts,
    )


def _fit_cap_and_scaler(flows: DataFrame) -> tuple[float | None, Scaler]:
    """Fit the header length cap and a median/IQR scaler with a single percentile computation.

    Capping and the log transform are monotonic, so the transformed quartiles can be derived from the raw ones.
    """
    feature_cols = feature_columns(flows)
    cast_exprs = aliased_exprs(
        "float({0})", [name for name in feature_cols if name != "header_length"]
    )
    probabilities = {**QUARTILES, "cap": cleaning.HEADER_CAP_FRACTION}
    header_cap, scaler_params = None, {}
    for row in percentiles(
        flows.selectExpr("header_length", *cast_exprs), feature_cols, probabilities
    ).collect():
        quartiles = [row[name] or 0.0 for name in QUARTILES]
        if row.feature == "header_length":
            header_cap, quartiles = row.cap, [
                math.log1p(max(value, 0)) for value in quartiles
            ]
        q1, median, q3 = quartiles
        scaler_params[row.feature] = (median, q3 - q1 or 1.0)
    return header_cap, Scaler(scaler_params)


def _compare_ablation_metrics(
    category_counts: dict[str, int], report: DataFrame
) -> DataFrame:
    """Pivot both models' metrics to one row per category, zero-filling categories too small to have test rows."""
    variant_by_suffix = {"with": NO_FEATURES_DROPPED, "without": "header_length"}
    metric_exprs = [
        expr(f"max(if(dropped = '{variant}', class_{metric}, 0D)) AS {metric}_{suffix}")
        for suffix, variant in variant_by_suffix.items()
        for metric in CLASS_METRICS
    ]
    metrics_df = report.groupBy("category").agg(
        F.max("true_rows").alias("test_rows"), *metric_exprs
    )
    counts_df = local_frame(
        report.sparkSession, category_counts.items(), "category string, row_count long"
    )
    return (
        counts_df.join(metrics_df, "category", "left")
        .fillna(0)
        .withColumn("f1_delta", expr("f1_with - f1_without"))
    )
