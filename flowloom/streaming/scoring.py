"""Streaming preprocessing and classification of incoming flows, using models fitted once on stored flows.

The fitted parameters are saved to the output directory before the stream starts and reloaded on
restart, so incoming rows never change them.
"""

from pyspark.sql import DataFrame, SparkSession

from flowloom.functions.columns import quoted
from flowloom.functions.labels import with_labels
from flowloom.models.examples import Examples
from flowloom.models.forest import ForestModel, fit_forest
from flowloom.models.recipe import DEFAULT_TRAINING_CONFIG, TrainingConfig
from flowloom.operators.preparation import Preparation
from flowloom.plans.reports import Reports
from flowloom.schema import DEFAULT_SEED
from flowloom.sources.files import exists
from flowloom.sources.flows import open_flows
from flowloom.sources.tables import table_path
from flowloom.sources.workspace import output_folder
from flowloom.streaming.runtime import append_rows, deduplicate_stream, read_stream


def prepare_arrivals(
    spark: SparkSession,
    source: str,
    stored_flows: str,
    output_dir: str,
    follow: bool = False,
) -> Reports:
    """Deduplicate and scale incoming flows, add the fitted protocol indicators and append to ``prepared.parquet``."""
    preparation = _load_or_fit_preparation(spark, stored_flows, output_dir)
    prepared_df = preparation.apply(
        with_labels(deduplicate_stream(read_stream(spark, source)))
    )
    output_df = append_rows(prepared_df, output_dir, "prepared", follow)
    return Reports(
        table=lambda: output_df,
        features=lambda: output_df.selectExpr(
            "flow_id", "proto_column", *map(quoted, preparation.features)
        ),
    )


def classify_arrivals(
    spark: SparkSession,
    source: str,
    stored_flows: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    follow: bool = False,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Reports:
    """Deduplicate incoming flows and append their predicted categories to ``predictions.parquet``."""
    preparation = _load_or_fit_preparation(spark, stored_flows, output_dir)
    if exists(spark, ForestModel.path_in(output_dir)):
        model = ForestModel.load(spark, output_dir)
    else:
        stored_df = preparation.apply(with_labels(open_flows(spark, stored_flows)))
        with Examples(stored_df, recipe=recipe, seed=seed) as examples:
            model = fit_forest(examples, seed=seed)
        model.save(spark, output_dir)
    classified_df = model.classify(
        preparation.apply(with_labels(deduplicate_stream(read_stream(spark, source))))
    )
    predictions_df = classified_df.select(
        "flow_id", "category", "predicted_category", "confidence"
    )
    output_df = append_rows(predictions_df, output_dir, "predictions", follow)
    return Reports(table=lambda: output_df)


def stream_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Preprocess the incoming flow stream with the scaling and protocol vocabulary fitted on the stored flows."""
    return prepare_arrivals(
        spark, *_source_paths(data_dir), output_folder(spark, output_dir)
    )["features"]


def stream_classify(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    output_dir: str = "",
) -> DataFrame:
    """Return each incoming flow's actual and predicted category, using a forest trained on the stored flows."""
    reports = classify_arrivals(
        spark,
        *_source_paths(data_dir),
        output_folder(spark, output_dir),
        seed,
        recipe=recipe
    )
    return reports["table"].drop("confidence")


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "incoming_flows"), table_path(data_dir, "flows")


def _load_or_fit_preparation(
    spark: SparkSession, stored_flows: str, output_dir: str
) -> Preparation:
    if not exists(spark, Preparation.path_in(output_dir)):
        Preparation.fit(open_flows(spark, stored_flows)).save(spark, output_dir)
    return Preparation.load(spark, output_dir)
