"""End-to-end study pipeline with resumable stages, from raw captures to the cross-validation report."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowloom.errors import InputError
from flowloom.models.recipe import DEFAULT_TRAINING_CONFIG, TrainingConfig
from flowloom.plans.loading import store_captures, validation_reports
from flowloom.plans.preprocessing import prepare_splits
from flowloom.plans.reports import Reports
from flowloom.plans.results import report_cross_validation
from flowloom.plans.training import train_baselines
from flowloom.plans.verification import verify
from flowloom.schema import DEFAULT_SEED
from flowloom.session import run_concurrently
from flowloom.sources.captures import open_captures
from flowloom.sources.comparisons import COMPARISON_OUTPUT
from flowloom.sources.files import read_json, write_json
from flowloom.sources.tables import local_frame, read_table, table_path
from flowloom.sources.workspace import output_folder

logger = logging.getLogger(__name__)

STAGES = ["validate", "preprocess", "verify", "train", "report"]


@dataclass(frozen=True)
class Study:
    """A five-stage pipeline in which each stage reads upstream output and writes to a subdirectory named after it.

    ``progress.json`` tracks the completed stages. Before a stage starts, it and all downstream stages
    are marked incomplete. It is marked complete once all its output is written, so an interrupted
    study reruns only the incomplete stages.
    """

    spark: SparkSession
    source: str
    study_dir: str
    seed: int = DEFAULT_SEED
    all_columns: bool = False
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG

    def finished(self) -> list[str]:
        """Return the completed stages. Raise ``InputError`` if the saved settings differ from this study's."""
        progress = read_json(self.spark, self._path("progress.json"))
        if progress and progress["settings"] != self._settings():
            raise InputError(
                f"{self.study_dir} holds a study with other settings: {progress['settings']}"
            )
        return progress["finished"] if progress else []

    def resume(self) -> None:
        """Run all incomplete stages."""
        for name in STAGES[len(self.finished()) :]:
            self.run_stage(name)

    def run_stage(self, name: str) -> None:
        """Run one stage, even if it has already completed, and invalidate all downstream stages."""
        if name not in STAGES:
            raise InputError(
                f"There is no stage {name!r}; choose from {', '.join(STAGES)}"
            )
        upstream_stages = STAGES[: STAGES.index(name)]
        if self.finished()[: len(upstream_stages)] != upstream_stages:
            raise InputError(
                f"The stage {name} needs the stage {upstream_stages[-1]} to have finished"
            )
        logger.info("Starting stage %s", name)
        self._record(upstream_stages)
        stage_fn = (
            self._validate,
            self._preprocess,
            self._verify,
            self._train,
            self._report,
        )[len(upstream_stages)]
        stage_fn(self._path(name))
        self._record([*upstream_stages, name])

    def scores(self) -> DataFrame:
        """Return each model's cross-validated F1 per category from a completed study."""
        split_summary = read_table(self.spark, self._path("verify/reports"), "summary")
        return read_table(self.spark, self._path("report/reports"), "lines").select(
            "base_model",
            "category",
            split_summary.agg(F.sum("row_count")).scalar().alias("data_rows"),
            split_summary.filter("split_name = 'train'")
            .select("row_count")
            .scalar()
            .alias("train_rows"),
            col("fold_rows").cast("int").alias("folds"),
            "f1_mean",
            "f1_std",
        )

    def _validate(self, output_dir: str) -> None:
        captures = open_captures(self.spark, self.source)
        run_validation = partial(validation_reports, captures, output_dir)
        run_concurrently(
            self.spark,
            [
                run_validation,
                partial(store_captures, captures, output_dir, self.all_columns),
            ],
        )

    def _preprocess(self, output_dir: str) -> None:
        prepare_splits(
            read_table(self.spark, self._path("validate"), "flows"),
            output_dir,
            self.seed,
        )

    def _verify(self, output_dir: str) -> None:
        verify(self.spark, self._path("preprocess"), output_dir)

    def _train(self, output_dir: str) -> None:
        train_baselines(
            self.spark, self._path("preprocess"), output_dir, self.seed, self.recipe
        )

    def _report(self, output_dir: str) -> None:
        report_cross_validation(
            self.spark, self._path(f"train/{COMPARISON_OUTPUT}"), output_dir
        ).saved(output_dir)

    def _record(self, finished: list[str]) -> None:
        write_json(
            self.spark,
            self._path("progress.json"),
            {"settings": self._settings(), "finished": finished},
        )

    def _settings(self) -> dict:
        load_settings = {
            "source": self.source.rstrip("/"),
            "seed": self.seed,
            "all_columns": self.all_columns,
        }
        return load_settings | asdict(self.recipe)

    def _path(self, name: str) -> str:
        return f"{self.study_dir}/{name}"


def run_study(
    spark: SparkSession,
    source: str,
    study_dir: str,
    seed: int = DEFAULT_SEED,
    stage: str = "",
    all_columns: bool = False,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Reports:
    """Run or resume the full study on raw captures, or run one stage: validate, preprocess, verify, train, report.

    Uses the 45 standard features by default, or every numeric column in the files if ``all_columns`` is set.
    """
    study = Study(spark, source, study_dir, seed, all_columns, recipe)
    if stage:
        study.run_stage(stage)
    else:
        study.resume()
    finished = study.finished()
    stage_statuses = [(name, name in finished) for name in STAGES]
    scores = {"scores": study.scores} if finished == STAGES else {}
    return Reports(
        **scores,
        progress=lambda: local_frame(
            spark, stage_statuses, "stage string, finished boolean"
        ),
    )


def captures_to_model_report(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    output_dir: str = "",
) -> DataFrame:
    """Run the full study on raw captures and return each baseline's cross-validated F1 per category."""
    source = table_path(data_dir, "capture_lines")
    return run_study(
        spark, source, output_folder(spark, output_dir), seed, recipe=recipe
    )["scores"]
