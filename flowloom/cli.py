"""Command-line interface with one subcommand per job. Arguments are derived from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from flowloom.errors import InputError
from flowloom.models.recipe import TrainingConfig
from flowloom.plans import (
    ablation,
    audits,
    exploration,
    features,
    incremental,
    loading,
    own_columns,
    preprocessing,
    results,
    study,
    training,
    triage,
    verification,
)
from flowloom.plans.reports import Reports
from flowloom.queries import run_query
from flowloom.session import build_session
from flowloom.sources.tables import write_table
from flowloom.sources.workspace import scratch_scope
from flowloom.streaming import ingest, monitors, scoring, widening

JOBS: dict[str, Callable[..., Reports]] = {
    "inventory": loading.take_inventory,
    "count": loading.count_captures,
    "validate": loading.validate,
    "ingest": loading.ingest,
    "update": incremental.update_store,
    "explore": exploration.explore,
    "duplicates": exploration.find_duplicates,
    "audit-leakage": audits.audit_leakage,
    "audit-protocol": audits.audit_protocol,
    "audit-anomalies": audits.audit_anomalies,
    "audit-redundancy": features.audit_redundancy,
    "audit-drift": features.audit_drift,
    "ablate-header-length": ablation.ablate_header_length,
    "ablate-suspects": ablation.ablate_suspects,
    "sample": preprocessing.draw_sample,
    "fit-scaler": preprocessing.fit_scaler,
    "encode-protocols": preprocessing.encode_protocols,
    "preprocess": preprocessing.preprocess,
    "split-captures": preprocessing.split_captures,
    "preprocess-as-headed": own_columns.preprocess_as_headed,
    "verify": verification.verify,
    "encode": training.encode,
    "pilot": training.run_pilot,
    "train": training.train_baselines,
    "train-on-flows": training.train_on_flows,
    "save-forest": training.save_forest,
    "score-test": training.score_test_split,
    "evaluate-unseen": triage.evaluate_unseen_captures,
    "save-triage-model": triage.save_triage_model,
    "triage": triage.triage,
    "compare": results.compare_predictions,
    "report": results.report_cross_validation,
    "study": study.run_study,
    "watch-captures": ingest.watch_captures,
    "watch-all-cells": widening.watch_all_cells,
    "watch-counts": monitors.monitor_hourly_counts,
    "watch-statistics": monitors.monitor_statistics,
    "watch-quality": monitors.monitor_quality,
    "watch-predictions": monitors.monitor_predictions,
    "prepare-arrivals": scoring.prepare_arrivals,
    "classify-arrivals": scoring.classify_arrivals,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its reports. Returns exit code 0 on success or 2 for invalid input."""
    args = vars(_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    max_rows = args.pop("show")
    reports_dir = args.pop("save_reports")
    if "recipe" in inspect.signature(job).parameters:
        args["recipe"] = TrainingConfig(
            **{
                name: args.pop(name)
                for name in inspect.signature(TrainingConfig).parameters
            }
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowloom").setLevel(logging.INFO)
    spark = build_session(args.pop("master"))
    try:
        with scratch_scope(spark):
            for name, report in job(spark, **args).items():
                print(f"\n{name}")
                (
                    write_table(report, reports_dir, name) if reports_dir else report
                ).show(max_rows, truncate=False)
    except InputError as error:
        print(f"flowloom: {error}", file=sys.stderr)
        return 2
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowloom", description="Study labelled network-flow captures on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows shown of each report",
        )
        subparser.add_argument(
            "--save-reports",
            metavar="DIR",
            help="also write every report whole, as Parquet",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is TrainingConfig:
        for config_parameter in inspect.signature(TrainingConfig).parameters.values():
            _add_argument(parser, config_parameter)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)r",
        )
