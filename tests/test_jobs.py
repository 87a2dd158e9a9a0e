"""Tests for batch job outputs and reports. The capture contents are synthetic."""

import json

import numpy as np
import pandas as pd
import pytest

from flowloom import cli
from flowloom.operators.experiments import REPORT_HEADING
from flowloom.plans import audits, exploration, results, verification
from flowloom.sources.tables import read_table, table_path
from tests.support import (
    assert_rows,
    read_csv_output,
    read_pandas,
    collect_rows,
    write_files,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    benign_csv = "Header_Length,Protocol Type,IAT,Number,Tot sum\n" + "".join(
        f"{n},6,{n - 2},5,{n}\n" for n in range(30)
    )
    dos_csv = "Number,IAT,Protocol Type,Header_Length,Tot sum\n" + "".join(
        f"9,1,16.5,{100 + n},0\n" for n in range(10)
    )
    contents = {"Benign_train.pcap.csv": benign_csv, "DoS_train.pcap.csv": dos_csv}
    return write_files(tmp_path_factory.mktemp("landing"), contents)


def test_explore_writes_one_row_per_category_for_inferred_columns(
    spark, landing, tmp_path
):
    reports = exploration.explore(spark, landing, str(tmp_path))
    stats_pdf = read_csv_output(tmp_path / "descriptive_statistics").set_index(
        "category"
    )
    assert stats_pdf.shape == (2, 5 * 4)
    assert stats_pdf.loc[
        "Benign", ["Tot sum_mean", "iat_min", "number_std"]
    ].tolist() == [14.5, -2, 0]
    assert collect_rows(reports["class_shares"])[0] == (
        "category",
        "Benign",
        30,
        75.0,
        1,
    )
    assert {row.feature for row in reports["short_view"].collect()} == {
        "header_length",
        "iat",
    }


def test_leakage_audit_reports_missing_features_without_failing(
    spark, landing, tmp_path
):
    reports = audits.audit_leakage(spark, landing)
    assert_rows(reports["summary"], [("number", 2, 2, 2, 1.0, 1.0)])
    assert reports["absent_features"].count() == 5
    all_missing_reports = audits.audit_leakage(
        spark, write_files(tmp_path, {"DoS_train.pcap.csv": "IAT\n1\n"})
    )
    assert [report.count() for report in all_missing_reports.values()] == [0, 0, 0, 6]


def test_protocol_audit_on_capture_folder(spark, landing):
    reports = audits.audit_protocol(spark, landing)
    assert_rows(reports["summary"], [(40, 0, 2, 30, 10, 75.0, 25.0, 0.5)])
    assert_rows(reports["frequent_values"], [(1, 6.0, 30, 75.0), (2, 16.5, 10, 25.0)])
    assert_rows(reports["fractional_clusters"], [(16, 1, 10, 100.0, 0.5)])


def test_anomaly_audit_on_capture_folder(spark, landing, tmp_path):
    reports = audits.audit_anomalies(spark, landing, str(tmp_path))
    top_rows_pdf = read_csv_output(tmp_path / "top_header_length")
    assert list(top_rows_pdf.header_length) == [*range(109, 99, -1), *range(29, 19, -1)]
    assert {"Tot sum", "source_file", "attack_type"} <= set(top_rows_pdf.columns)
    assert reports["extreme_flows"].count() == 20
    assert_rows(
        reports["header_order"].select("status", "found_name"),
        [("ok", None), ("order_mismatch", "Number")],
    )
    assert (
        reports["file_percentiles"]
        .where("feature = 'header_length' AND p50 = 104.5")
        .count()
        == 1
    )


def test_verify_warns_on_invalid_split_files_without_failing(spark, tmp_path, caplog):
    header = "Header_Length,Tot size,category,attack_type,Proto_6\n"
    bodies = {
        "train.csv": "1,,DoS,a,0.5\n2,3,DoS,b,1\n",
        "val.csv": "1,nan,DoS,a,0\n",
        "test.csv": "1,inf,DoS,a,1\n",
    }
    reports = verification.verify(
        spark,
        write_files(tmp_path, {name: header + body for name, body in bodies.items()}),
    )
    assert ("train", 2, 5, 1, 2, 1, 1, "WARNING", "FAIL", 1, 1) in collect_rows(
        reports["summary"]
    )
    assert "Split 'train': 1 missing cells, 1 bad indicator cells" in caplog.text
    assert_rows(
        reports["missing_cells"], [("train", "tot_size", 1), ("val", "tot_size", 1)]
    )
    assert ("train", "Proto_6", [0.5, 1.0], 1, 1, "FAIL") in collect_rows(
        reports["indicators"]
    )
    assert reports["columns"].count() == 3 * 5


def test_comparison_csv_with_display_headers_renders_as_markdown_table(spark, tmp_path):
    fold_scores = {
        "Model": ["RF (CV Fold 1)", "RF (CV Fold 2)", "RF (Single)"],
        "Recon F1": [0.5, 0.7, 0.0],
    }
    pd.DataFrame(fold_scores).to_csv(tmp_path / "comparison.csv", index=False)
    results.report_cross_validation(
        spark, str(tmp_path / "comparison.csv"), str(tmp_path)
    )
    (part_file,) = (tmp_path / "markdown").glob("part-*")
    table_lines = [
        line
        for line in part_file.read_text(encoding="utf-8").splitlines()
        if line.startswith("|")
    ]
    assert len(table_lines) == 20 and tuple(table_lines[:2]) == REPORT_HEADING
    assert table_lines[2].startswith("| SGD | Benign |")
    assert (
        table_lines[10]
        == "| RF | **Recon** | nan ± nan | nan ± nan | 0.6000 ± 0.1414 |"
    )


def test_cv_report_from_comparison_output_matches_direct_summary(
    spark, data_dir, tmp_path
):
    results.compare_predictions(
        spark, table_path(data_dir, "predictions"), str(tmp_path)
    )
    report_df = results.report_cross_validation(
        spark, str(tmp_path / "model_comparison"), str(tmp_path)
    )["lines"]
    expected_df = results.cv_summary_from_predictions(spark, data_dir).where(
        "category = 'DoS'"
    )
    assert_rows(
        report_df.where("category = 'DoS' AND fold_rows > 0").drop(
            "line_no", "report_line"
        ),
        collect_rows(expected_df),
    )


def test_cli_runs_job_and_reports_invalid_input(spark, landing, tmp_path, capsys):
    argv = [
        "sample",
        landing,
        str(tmp_path),
        "8",
        "--stratified",
        "--save-reports",
        str(tmp_path / "reports"),
    ]
    assert cli.main(argv) == 0
    assert "|Benign  |6 " in capsys.readouterr().out
    assert len(read_pandas(str(tmp_path), "sample")) == 8
    assert read_pandas(str(tmp_path / "reports"), "sizes").row_count.sum() == 8
    assert cli.main(["count", str(tmp_path / "nowhere")]) == 2
    assert "does not exist" in capsys.readouterr().err
    assert cli.main(["verify", str(tmp_path / "nowhere.parquet")]) == 2
    assert "no Parquet data" in capsys.readouterr().err


def test_named_queries_run_on_an_ingested_table(spark, landing, tmp_path, capsys):
    assert cli.main(["ingest", landing, str(tmp_path), "--show", "0"]) == 0
    assert (
        cli.main(
            [
                "query",
                "top_header_rows_per_file",
                str(tmp_path),
                "--save-reports",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(read_pandas(str(tmp_path), "top_header_rows_per_file")) == 20 + 10
    assert cli.main(["query", "nothing", str(tmp_path)]) == 2
    assert "choose from aggregate_cv_results" in capsys.readouterr().err
