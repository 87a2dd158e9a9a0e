"""Tests for reading capture folders from disk. File contents are synthetic, and some are deliberately malformed."""

import csv
import io
import math
import random

import pytest
from pyspark.sql.functions import col, concat, lit

from flowloom.errors import InputError
from flowloom.functions import cells
from flowloom.functions.labels import with_labels
from flowloom.plans import loading
from flowloom.sources import folders
from flowloom.sources.captures import open_captures
from flowloom.sources.flows import open_flows
from flowloom.sources.tables import local_frame
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    write_files,
    write_landing_folder,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory, odd_dir):
    return write_landing_folder(
        tmp_path_factory.mktemp("captures") / "DoS lab 50%+", odd_dir
    )


def test_labels_use_first_matching_category_and_are_case_sensitive(spark):
    expected = [
        ("MQTT-DDoS-Connect_train.pcap.csv", "MQTT", "MQTT-DDoS-Connect"),
        ("Net-DDoS_train.pcap.csv", "DDoS", "Net-DDoS"),
        ("DoS_then_Benign_train.pcap.csv", "Benign", "DoS_then_Benign"),
        ("ddos_train.pcap.csv_2_train.pcap.csv", "Unknown", "ddos_2"),
    ]
    assert_rows(
        with_labels(
            local_frame(spark, [row[:1] for row in expected], "source_file string")
        ),
        expected,
    )


def test_field_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    expected = []
    for _ in range(300):
        values = [
            "".join(rng.choices('ab ,"é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(values)
        expected.append((line.getvalue(), values, len(values)))
    expected.append(('"' + 'x,""' * 50_000 + '",1', ['x,"' * 50_000, "1"], 2))
    line = col("line")
    lines_df = local_frame(spark, [row[:1] for row in expected], "line string")
    assert_rows(
        lines_df.select(line, cells.parse_header(line), cells.count_fields(line)),
        expected,
    )


def test_numeric_parsing_accepts_only_decimal_notation_and_infinity(spark):
    valid = {
        "6": 6.0,
        "+6.": 6.0,
        "-.5e1": -5.0,
        '" 2 "': 2.0,
        "INF": math.inf,
        "-infinity": -math.inf,
    }
    invalid = dict.fromkeys(
        ["64d", "1f", "0x1p3", "nan", "NAN", "1_000", "1e", ".", "١", "1\t", "NA", ""]
    )
    line = concat(lit("1,"), "cell")
    df = local_frame(spark, [(cell,) for cell in valid | invalid], "cell string")
    parsed_df = df.select(
        "cell", cells.parse_numeric_fields(line)[1], cells.parse_number_at(line, lit(1))
    )
    assert_rows(
        parsed_df, [(cell, value, value) for cell, value in (valid | invalid).items()]
    )


def test_folder_input_matches_sql_over_capture_lines_table(
    spark, landing, odd_dir, tmp_path
):
    assert_matches_sql(
        loading.count_captures(spark, landing)["label_counts"],
        "load_and_count",
        odd_dir,
    )
    assert_matches_sql(
        loading.ingest(spark, landing, str(tmp_path))["flows"],
        "ingest_captures",
        odd_dir,
    )
    reports = loading.validate(spark, landing)
    assert_matches_sql(reports["columns"], "validate_captures", odd_dir)
    assert_matches_sql(reports["header_sets"], "header_set_check", odd_dir)
    assert_matches_sql(reports["faulty_lines"], "malformed_capture_lines", odd_dir)
    assert reports["totals"].first().missing_cells == sum(
        row.missing_cells for row in reports["columns"].collect()
    )
    assert (
        reports["rejected_lines"].count()
        == reports["faulty_lines"].filter("rejected").count()
        > 0
    )


def test_folder_inventory_includes_empty_files(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "LISTING_PAGE", 5)
    landing_dir = write_landing_folder(
        tmp_path, odd_dir, lambda path: not path.startswith("unlisted")
    )
    assert_matches_sql(
        loading.take_inventory(spark, landing_dir)["inventory"],
        "capture_inventory",
        odd_dir,
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "".join(f"{line_no}\r\n" for line_no in range(1, 5001))
    landing_dir = write_files(
        tmp_path, {"a_train.pcap.csv": text, "b_train.pcap.csv": "﻿1\n2"}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    captures = open_captures(session, landing_dir)
    assert captures.lines.count() == 5002 and captures.splits.count() > 20
    assert_rows(captures.headers.select("names"), [(["1"],), (["1"],)])
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    assert captures.body().filter("string(line_no) = line_text").count() == 5000


def test_missing_folder_or_no_captures_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        loading.count_captures(spark, str(tmp_path / "nowhere"))
    with pytest.raises(InputError, match=r"No \*_train.pcap.csv file"):
        loading.count_captures(
            spark, write_files(tmp_path, {"notes.txt": "a,b\n1,2\n"})
        )


def test_ingest_quarantines_malformed_lines_reports_losses_and_replaces_outputs(
    spark, tmp_path
):
    capture = 'IAT,Note,Rate\n1,x,err\n"2\n1,2,3,4\n5\n'
    landing_dir = write_files(tmp_path / "in", {"DoS_train.pcap.csv": capture})
    output_dir = str(tmp_path / "out")
    reports = loading.ingest(spark, landing_dir, output_dir)
    assert_rows(
        reports["flows"].select("line_no", "iat", "rate"),
        [(2, 1.0, None), (5, 5.0, None)],
    )
    assert_rows(
        reports["quarantine"].drop("file_path"),
        [(3, "open_quote", '"2'), (4, "too_many_cells", "1,2,3,4")],
    )
    assert_rows(reports["losses"], [("DoS_train.pcap.csv", 1, ["Rate"], ["Note"])])

    write_files(tmp_path / "in", {"DoS_train.pcap.csv": "IAT\n9\n"})
    rerun_reports = loading.ingest(spark, landing_dir, output_dir)
    assert_rows(rerun_reports["flows"].select("iat"), [(9.0,)])
    assert rerun_reports["quarantine"].isEmpty()

    write_files(tmp_path / "in", {"DoS_train.pcap.csv": "IAT,AVG,Note\n9,8,x\n"})
    all_columns_reports = loading.ingest(
        spark, landing_dir, output_dir, all_columns=True
    )
    assert all_columns_reports["flows"].columns[5:] == ["iat", "AVG"]
    assert all_columns_reports["losses"].first().ignored_columns == ["Note"]


def test_open_flows_infers_numeric_columns_and_assigns_increasing_ids(spark, tmp_path):
    contents = {
        "b_train.pcap.csv": "Tot sum.x,IAT,Note\n3,30,ok\n",
        "a_train.pcap.csv": "IAT,category\n10,1\n20,2\n",
    }
    df = open_flows(spark, write_files(tmp_path, contents))
    assert df.columns == [
        "flow_id",
        "source_file",
        "category",
        "attack_type",
        "iat",
        "Tot sum.x",
    ]
    assert collect_rows(df.orderBy("flow_id").select("iat", "`Tot sum.x`")) == [
        (10.0, None),
        (20.0, None),
        (30.0, 3.0),
    ]
    assert df.select("flow_id").distinct().count() == 3
