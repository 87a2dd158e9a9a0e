"""Tests that written splits and the schema-evolving table preserve every capture column under its original header."""

import csv

from flowloom.plans.own_columns import preprocess_as_headed
from flowloom.schema import SPLIT_NAMES
from flowloom.streaming.widening import watch_all_cells
from tests.support import assert_rows, write_files

# Synthetic data: headers that collide by case or with derived columns, text in numeric columns, and a malformed line.
FIRST_BATCH_FILES = {
    "DoS_train.pcap.csv": (
        'Header_Length,Protocol Type,IAT,Rate,category,Proto_6\n1,6,-5,1,x,9\n1,6.2,2,2,x,9\n1,tcp,4,3,x,9\n"open\n'
    )
}
SECOND_BATCH_FILES = {
    "Benign_train.pcap.csv": 'rate,IAT,file_path\n10,soon,"a, ""b"""\n30,NA,007\n'
}


def test_splits_preserve_all_columns_under_original_headers(spark, tmp_path):
    output_dir = tmp_path / "splits"
    write_files(output_dir, {"train/part-of-a-stopped-run.csv": "IAT\n1\n"})
    reports = preprocess_as_headed(
        spark,
        write_files(tmp_path / "landing", FIRST_BATCH_FILES | SECOND_BATCH_FILES),
        str(output_dir),
    )

    null_scaling_stats = (None,) * 4
    assert_rows(
        reports["columns"],
        [
            ("IAT", "scaled", 5, 2, 0, 2.0, 2.0, -1.0, 1.0, None),
            ("Rate", "scaled", 5, 2, 0, 2.0, 1.0, -1.0, 1.0, None),
            ("rate", "scaled", 5, 3, 0, 20.0, 10.0, -1.0, 1.0, None),
            ("file_path", "text", 5, 3, 1, *null_scaling_stats, None),
            ("category", "label", 5, 0, 5, *null_scaling_stats, None),
            ("attack_type", "label", 5, 0, 5, *null_scaling_stats, None),
            ("Proto_6", "indicator", 5, 0, 0, *null_scaling_stats, 2),
        ],
    )
    assert_rows(
        reports["quarantine"], [("DoS_train.pcap.csv", 5, "open_quote", '"open')]
    )
    part_files = [
        path for name in SPLIT_NAMES for path in (output_dir / name).glob("*.csv")
    ]
    tables = [list(csv.reader(path.read_text().splitlines())) for path in part_files]
    headers = ["IAT", "Rate", "file_path", "rate", "category", "attack_type", "Proto_6"]
    assert all(table[0] == headers for table in tables)
    assert {row[2] for table in tables for row in table[1:]} == {"", "007", 'a, "b"'}


def test_incremental_load_adds_columns_without_rereading_earlier_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", FIRST_BATCH_FILES)
    store_dir = str(tmp_path / "store")
    watch_all_cells(spark, landing_dir, store_dir)
    write_files(
        tmp_path / "landing",
        dict.fromkeys(FIRST_BATCH_FILES, "never read\n1\n") | SECOND_BATCH_FILES,
    )
    reports = watch_all_cells(spark, landing_dir, store_dir, max_batches=1)

    assert_rows(
        reports["columns"].filter("load_no = 1"), [("rate", 1), ("file_path", 1)]
    )
    assert (reports["flows"].count(), reports["quarantine"].count()) == (5, 1)
    assert_rows(
        reports["cells"].filter("column_name IN ('Rate', 'rate', 'file_path')"),
        [
            ("DoS", "Rate", 3, 0, 0, 1.0, 3.0, None),
            ("DoS", "rate", 0, 0, 3, None, None, None),
            ("DoS", "file_path", 0, 0, 3, None, None, None),
            ("Benign", "Rate", 0, 0, 2, None, None, None),
            ("Benign", "rate", 2, 0, 0, 10.0, 30.0, None),
            ("Benign", "file_path", 1, 1, 0, 7.0, 7.0, 'a, "b"'),
        ],
    )
