"""Each CSV split is verified using its own header. The test files are synthetic and intentionally invalid."""

from flowloom.plans.verification import verify
from tests.support import assert_rows, collect_rows, write_files

CLEAN_CSV = "IAT,Rate,category,attack_type,Proto_6\n1,2,DoS,a,1\n"
CLEAN_SUMMARY = (1, 5, 1, 1, 0, 0, "PASS", "PASS", 1, 0)


def write_and_verify_splits(
    spark, split_dir, train=CLEAN_CSV, val=CLEAN_CSV, test=CLEAN_CSV
):
    return verify(
        spark,
        write_files(split_dir, {"train.csv": train, "val.csv": val, "test.csv": test}),
    )


def test_header_mismatches_do_not_affect_valid_split(spark, tmp_path):
    val_csv = "Rate,IAT,Header_Length,category,attack_type,Proto_6\n1,2,3,DoS,a,0\n"
    reports = write_and_verify_splits(
        spark, tmp_path, val=val_csv, test="IAT,Rate,category,attack_type\n1,2,DoS,a\n"
    )
    assert_rows(
        reports["summary"],
        [
            ("train", *CLEAN_SUMMARY),
            ("val", 1, 6, 1, 1, 0, 0, "PASS", "FAIL", 1, 0),
            ("test", 1, 4, 1, 1, 0, 0, "PASS", "PASS", 0, 0),
        ],
    )
    assert_rows(
        reports["findings"],
        [
            ("val", "adds_columns", ["header_length"]),
            (
                "val",
                "other_order",
                ["rate", "iat", "header_length", "category", "attack_type", "Proto_6"],
            ),
            ("test", "lacks_columns", ["Proto_6"]),
        ],
    )
    assert reports["missing_cells"].isEmpty()
    assert_rows(
        reports["indicators"].select("split_name", "status"),
        [("train", "PASS"), ("val", "PASS")],
    )


def test_empty_splits_are_reported(spark, tmp_path, caplog):
    reports = write_and_verify_splits(
        spark, tmp_path, val=CLEAN_CSV.splitlines()[0], test=""
    )
    assert_rows(
        reports["summary"].select("split_name", "row_count", "column_count"),
        [("train", 1, 5), ("val", 0, 5), ("test", 0, 0)],
    )
    assert {("val", "no_rows"), ("test", "no_rows")} <= {
        row[:2] for row in collect_rows(reports["findings"])
    }
    assert "Split 'val': no rows" in caplog.text


def test_non_numeric_value_is_reported_as_text_not_missing(spark, tmp_path):
    reports = write_and_verify_splits(
        spark, tmp_path, val=CLEAN_CSV.replace("1,2", "1,err")
    )
    assert ("val", *CLEAN_SUMMARY) in collect_rows(reports["summary"])
    assert_rows(reports["findings"], [("val", "holds_text", ["rate"])])


def test_missing_label_column_is_flagged_without_breaking_reports(spark, tmp_path):
    reports = write_and_verify_splits(spark, tmp_path, *["IAT,category\n1,DoS\n"] * 3)
    assert ("train", "lacks_labels", ["attack_type"]) in collect_rows(
        reports["findings"]
    )
    assert ("train", 1, 2, 1, 0, 0, 0, "PASS", "PASS", 0, 0) in collect_rows(
        reports["summary"]
    )
    assert [report.count() for report in reports.values()] == [3, 3, 6, 0, 6, 0, 3, 2]


def test_reports_all_values_and_counts_for_non_binary_indicator(spark, tmp_path):
    train_csv = CLEAN_CSV + "".join(f"1,2,DoS,a,{i}.5\n" for i in range(1000))
    result = (
        write_and_verify_splits(spark, tmp_path, train_csv)["indicators"]
        .filter("split_name = 'train'")
        .first()
    )
    assert (len(result.found_values), result.one_rows, result.bad_rows) == (
        1001,
        1,
        1000,
    )
    assert result.found_values == sorted([1.0, *(i + 0.5 for i in range(1000))])
