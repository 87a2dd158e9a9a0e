"""Tests that overwriting an output archives the previous version. File contents are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from flowloom.sources.files import SUPERSEDED_DIR
from flowloom.sources.tables import read_csv, write_csv, write_table
from tests.support import assert_rows, read_pandas, write_files


def read_superseded_ids(output_dir):
    return sorted(
        sorted(read_pandas(str(version), "ids").id)
        for version in (output_dir / SUPERSEDED_DIR).iterdir()
    )


@pytest.mark.parametrize("name", ["out", "g[1] 50%+"])
def test_overwrite_archives_every_previous_table_version(spark, tmp_path, name):
    output_dir = tmp_path / name
    write_table(spark.range(1), str(output_dir), "ids")
    assert not (output_dir / SUPERSEDED_DIR).exists()
    write_table(spark.range(2), str(output_dir), "ids")
    assert_rows(write_table(spark.range(5, 6), str(output_dir), "ids"), [(5,)])
    assert read_superseded_ids(output_dir) == [[0], [0, 1]]


def test_existing_user_folder_at_output_path_is_archived(spark, tmp_path):
    write_csv(
        spark.range(1), write_files(tmp_path, {"train/notes.txt": "mine"}), "train"
    )
    assert_rows(read_csv(spark, f"{tmp_path}/train"), [("0",)])
    assert [
        path.read_text()
        for path in tmp_path.glob(f"{SUPERSEDED_DIR}/*/train/notes.txt")
    ] == ["mine"]


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "ids")
    failing_df = spark.range(1).select(
        raise_error("stopped by the test").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        write_table(failing_df, str(tmp_path), "ids")
    assert read_superseded_ids(tmp_path) == [[0, 1]]
