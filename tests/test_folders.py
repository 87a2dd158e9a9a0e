"""Tests that capture folders are read completely, in place and without redundant scans. The files are synthetic."""

import os
from pathlib import Path

import pytest
from py4j.java_gateway import GatewayClient
from pyspark.sql.types import IntegralType

from flowloom.errors import InputError
from flowloom.plans import audits, incremental, loading
from flowloom.sources import captures, folders, workspace
from flowloom.sources.batches import BatchedTables
from flowloom.sources.files import walk
from flowloom.streaming import ingest
from tests.support import assert_rows, collect_rows, write_files

FILES_WITH_SPECIAL_NAMES = {
    "DoS_train.pcap.csv": "IAT\n1\n",
    "_DDoS_train.pcap.csv": "IAT\n2\n3\n",
    "_day1/Recon{a,b}_train.pcap.csv": "IAT\n4\n5\n",
    ".x/-y/.MQTT 5%_train.pcap.csv": "IAT\n6\n7\n",
}
EXPECTED_ROWS = [
    (path, float(cell))
    for path, text in FILES_WITH_SPECIAL_NAMES.items()
    for cell in text.split()[1:]
]


def run_and_load_flows(spark, job, landing_dir, output_dir, **options):
    reports = job(spark, landing_dir, output_dir, **options)
    return (
        reports["flows"]
        if "flows" in reports
        else incremental.FlowStore(spark, output_dir).flows()
    ), reports


def test_paths_with_hidden_names_or_glob_characters_are_counted_and_listed(
    spark, tmp_path
):
    landing_dir = write_files(tmp_path / "g[1]", FILES_WITH_SPECIAL_NAMES)
    assert ("total", "all", 7, 4) in collect_rows(
        loading.count_captures(spark, landing_dir)["label_counts"]
    )
    inventory_df = loading.take_inventory(spark, landing_dir)["inventory"]
    assert_rows(
        inventory_df.select("file_path", "data_rows"),
        zip(FILES_WITH_SPECIAL_NAMES, [1, 2, 2, 2], strict=True),
    )


@pytest.mark.parametrize(
    "job", [loading.ingest, incremental.update_store, ingest.watch_captures]
)
def test_all_loaders_read_captures_with_special_names(spark, tmp_path, job):
    flows_df, _ = run_and_load_flows(
        spark,
        job,
        write_files(tmp_path / "g[1]", FILES_WITH_SPECIAL_NAMES),
        str(tmp_path / "out[1]"),
    )
    assert_rows(flows_df.select("file_path", "iat"), EXPECTED_ROWS)


def test_unreadable_hidden_capture_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="_gone_train.pcap.csv cannot be read"):
        folders.scan_files(spark, str(tmp_path), ["_gone_train.pcap.csv"])


def test_count_and_protocol_audit_do_not_materialize_raw_lines(spark, tmp_path):
    lines = "".join(f"6,{os.urandom(500).hex()}\n" for _ in range(2000))
    landing_dir = write_files(
        tmp_path, {"DoS_train.pcap.csv": "Protocol Type,Payload\n" + lines}
    )
    checkpoint_dir = Path(workspace.get_app_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    assert (
        loading.count_captures(spark, landing_dir)["label_counts"].first().row_count
        == 2000
    )
    assert (
        audits.audit_protocol(spark, landing_dir)["summary"].first().whole_rows == 2000
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - existing_paths
            if path.is_file()
        )
        < len(lines) / 100
    )

    lookup_df, _ = captures.open_captures(spark, landing_dir).split_lookup
    assert all(isinstance(field.dataType, IntegralType) for field in lookup_df.schema)


def test_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    paths = [f"day{i % 100}/{i}.csv" for i in range(5000)]
    landing_dir = write_files(tmp_path, dict.fromkeys(paths, ""))
    calls = []
    send = GatewayClient.send_command
    monkeypatch.setattr(
        GatewayClient,
        "send_command",
        lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs),
    )
    assert sorted(path for path, _ in walk(spark, landing_dir)) == sorted(paths)
    assert len(calls) < len(paths) / 4


def test_backdated_delivery_does_not_rescan_loaded_files(spark, tmp_path, monkeypatch):
    landing_dir = write_files(
        tmp_path / "in", {"DoS_train.pcap.csv": "IAT\n" + "1\n" * 1000}
    )
    store_dir = str(tmp_path / "out")
    incremental.update_store(spark, landing_dir, store_dir)
    for path in ("Recon_train.pcap.csv", "stale/DoS_train.pcap.csv"):
        write_files(tmp_path / "in", {path: "IAT\n2\n"})
        os.utime(tmp_path / "in" / path, (1000, 1000))
    scans = []
    monkeypatch.setattr(
        captures,
        "scan_files",
        lambda *args: scans.append(folders.scan_files(*args)) or scans[-1],
    )
    summary_df = incremental.update_store(spark, landing_dir, store_dir)["captures"]
    assert [scan.count() for scan in scans] == [2]
    assert_rows(
        summary_df.select("category", "deliveries", "stored_rows"),
        [("DoS", 2, 1000), ("Recon", 1, 1)],
    )


@pytest.mark.parametrize("job", [incremental.update_store, ingest.watch_captures])
def test_schema_evolution_adds_new_columns_and_reports_ignored_columns(
    spark, tmp_path, job
):
    for name, text in {
        "a_train.pcap.csv": "Tot sum\n1\n",
        "b_train.pcap.csv": "AVG,Note,IAT\n2,x,3\n",
    }.items():
        landing_dir = write_files(tmp_path / "in", {name: text})
        flows_df, reports = run_and_load_flows(
            spark, job, landing_dir, str(tmp_path / "out"), all_columns=True
        )
    assert_rows(
        flows_df.select("Tot sum", "AVG", "iat"), [(1.0, None, None), (None, 2.0, 3.0)]
    )
    assert_rows(
        reports["losses"].filter("file_path LIKE 'b%'").select("ignored_columns"),
        [(["Note"],)],
    )


def test_streaming_table_is_compacted_without_reingesting_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for file_no in (0, 1, 2, 2):
        landing_dir = write_files(
            tmp_path / "in", {f"{file_no}_train.pcap.csv": f"IAT\n{file_no}\n"}
        )
        reports = ingest.watch_captures(spark, landing_dir, output_dir, max_batches=2)
    assert BatchedTables(spark, output_dir).batches() == range(2, 3)
    assert_rows(reports["flows"].select("iat"), [(0.0,), (1.0,), (2.0,)])
