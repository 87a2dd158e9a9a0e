"""Tests for the query plan properties that scalability depends on, and for checkpoint directory handling."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from flowloom.errors import InputError
from flowloom.functions.columns import string_array
from flowloom.functions.numbers import rounded_percent
from flowloom.operators import joins
from flowloom.operators.ordering import with_exclusive_prefix_sum
from flowloom.plans import audits
from flowloom.sources import workspace
from flowloom.sources.tables import local_frame
from flowloom.streaming.runtime import deduplicate_stream, read_stream
from tests.support import assert_rows, final_plan, collect_rows


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE shuffle partition coalescing disabled, to mimic partitioning on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_large_lookup_join_avoids_partition_skew_on_hot_key(unmerged, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = unmerged.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    joined_df = joins.join_lookup(
        skewed_df,
        workspace.materialize(skewed_df.groupBy("key").count()),
        ["key"],
        "count",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4_000
    assert "SortMergeJoin" in final_plan(joined_df)


def test_hot_key_broadcast_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_BYTES", 2500)
    broadcast_counts = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_counts.append(df.count()) or df
    )
    lookup_df = spark.range(100).selectExpr(
        "id", "id AS weight", "repeat('x', 1000) AS payload"
    )
    assert (
        joins.join_lookup(spark.range(100), lookup_df, ["id"], "weight").count() == 100
    )
    assert broadcast_counts == [2, 2]


def test_prefix_sums_carry_across_range_partitions(unmerged):
    df = unmerged.range(1000).selectExpr("id", "id % 2 AS parity")
    result_df = with_exclusive_prefix_sum(
        df, "before", col("id"), ["parity"], [desc("id")]
    )
    assert_rows(
        result_df, [(i, i % 2, sum(range(i + 2, 1000, 2))) for i in range(1000)]
    )


def test_stream_deduplicates_hot_key_before_shuffle(spark, tmp_path):
    spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS flow_id"
    ).write.parquet(f"{tmp_path}/in")
    writer = deduplicate_stream(
        read_stream(spark, f"{tmp_path}/in")
    ).writeStream.format("noop")
    query = (
        writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert query.lastProgress["sink"]["numOutputRows"] == 40_001
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_protocol_audit_reads_one_column_in_a_single_scan(
    spark, small_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        audits,
        "materialize",
        lambda df: plans.append(final_plan(df)) or df.checkpoint(),
    )
    reports = audits.audit_protocol(spark, f"{small_dir}/flows.parquet")
    plan = "".join([*plans, *map(final_plan, reports.values())])
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<protocol_type:double>"]


def test_top_rows_per_file_are_limited_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial",
        final_plan(audits.top_header_rows_per_file(spark, small_dir)),
    )


def test_string_array_preserves_special_characters(spark):
    literals = [
        "",
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "50\\%_",
        "new\nline",
        "病棟",
    ]
    assert collect_rows(spark.range(1).select(string_array(literals))) == [(literals,)]


def test_percentages_round_exact_ties_to_even(spark):
    cases = [
        (1, 800, 0.12),
        (3, 800, 0.38),
        (203, 20_000, 1.02),
        (1, 3, 33.33),
        (10**12, 3 * 10**12, 33.33),
    ]
    counts_df = local_frame(
        spark, [case[:2] for case in cases], "part long, whole long"
    )
    assert_rows(
        counts_df.select("*", rounded_percent(col("part"), col("whole"))), cases
    )


def test_scratch_scope_removes_only_its_own_directory(spark):
    outer_df = workspace.stage_to_parquet(spark.range(3), "kept")
    with workspace.scratch_scope(spark):
        scratch_file = Path(
            workspace.stage_to_parquet(spark.range(3), "passing")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists() and outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
