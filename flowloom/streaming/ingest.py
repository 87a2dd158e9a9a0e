"""Exactly-once streaming ingestion of capture files into a typed flow table."""

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowloom.functions.columns import count_matching_columns, feature_columns
from flowloom.functions.labels import base_name, category
from flowloom.plans.reports import Reports
from flowloom.sources.batches import BatchedTables
from flowloom.sources.captures import (
    FILES_PER_LOAD,
    Captures,
    LandingFolder,
    split_into_loads,
)
from flowloom.sources.flows import parsed_tables
from flowloom.sources.folders import is_hidden_capture, list_files, stream_captures
from flowloom.sources.tables import is_table, table_path
from flowloom.sources.workspace import materialize, output_folder, scratch_scope
from flowloom.streaming.runtime import (
    ANY_FILE_AGE,
    for_each_batch,
    read_stream,
    running,
)

POLL_SECONDS = 10
MAX_BATCHES = 256


def watch_captures(
    spark: SparkSession,
    source: str,
    output_dir: str,
    follow: bool = False,
    all_columns: bool = False,
    max_batches: int = MAX_BATCHES,
) -> Reports:
    """Append each new capture in a landing folder to a flow table, and quarantine its malformed lines.

    Files must appear atomically, e.g. by being moved into place. ``source`` may also be a Parquet table of
    capture lines, in which case all lines of a capture must arrive together. The flow table has the 45 standard
    features, or with ``all_columns`` every numeric column found in any file. It is compacted into a single
    batch whenever it reaches ``max_batches``.
    """
    tables = BatchedTables(spark, output_dir)
    ingest_new_captures(
        source,
        tables,
        partial(parsed_tables, all_columns=all_columns),
        follow,
        max_batches,
    )
    return Reports(
        captures=lambda: _summarize_ingested_captures(tables),
        flows=lambda: tables.read("flows"),
        quarantine=lambda: tables.read("quarantine"),
        losses=lambda: tables.read("losses"),
    )


def ingest_new_captures(
    source: str,
    tables: BatchedTables,
    parse: Callable[[Captures], dict[str, DataFrame]],
    follow: bool,
    max_batches: int,
) -> None:
    """Apply ``parse`` to each batch of new captures and commit the result to ``tables`` exactly once."""
    spark = tables.spark

    def write_batch(captures: Captures, files: DataFrame, batch_no: int) -> None:
        tables.append(batch_no, parse(captures) | {"files": files}, max_batches)

    def ingest_lines(lines: DataFrame, batch_no: int) -> None:
        if not tables.is_repeat(batch_no):
            captures = Captures.from_lines(lines)
            write_batch(captures, captures.headers.select("file_path"), batch_no)

    if is_table(source):
        for_each_batch(
            read_stream(spark, source, files_per_batch=None),
            ingest_lines,
            tables.folder,
            follow,
        )
    else:
        _stream_folder(LandingFolder(spark, source), tables, write_batch, follow)


def stream_capture_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Stream all captures and return the counts of stored rows, null cells and rejected lines per capture."""
    return watch_captures(
        spark, table_path(data_dir, "capture_lines"), output_folder(spark, output_dir)
    )["captures"]


def _stream_folder(
    landing: LandingFolder,
    tables: BatchedTables,
    write_batch: Callable[[Captures, DataFrame, int], None],
    follow: bool,
) -> None:
    """Ingest captures from Spark's file stream, polling between micro-batches for the hidden files it skips.

    Both write to the same tables under a lock, so replayed batches are detected by file path, not batch number.
    """
    spark = landing.spark
    write_lock = threading.Lock()

    def ingest_new_files(get_files: Callable[[], DataFrame]) -> None:
        with write_lock, scratch_scope(spark):
            new_files = get_files().select("file_path")
            if tables.batches():
                new_files = materialize(
                    new_files.join(tables.read("files"), "file_path", "left_anti")
                )
            if not (tables.batches() and new_files.isEmpty()):
                for files in split_into_loads(new_files):
                    write_batch(landing.only(files), files, tables.batches().stop)

    list_hidden_files = partial(list_files, spark, landing.path, is_hidden_capture)
    file_stream = stream_captures(
        spark, landing.path, maxFilesPerTrigger=FILES_PER_LOAD, **ANY_FILE_AGE
    )
    writer = file_stream.writeStream.foreachBatch(
        lambda files, _: ingest_new_files(lambda: files)
    )
    with running(
        spark,
        writer.trigger(processingTime=f"{POLL_SECONDS} seconds"),
        tables.folder,
        follow,
    ) as query:
        while follow and not query.awaitTermination(POLL_SECONDS):
            ingest_new_files(list_hidden_files)
        query.awaitTermination()
    if not follow:
        ingest_new_files(list_hidden_files)


def _summarize_ingested_captures(tables: BatchedTables) -> DataFrame:
    flows = tables.read("flows").drop("batch_no")
    null_cells = F.sum(
        count_matching_columns("isnull({0})", feature_columns(flows))
    ).alias("null_cells")
    stored_counts = flows.groupBy("file_path").agg(
        count("*").alias("stored_rows"), null_cells
    )
    rejected_counts = (
        tables.read("quarantine")
        .groupBy("file_path")
        .agg(count("*").alias("rejected_lines"))
    )
    files_with_header = tables.read("losses").withColumn("source_file", base_name())
    files = files_with_header.select("file_path", category().alias("category"))
    return (
        files.join(stored_counts, "file_path", "left")
        .join(rejected_counts, "file_path", "left")
        .fillna(0)
    )
