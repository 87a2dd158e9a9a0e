"""Sources, sinks and query execution helpers shared by all streaming jobs.

Each job keeps its offsets and state in ``<output_dir>/checkpoint``. When restarted with the same
``output_dir``, it resumes from the checkpoint without losing or duplicating rows.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowloom.sources.batches import BatchedTables
from flowloom.sources.files import escape_glob
from flowloom.sources.tables import open_table, table_path

# Streaming defaults, applied unless the session overrides them. RocksDB keeps state off the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# By default Spark silently skips a new file that was last modified a week before the newest one.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
COMPACT_AFTER_BATCHES = 16

_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = 10_000
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new Parquet files, as a stream."""
    parent, separator, name = escape_glob(source).rstrip("/").rpartition("/")
    # Spark only streams from directories and globs; braces turn a single file name into a glob.
    pattern = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(open_table(spark, source).schema).options(
        **ANY_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def deduplicate_stream(df: DataFrame, keys: Sequence[str] = ("flow_id",)) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Duplicates can arrive arbitrarily late, so there is no watermark; the state holds only the keys.
    Spark's streaming deduplication has no map-side step and would send all copies of a hot key to
    one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    # ``mapInArrow`` does not support column names with dots.
    renamed_df = df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    renamed_keys = [renamed_df.columns[df.columns.index(key)] for key in keys]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(renamed_keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return (
        renamed_df.mapInArrow(deduplicate_batches, renamed_df.schema)
        .toDF(*df.columns)
        .dropDuplicates(list(keys))
    )


def append_rows(
    df: DataFrame, output_dir: str, table_name: str, follow: bool
) -> DataFrame:
    """Append a stream to the named Parquet table through Spark's exactly-once file sink; return the table."""
    path = table_path(output_dir, table_name)
    _run_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        output_dir,
        follow,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    follow: bool,
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must tolerate a replay of the last one."""
    _run_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        follow,
    )


class KeyedTable:
    """A stored table that holds the latest row for each key, fed by an aggregation in update mode.

    A batch writes only the rows that changed. Every ``COMPACT_AFTER_BATCHES`` batches they are
    compacted into one snapshot, so a reader never sees more versions of a key than that.
    """

    def __init__(self, spark: SparkSession, table_dir: str, keys: Sequence[str]):
        self._tables = BatchedTables(spark, table_dir)
        self._keys = keys

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Upsert the changed rows of a micro-batch."""
        if self._tables.is_repeat(batch_no):
            # The batch is being replayed after a restart. It must still run so that Spark commits its state.
            updates_df.write.format("noop").mode("append").save()
        elif len(self._tables.batches()) < COMPACT_AFTER_BATCHES:
            self._tables.commit(batch_no, {"rows": updates_df})
        else:
            versions_df = updates_df.withColumn("batch_no", lit(batch_no)).unionByName(
                self._tables.read("rows")
            )
            self._tables.commit(
                batch_no, {"rows": self._latest(versions_df)}, supersede=True
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Safe to call while the stream is running."""
        return self._latest(self._tables.read("rows"))

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return (
            self._tables.read("rows")
            .filter(col("batch_no") == batch_no)
            .drop("batch_no")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("batch_no"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", "batch_no")
        )


@contextmanager
def running(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, follow: bool
) -> Iterator[StreamingQuery]:
    """Start a query and stop it on exit. Without ``follow``, it terminates after processing the available data."""
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    with _QUERY_START_LOCK, _stream_defaults(spark):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        yield query
    finally:
        query.stop()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, follow: bool
) -> None:
    """Process the available data and stop, or with ``follow`` run until the query is stopped."""
    with running(spark, writer, output_dir, follow) as query:
        query.awaitTermination()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    defaults = dict(STREAM_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition has its own state store, so Spark's default of 200 only adds overhead locally.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
