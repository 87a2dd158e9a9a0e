"""Incremental loading of the flow table, with support for redelivered and out-of-order captures."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros

from flowloom.functions.labels import base_name, category, is_capture
from flowloom.operators.joins import join_lookup
from flowloom.plans.reports import Reports
from flowloom.sources.batches import BatchedTables
from flowloom.sources.captures import (
    Captures,
    LandingFolder,
    split_into_loads,
    open_captures,
)
from flowloom.sources.flows import parsed_tables
from flowloom.sources.folders import list_files
from flowloom.sources.tables import read_table, table_path
from flowloom.sources.workspace import materialize, output_folder

_DELIVERY_KEYS = ["file_path", "modified_at"]


class FlowStore:
    """Incrementally loaded flow table that exposes the latest version of each capture.

    Deliveries with the same base name are versions of one capture. The latest version is chosen by
    ``modified_at``, with the greatest path as the tiebreaker. Each load commits its rows, quarantined
    lines and delivery ledger entries as one batch. The ledger determines which stored rows are
    visible, so a newer version supersedes an older one at commit time, and the cost of a load
    scales with its input files rather than with the size of the table.
    """

    def __init__(self, spark: SparkSession, folder: str, all_columns: bool = False):
        self._tables = BatchedTables(spark, folder)
        self._all_columns = all_columns

    def unseen(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed captures that are not yet in the ledger, keyed by ``file_path`` and ``modified_at``."""
        deliveries_df = (
            listing_df.filter(is_capture()).select(*_DELIVERY_KEYS).distinct()
        )
        return (
            deliveries_df.join(self.ledger(), _DELIVERY_KEYS, "left_anti")
            if self._tables.batches()
            else deliveries_df
        )

    def load(self, listing_df: DataFrame, captures: Captures | LandingFolder) -> None:
        """Record new deliveries in the ledger, reading and storing only those that are now the latest version."""
        committed_batches = self._tables.batches()
        new_deliveries_df = materialize(
            self.unseen(listing_df).withColumn("source_file", base_name())
        )
        if committed_batches and new_deliveries_df.isEmpty():
            return
        ledger = new_deliveries_df.withColumns(
            {"batch_no": lit(committed_batches.stop), "line_count": lit(0)}
        )
        if committed_batches:
            ledger = ledger.unionByName(self.ledger())
        latest_captures = captures.only(
            _get_latest_versions(ledger).filter(
                col("batch_no") == committed_batches.stop
            )
        )
        entries_df = new_deliveries_df.join(
            latest_captures.headers.select("file_path", "line_count"),
            "file_path",
            "left",
        ).fillna(0)
        self._tables.commit(
            committed_batches.stop,
            parsed_tables(latest_captures, self._all_columns) | {"ledger": entries_df},
        )

    def load_backlog(
        self, listing_df: DataFrame, captures: Captures, loads: int
    ) -> None:
        """Backfill the listed files in ``loads`` equal time windows, so an interruption loses at most one load."""
        modified_micros = unix_micros("modified_at")
        min_micros, max_micros = (
            listing_df.agg(F.min(modified_micros), F.max(modified_micros))
            .fillna(0)
            .first()
        )
        for start, end in pairwise(
            min_micros + (max_micros + 1 - min_micros) * i // loads
            for i in range(loads + 1)
        ):
            self.load(
                listing_df.filter((modified_micros >= start) & (modified_micros < end)),
                captures,
            )

    def compact(self) -> None:
        """Compact the store into one batch, dropping superseded rows. Earlier batch folders can then be expired."""
        tables = {
            "flows": self.flows(),
            "quarantine": self.quarantine(),
            "losses": self.losses(),
        }
        compacted_tables = {
            name: df.drop("batch_no")
            for name, df in (tables | {"ledger": self.ledger()}).items()
        }
        self._tables.commit(
            self._tables.batches().stop, compacted_tables, supersede=True
        )

    def ledger(self) -> DataFrame:
        """Return every recorded delivery with the ``batch_no`` of its load."""
        return self._tables.read("ledger")

    def flows(self) -> DataFrame:
        """Return typed, labelled flow rows from only the latest version of each capture."""
        return self._rows_of(materialize(_get_latest_versions(self.ledger())))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all stored versions."""
        return self._tables.read("quarantine")

    def losses(self) -> DataFrame:
        """Return the report of non-numeric cells and ignored columns for all stored versions."""
        return self._tables.read("losses")

    def summary(self) -> DataFrame:
        """Return one row per capture with its latest version, delivery count and stored row count."""
        latest_df = materialize(_get_latest_versions(self.ledger()))
        flows_df = self._rows_of(latest_df)
        is_iat_missing = col("iat").isNull() if "iat" in flows_df.columns else lit(True)
        counts_df = flows_df.groupBy("file_path").agg(
            count("*").alias("stored_rows"),
            count_if(is_iat_missing).alias("missing_iat"),
        )
        return (
            latest_df.join(counts_df, "file_path", "left")
            .select(
                "source_file",
                category().alias("category"),
                *_DELIVERY_KEYS,
                "deliveries",
                "stored_rows",
                "missing_iat"
            )
            .fillna(0)
        )

    def _rows_of(self, versions_df: DataFrame) -> DataFrame:
        join_keys = ["file_path", "batch_no"]
        flows_df = join_lookup(
            self._tables.read("flows"),
            versions_df.select(*join_keys, "line_count"),
            join_keys,
            "line_count",
        )
        return flows_df.drop("batch_no", "line_count")


def update_store(
    spark: SparkSession,
    folder: str,
    store_dir: str,
    compact: bool = False,
    all_columns: bool = False,
) -> Reports:
    """Upsert newly delivered captures from a landing folder into the stored flow table.

    The table contains the 45 standard features, or every numeric column found in any file if ``all_columns`` is set.
    """
    store = FlowStore(spark, store_dir, all_columns)
    for listing_df in split_into_loads(
        materialize(store.unseen(list_files(spark, folder)))
    ):
        store.load(listing_df, LandingFolder(spark, folder))
    if compact:
        store.compact()
    return Reports(
        captures=store.summary, quarantine=store.quarantine, losses=store.losses
    )


def incremental_capture_load(
    spark: SparkSession, data_dir: str, loads: int = 2, output_dir: str = ""
) -> DataFrame:
    """Load deliveries incrementally and return each capture's latest version and stored row count."""
    store = FlowStore(spark, output_folder(spark, output_dir))
    captures = open_captures(spark, table_path(data_dir, "capture_lines"))
    store.load_backlog(read_table(spark, data_dir, "capture_files"), captures, loads)
    return store.summary()


def _get_latest_versions(ledger: DataFrame) -> DataFrame:
    latest_expr = F.max(
        struct("modified_at", "file_path", "batch_no", "line_count")
    ).alias("latest")
    versions_df = ledger.groupBy("source_file").agg(
        latest_expr, count("*").alias("deliveries")
    )
    return versions_df.select("source_file", "latest.*", "deliveries")
