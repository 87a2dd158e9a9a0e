"""Parquet tables partitioned by batch number, with exactly-once batch commits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowloom.errors import InputError
from flowloom.session import run_concurrently
from flowloom.sources.files import (
    escape_glob,
    read_json,
    archive_existing_output,
    write_json,
)


class BatchedTables:
    """Tables in one directory, with each batch committed atomically across all of them.

    A batch is written to ``<table>/batch_no=<n>`` and becomes visible only once recorded in ``manifest.json``.
    If a job stops before then, the retry archives the uncommitted output and rewrites the batch, so rows are
    neither lost nor duplicated. A batch may add columns, which read as null in batches that lack them.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._manifest_path = f"{folder}/manifest.json"

    def batches(self) -> range:
        """Return the active batch numbers: those committed and not yet superseded."""
        manifest = read_json(self.spark, self._manifest_path)
        return range(manifest["first"], manifest["last"] + 1) if manifest else range(0)

    def is_repeat(self, batch_no: int) -> bool:
        """Return whether a micro-batch is a replay of the last committed batch.

        Raise ``InputError`` if it is neither the last committed batch nor the next one.
        """
        next_batch_no = self.batches().stop
        if batch_no not in (next_batch_no - 1, next_batch_no):
            raise InputError(
                f"{self.folder} expects batch {next_batch_no}, not {batch_no}; it has another checkpoint"
            )
        return batch_no < next_batch_no

    def commit(
        self, batch_no: int, tables: dict[str, DataFrame], supersede: bool = False
    ) -> None:
        """Commit the next batch to every table. With ``supersede``, it replaces all earlier batches in the manifest."""
        previous_manifest = (
            None if supersede else read_json(self.spark, self._manifest_path)
        )
        manifest = (previous_manifest or {"first": batch_no, "schemas": {}}) | {
            "last": batch_no
        }
        run_concurrently(
            self.spark,
            [partial(self._write, name, df, batch_no) for name, df in tables.items()],
        )
        for name, df in tables.items():
            fields = manifest["schemas"].setdefault(name, StructType().jsonValue())[
                "fields"
            ]
            existing_columns = {field["name"].lower() for field in fields}
            fields += [
                field.jsonValue()
                for field in df.schema
                if field.name.lower() not in existing_columns
            ]
        write_json(self.spark, self._manifest_path, manifest)

    def append(
        self, batch_no: int, tables: dict[str, DataFrame], max_batches: int
    ) -> None:
        """Commit the next batch, compacting earlier ones into it as needed so readers open at most ``max_batches``."""
        needs_compaction = len(self.batches()) >= max_batches
        if needs_compaction:
            tables = {
                name: self.read(name)
                .drop("batch_no")
                .unionByName(df, allowMissingColumns=True)
                for name, df in tables.items()
            }
        self.commit(batch_no, tables, supersede=needs_compaction)

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows, including the ``batch_no`` partition column."""
        manifest = read_json(self.spark, self._manifest_path)
        if manifest is None or name not in manifest["schemas"]:
            raise InputError(f"No {name} have been stored in {self.folder} yet")
        schema = StructType.fromJson(manifest["schemas"][name]).add("batch_no", "long")
        paths = [
            escape_glob(self._path(name, batch_no))
            for batch_no in range(manifest["first"], manifest["last"] + 1)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/{name}")
            .parquet(*paths)
        )

    def _write(self, name: str, df: DataFrame, batch_no: int) -> None:
        df.write.parquet(
            archive_existing_output(self.spark, self._path(name, batch_no))
        )

    def _path(self, name: str, batch_no: int) -> str:
        return f"{self.folder}/{name}/batch_no={batch_no}"
