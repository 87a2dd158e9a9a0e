"""Store intermediate results on the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowloom.errors import InputError
from flowloom.sources.files import hadoop_path, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not context.master.startswith("local"):
            raise InputError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or _temporary_folder())
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage. It is deleted when any enclosing ``scratch_scope`` exits."""
    return (
        f"{_scope.get() or get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the output folder for a named query: ``output_dir`` if set, otherwise a new scratch folder."""
    return output_dir or scratch_folder(spark, "outputs")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Group the scratch folders created in this context under one new folder, and delete it on exit."""
    scope_dir = scratch_folder(spark, "scratch")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, jvm_path = hadoop_path(spark, scope_dir)
        file_system.delete(jvm_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a summary DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Stage a large DataFrame to Parquet and read it back, so later passes get column and partition pruning."""
    path = scratch_folder(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="flowloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
