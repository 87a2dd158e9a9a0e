"""List a landing folder and scan the lines of its captures, including hidden files.

Paths are relative to the landing folder, so results do not change when the folder moves.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)

from flowloom.errors import InputError
from flowloom.schema import CAPTURE_SUFFIX
from flowloom.sources.files import exists, escape_glob, qualify_path, walk
from flowloom.sources.tables import local_frame
from flowloom.sources.workspace import scratch_folder

LISTING_PAGE = 100_000
# Spark's file scans skip files and folders whose names start with these prefixes.
_HIDDEN_PREFIXES = (".", "_")
_UPLOAD_SUFFIX = "._COPYING_"


def list_files(
    spark: SparkSession, folder: str, wanted: Callable[[str], bool] = lambda path: True
) -> DataFrame:
    """Recursively list the ``file_path`` and ``modified_at`` of files in a folder, optionally filtered by ``wanted``.

    Spark's scans skip empty and hidden files, which are needed here, so the file system listing is
    written to a table one page at a time.
    """
    _require_folder(spark, folder)
    schema = "file_path string, modified_ms long"
    listing_dir = scratch_folder(spark, "listing")
    entries = (entry for entry in walk(spark, folder) if wanted(entry[0]))
    while True:
        page = list(islice(entries, LISTING_PAGE))
        local_frame(spark, page, schema).write.mode("append").parquet(listing_dir)
        if len(page) < LISTING_PAGE:
            break
    listing_df = spark.read.schema(schema).parquet(escape_glob(listing_dir))
    return listing_df.select(
        "file_path", timestamp_millis("modified_ms").alias("modified_at")
    )


def is_hidden_capture(path: str) -> bool:
    """Return whether the path is a capture that Spark's listing skips because of its file or parent folder name."""
    hidden = (
        name.startswith(_HIDDEN_PREFIXES) or name.endswith(_UPLOAD_SUFFIX)
        for name in path.split("/")
    )
    return path.endswith(CAPTURE_SUFFIX) and any(hidden)


def stream_captures(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream the ``file_path`` of each non-hidden capture that lands in a folder, without opening the files."""
    _require_folder(spark, folder)
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).options(**options)
    files = reader.load(
        escape_glob(folder),
        recursiveFileLookup="true",
        pathGlobFilter=f"*{CAPTURE_SUFFIX}",
    )
    return files.select(
        _relative_path(spark, folder, col("_metadata.file_path")).alias("file_path")
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan the lines of all captures in a folder. No snapshot is taken, so the files must not change.

    Each row has the ``file_path``, the ``split_start`` offset of its input split, a ``read_no`` that
    increases within that split, and the ``line_text``.
    """
    _require_folder(spark, folder)
    reader = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter=f"*{CAPTURE_SUFFIX}"
    )
    hidden_paths = [
        path
        for path, _ in walk(spark, folder)
        if path.endswith(CAPTURE_SUFFIX)
        and any(name.startswith(_HIDDEN_PREFIXES) for name in path.split("/"))
    ]
    return _pin_scan_partitions(
        [
            _select_lines(reader.text(escape_glob(folder)), folder),
            *_build_scans(spark, folder, hidden_paths),
        ]
    )


def scan_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Scan lines like ``scan_folder``, but open only the given files."""
    empty_df = local_frame(
        spark, [], "file_path string, split_start long, line_text string"
    )
    return _pin_scan_partitions([empty_df, *_build_scans(spark, folder, paths)])


def _build_scans(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> list[DataFrame]:
    """Build text scans. Spark reads files in hidden folders by explicit path, but hidden files must be copied first."""
    hidden_paths = {
        path for path in paths if path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
    }
    direct_paths = [
        escape_glob(f"{folder}/{path}") for path in paths if path not in hidden_paths
    ]
    scans = (
        [
            _select_lines(
                spark.read.option("recursiveFileLookup", "true").text(direct_paths),
                folder,
            )
        ]
        if direct_paths
        else []
    )
    if hidden_paths:
        copy_dir = _copy_hidden_files(spark, folder, sorted(hidden_paths))
        lines = _select_lines(
            spark.read.option("recursiveFileLookup", "true").text(
                escape_glob(copy_dir)
            ),
            copy_dir,
        )
        scans.append(
            lines.withColumn("file_path", regexp_replace("file_path", "(^|/)-", "$1"))
        )
    return scans


def _copy_hidden_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> str:
    """Copy files to a scratch folder on the executors, prefixing each path segment with ``-``. Return the folder."""
    copy_dir = scratch_folder(spark, "hidden-captures")
    roots = [
        qualify_path(spark, root).removeprefix("file:").replace("s3a://", "s3://")
        for root in (folder, copy_dir)
    ]

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                (source_fs, source_root), (target_fs, target_root) = map(
                    pyarrow.fs.FileSystem.from_uri, roots
                )
                target = f"{target_root}/-{path.replace('/', '/-')}"
                target_fs.create_dir(target.rpartition("/")[0])
                pyarrow.fs.copy_files(
                    f"{source_root}/{path}", target, source_fs, target_fs
                )
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch(
                    {
                        "problem": [
                            f"{path} cannot be read under its hidden name: {error}"
                        ]
                    }
                )

    files = local_frame(spark, [(path,) for path in paths], "path string")
    error_message = (
        files.mapInArrow(copy_partition, "problem string")
        .agg(F.min("problem"))
        .first()[0]
    )
    if error_message:
        raise InputError(error_message)
    return copy_dir


def _select_lines(text_df: DataFrame, folder: str) -> DataFrame:
    return text_df.select(
        _relative_path(text_df.sparkSession, folder, col("_metadata.file_path")).alias(
            "file_path"
        ),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _pin_scan_partitions(scans: Sequence[DataFrame]) -> DataFrame:
    """Union the scans and plan them once, so each line's ``read_no`` is stable across actions and task retries.

    Otherwise Spark recomputes the input splits for each action, based on the cores available at the time.
    """
    jdf = (
        reduce(DataFrame.union, scans)
        .withColumn("read_no", monotonically_increasing_id())
        ._jdf
    )
    return DataFrame(
        jdf.sparkSession().createDataFrame(jdf.rdd(), jdf.schema()),
        scans[0].sparkSession,
    )


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not exists(spark, folder):
        raise InputError(f"The capture folder {folder} does not exist")


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Decode a file URI into a path relative to the folder. A ``+`` in a URI path is literal, not an encoded space."""
    depth = qualify_path(spark, folder).replace("://", ":", 1).rstrip("/").count("/")
    encoded_path = regexp_extract(
        uri, rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
