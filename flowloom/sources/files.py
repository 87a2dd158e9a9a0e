"""Path handling, directory listing and small-file I/O (e.g. manifests) on any Hadoop-compatible file system."""

import json
import re
import time
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from flowloom.errors import InputError
from flowloom.session import run_concurrently

SUPERSEDED_DIR = "_superseded"
_LISTING_THREADS = 8
_LISTING_BATCH_SIZE = 2_000


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return hadoop_path(spark, path)[1].toString()


def escape_glob(path: str) -> str:
    """Escape glob characters (brackets, braces, ``*`` and ``?``) so Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and modification time (epoch milliseconds) of each file in a folder.

    Folders are listed in batches across several threads, and entries are fetched from the JVM in bulk.
    """
    root = qualify_path(spark, folder).rstrip("/")
    pending = [root]
    while pending:
        batch, pending = pending[:_LISTING_BATCH_SIZE], pending[_LISTING_BATCH_SIZE:]
        chunks = filter(
            None,
            (batch[thread::_LISTING_THREADS] for thread in range(_LISTING_THREADS)),
        )
        listings = run_concurrently(
            spark,
            [partial(_list_entries, spark, chunk) for chunk in chunks],
            _LISTING_THREADS,
        )
        for path, is_folder, modified_ms in chain(*listings):
            if is_folder == "true":
                pending.append(path)
            else:
                yield path[len(root) + 1 :], int(modified_ms)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def archive_existing_output(spark: SparkSession, path: str) -> str:
    """Move any existing output to a timestamped folder under the sibling ``_superseded`` folder and return ``path``.

    Spark's overwrite mode would delete the existing data, whoever wrote it, before the new write has succeeded.
    """
    file_system, jvm_path = hadoop_path(spark, path)
    if file_system.exists(jvm_path):
        version = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        archive_path = jvm_path.getParent().suffix(
            f"/{SUPERSEDED_DIR}/{version}/{jvm_path.getName()}"
        )
        if not (
            file_system.mkdirs(archive_path.getParent())
            and file_system.rename(jvm_path, archive_path)
        ):
            raise InputError(
                f"{path} exists and cannot be set aside; choose another output folder"
            )
    return path


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, or return ``None`` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to a temporary file and rename it into place, so readers never see a partial write."""
    file_system, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(jvm_path.toUri(), file_system.getConf()).rename(
        temp_path, jvm_path, options
    )


def _list_entries(
    spark: SparkSession, folders: list[str]
) -> list[tuple[str, str, str]]:
    """Return the path, directory flag and modification time of each direct child of the folders, as strings."""
    apache = spark._jvm.org.apache
    string_utils = apache.commons.lang3.StringUtils
    collections = apache.commons.collections4
    paths = apache.hadoop.util.StringUtils.stringToPath(
        string_utils.split("\0".join(folders), "\0")
    )
    status_array = hadoop_path(spark, folders[0])[0].listStatus(paths)
    statuses = collections.IteratorUtils.toList(
        collections.IteratorUtils.getIterator(status_array)
    )

    def collect_field(getter: str) -> list[str]:
        values = collections.CollectionUtils.collect(
            statuses, collections.TransformerUtils.invokerTransformer(getter)
        )
        return string_utils.join(values, "\0").split("\0") if values else []

    return list(
        zip(
            *map(collect_field, ("getPath", "isDirectory", "getModificationTime")),
            strict=True,
        )
    )
