"""Helpers for creating a Spark session and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs reuse plans across passes and iterations, and need more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column is slow for tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_WHOLE_STAGE_CODEGEN_KEY = "spark.sql.codegen.wholeStage"
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with Flowloom's settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("flowloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in the order of ``actions``. The threads inherit the caller's job group and context.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def persist_without_codegen(df: DataFrame) -> DataFrame:
    """Persist a wide DataFrame with whole-stage code generation disabled, then restore the session setting.

    A scan and filter of many columns fuse into one Java method that runs several times slower until it is
    JIT-compiled, which can take most of a single pass. Spark builds the cached plan with the settings in effect
    when ``persist`` is called.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_WHOLE_STAGE_CODEGEN_KEY, None)
        conf.set(_WHOLE_STAGE_CODEGEN_KEY, "false")
        try:
            return df.persist()
        finally:
            if previous_value is None:
                conf.unset(_WHOLE_STAGE_CODEGEN_KEY)
            else:
                conf.set(_WHOLE_STAGE_CODEGEN_KEY, previous_value)
