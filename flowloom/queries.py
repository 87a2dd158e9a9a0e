"""Discover and run named queries: public functions in the job modules that take ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowloom.errors import InputError
from flowloom.plans import (
    ablation,
    audits,
    exploration,
    features,
    incremental,
    loading,
    own_columns,
    results,
    study,
    verification,
)
from flowloom.plans.reports import Reports
from flowloom.streaming import ingest, monitors, scoring, widening

_DATA_MODULES = (
    loading,
    incremental,
    exploration,
    audits,
    features,
    own_columns,
    verification,
)
_MODEL_MODULES = (ablation, results, study)
_STREAMING_MODULES = (ingest, widening, monitors, scoring)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _DATA_MODULES + _MODEL_MODULES + _STREAMING_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str = ""
) -> Reports:
    """Run one named query over a directory of Parquet tables.

    If ``output_dir`` is set, the result and any files, models and secondary reports are saved there.
    """
    queries = named_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(queries[name]).parameters
        else {}
    )
    return Reports(**{name: lambda: queries[name](spark, data_dir, **options)}).saved(
        output_dir
    )
