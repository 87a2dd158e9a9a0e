"""Lazily built result tables returned by jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from flowloom.session import run_concurrently
from flowloom.sources.tables import write_table


def memoize_table(builder: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe function that builds the DataFrame on the first call and reuses it afterwards."""
    lock = threading.Lock()
    cached_builder = cache(builder)

    def get_or_build() -> DataFrame:
        with lock:
            return cached_builder()

    return get_or_build


class Reports(Mapping[str, DataFrame]):
    """A job's result tables keyed by name, with the primary report first.

    Each report is built on first access or save, so unused reports are never computed.
    """

    def __init__(self, **builders: Callable[[], DataFrame]):
        self._builders = {
            name: memoize_table(builder) for name, builder in builders.items()
        }
        self._saved: dict[str, DataFrame] = {}

    def saved(self, output_dir: str, *names: str) -> "Reports":
        """Write the named reports (all by default) in full to ``<output_dir>/reports``.

        Later lookups read the saved tables. Does nothing if ``output_dir`` is empty.
        """

        def save(name: str) -> None:
            self._saved[name] = write_table(self[name], f"{output_dir}/reports", name)

        if output_dir:
            run_concurrently(
                SparkSession.active(), [partial(save, name) for name in names or self]
            )
        return self

    def __getitem__(self, name: str) -> DataFrame:
        return self._saved[name] if name in self._saved else self._builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
