"""Skew-aware joins between a large table and its per-key aggregates, where one key may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from flowloom.functions.columns import quoted

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEYS = 10_000
HOT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's broadcast size in bytes."""
    row_bytes = " + ".join(
        _value_bytes_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    return expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_bytes}), 0)")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``lookup`` whose ``weight`` column holds the row count per join key.

    A lookup estimated at no more than ``BROADCAST_BYTES`` is broadcast. Otherwise only the ``HOT_KEYS``
    most frequent keys are broadcast, up to ``HOT_BYTES``, so their rows are not shuffled. The remaining
    keys use a sort-merge join; with ``n`` keys broadcast, no remaining key can hold more than 1 / ``n``
    of the rows. Pass ``lookup_bytes`` if ``estimate_table_bytes`` has already been computed.
    """
    keys = list(keys)
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(estimate_table_bytes(lookup)).first()[0]
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys)

    key_stats = lookup.groupBy(*keys).agg(
        F.sum(weight).alias(weight), estimate_table_bytes(lookup).alias("key_bytes")
    )
    sort_order = [desc(weight), *keys]
    top_keys = key_stats.orderBy(*sort_order).limit(HOT_KEYS)
    keys_within_limit = top_keys.withColumn(
        "fits", F.sum("key_bytes").over(Window.orderBy(*sort_order)) <= HOT_BYTES
    ).filter("fits")
    hot_keys = broadcast(keys_within_limit.select(*keys))
    broadcast_joined = rows.join(
        broadcast(lookup.join(hot_keys, keys, "left_semi")), keys
    )
    shuffle_joined = rows.join(hot_keys, keys, "left_anti").join(
        lookup.hint("merge"), keys
    )
    return broadcast_joined.unionByName(shuffle_joined)


def prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Drop most unmatched rows with a semi-join on the key hash, if ``lookup`` is small enough to broadcast.

    Probing a single hash of the join keys is several times cheaper than probing the keys themselves.
    """
    if lookup_bytes > BROADCAST_BYTES:
        return rows
    key_hashes = broadcast(lookup.select(xxhash64(*keys).alias("key_hash")))
    return rows.join(key_hashes, xxhash64(*keys) == col("key_hash"), "left_semi")


def _value_bytes_sql(value_sql: str, kind: DataType) -> str:
    """Return a SQL expression for a value's size in bytes in Spark's row format, rounded up."""
    if isinstance(kind, StringType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, ArrayType):
        element_bytes = _value_bytes_sql("element", kind.elementType)
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_bytes}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *[
                    _value_bytes_sql(
                        f"{value_sql}.{quoted(field.name)}", field.dataType
                    )
                    for field in kind
                ],
            ]
        )
    return "8"
