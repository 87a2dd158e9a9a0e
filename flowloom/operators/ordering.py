"""Top-N queries and prefix sums that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from flowloom.sources.workspace import materialize

Order = Sequence[Column | str]


def top_n(rows: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``rank_no``. Each task emits only its local top ``n``."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``rank_no``.

    Spark applies the limit in each map task before the shuffle, so even a hot key shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def exclusive_prefix_sum(value: Column, keys: Sequence[str], order_by: Order) -> Column:
    """Build a window expression that sums ``value`` over a group's preceding rows. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the sum of ``value`` over a group's preceding rows as column ``name``. Scales to groups of any size."""
    return with_exclusive_prefix_sums(rows, keys, order_by, **{name: value})


def with_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Like ``with_exclusive_prefix_sum``, but add one column for each named expression.

    The rows are range-partitioned. Prefix sums are computed within each partition and then offset by the
    total of the preceding partitions. The offsets take one row per group and shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_keys = [*keys, "range_no"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *range_keys,
            *[
                exclusive_prefix_sum(col(name), keys, ["range_no"]).alias(
                    f"{name}_start"
                )
                for name in values
            ],
        )
    )
    prefix_sums = [
        (
            col(f"{name}_start") + exclusive_prefix_sum(value, range_keys, order_by)
        ).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(offsets, range_keys).select(*rows.columns, *prefix_sums)
