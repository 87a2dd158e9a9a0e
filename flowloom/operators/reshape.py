"""Unpivot feature columns into rows, so that a single aggregation covers all features.

Within a query plan, a feature is identified by its ``position`` in a list of column names, which is cheaper
to hash and shuffle than the name. ``with_feature_names`` restores the names on the small aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, get, posexplode

from flowloom.functions.columns import array_from_template, string_array
from flowloom.functions.numbers import nan_to_null
from flowloom.sources.tables import local_frame


def to_cells(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``keys``, ``position`` and ``value`` per cell, normalizing NaN to null and -0.0 to 0.0."""
    values = array_from_template("double({0})", columns).cast("array<double>")
    cells = rows.select(*keys, posexplode(values).alias("position", "value"))
    return cells.withColumn("value", nan_to_null(col("value")) + 0.0)


def aggregate_columns(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[Column | str],
    **aggregates: str,
) -> DataFrame:
    """Apply SQL aggregate templates to every column; return one row per group and ``position``.

    Unpivoting after aggregation costs one hash lookup per input row instead of one per cell.
    Best suited to a few simple aggregates per column. The result also includes the group's ``row_count``.
    """
    fields = ", ".join(f"{template} AS {name}" for name, template in aggregates.items())
    empty_array = expr(f"slice(array(struct({fields.format('double(NULL)')})), 1, 0)")
    per_column = (
        array_from_template(f"struct({fields})", columns) if columns else empty_array
    )
    wide_df = rows.groupBy(*keys).agg(
        count("*").alias("row_count"), per_column.alias("per_column")
    )
    id_columns = wide_df.columns[:-1]
    long_df = wide_df.select(
        *id_columns, posexplode("per_column").alias("position", "figures")
    )
    return long_df.select(*id_columns, "position", "figures.*")


def with_feature_names(
    rows: DataFrame, columns: Sequence[str], name: str = "feature"
) -> DataFrame:
    """Replace ``position`` with the corresponding column name."""
    return rows.withColumn(
        "position", get(string_array(columns), "position")
    ).withColumnRenamed("position", name)


def fill_missing_features(
    feature_stats: DataFrame, columns: Sequence[str], **defaults: float
) -> DataFrame:
    """Return a row for every feature, even if the input was empty, filling nulls with ``defaults``.

    ``feature_stats`` has at most one row per feature, so it is safe to broadcast.
    """
    features = local_frame(
        feature_stats.sparkSession, [(name,) for name in columns], "feature string"
    )
    return features.join(broadcast(feature_stats), "feature", "left").fillna(defaults)
