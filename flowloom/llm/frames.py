"""DataFrame helpers shared by the corpus operators, including deduplication by id and skew handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    xxhash64,
)

from flowloom.sources.files import escape_glob
from flowloom.sources.workspace import scratch_folder, scratch_scope

NUM_SALTS = 1024
TILE_KEYS = ("low_block", "high_block")
_OVERSAMPLING = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in shared storage to survive executor loss and let Spark clean up the shuffle files."""
    return _written(rows, scratch_folder(rows.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_folder(spark, purpose)
    with scratch_scope(spark):
        return _written(build(), path)


def identified(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by ``key``, preserving all columns.

    Rows with a null key cannot be referenced and are dropped. Among duplicates, the row whose ``content_col``
    sorts first (nulls last) is kept. If the keys are already unique, only the key column is shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    row_struct = struct("*")
    sort_key = struct(
        col(content_col).isNull(), content_col, xxhash64(to_json(row_struct))
    )
    return stored(
        rows.groupBy(key)
        .agg(min_by(row_struct, sort_key).alias("row"))
        .select("row.*"),
        "identified",
    )


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct keys, taking those with the smallest seeded hashes.

    Rows are pre-filtered by hash so that the final top-k task does not receive ``max_rows`` rows from
    every partition of a large table.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = _OVERSAMPLING * max_rows / max(rows.count(), 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .dropDuplicates([key])
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any with the same names. The struct is evaluated once."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    temp_names = [f"{name}{'_' * max(map(len, rows.columns))}" for name in field_names]
    expanded = rows.select("*", inline(array(struct_col)).alias(*temp_names))
    return expanded.drop(*field_names).withColumnsRenamed(
        dict(zip(temp_names, field_names, strict=True))
    )


def shuffle_hash_join(
    documents: DataFrame, findings: DataFrame, key: str | Column, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join ``documents`` to ``findings``, which should have at most one small row per document.

    The hint avoids sorting the documents and prevents broadcasting ``findings``, which grows with the corpus.
    """
    return documents.join(findings.hint("shuffle_hash"), key, how)


def aggregate_with_salts(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and collect salts for ``salted_join``. ``salt_cols`` identify rows within a group."""
    return rows.groupBy(*keys).agg(
        *aggregates, collect_set(salt(*salt_cols)).alias("salts")
    )


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group's summary, salting the join key to spread skewed groups over up to ``NUM_SALTS`` tasks.

    Each summary row is replicated only for the salts its group uses, so small groups add no overhead.
    """
    salted = summary.withColumn("salt", explode("salts")).drop("salts")
    return (
        rows.withColumn("salt", salt(*salt_cols))
        .join(salted, [*keys, "salt"], how)
        .drop("salt")
    )


def salt(*salt_cols: str) -> Column:
    """Hash ``salt_cols`` to a deterministic salt in ``[0, NUM_SALTS)``."""
    return pmod(xxhash64(*salt_cols), lit(NUM_SALTS)).cast("smallint")


def replicate_to_tiles(members: DataFrame, blocks: Column) -> DataFrame:
    """Hash-partition groups into ``blocks`` by ``id`` and replicate each row to its block's tiles (block pairs).

    Each pair of rows in a group is compared in exactly one tile. ``TILE_KEYS`` identify the tile within its
    group. ``side`` is -1 or 1 when a tile pairs two different blocks, and 0 when it pairs a block with itself.
    """
    replicated = members.select(
        "*",
        pmod(xxhash64("id"), blocks).alias("block"),
        explode(sequence(lit(0), blocks - 1)).alias("other_block"),
    )
    return replicated.withColumns(
        {
            "low_block": least("block", "other_block"),
            "high_block": greatest("block", "other_block"),
            "side": signum(col("block") - col("other_block")).cast("tinyint"),
        }
    ).drop("block", "other_block")


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
