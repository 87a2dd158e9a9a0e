"""Training and held-out data, partitioned once and reused across model fits."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from flowloom.errors import InputError
from flowloom.functions.columns import (
    column_exprs,
    indicator_columns,
    numeric_columns,
    quoted,
    row_key_columns,
    without_codegen,
)
from flowloom.models.blocks import pack_blocks
from flowloom.models.encoding import (
    MAX_CLASSES,
    balanced_weights,
    label_index,
    warn_unseen_categories,
)
from flowloom.models.recipe import DEFAULT_TRAINING_CONFIG, TrainingConfig
from flowloom.operators.sampling import stratified_sample
from flowloom.schema import DEFAULT_SEED
from flowloom.session import persist_without_codegen
from flowloom.sources.tables import collect_at_most

# The ``fold_no`` assigned to validation rows. Training folds are numbered from 1.
VALIDATION_FOLD = 0

_MAX_ROWS_PER_PARTITION = 200_000
_SINGLE_PARTITION_ROWS = 1_000
# Sign codes follow Spark's sort order: null, negative, zero, positive, NaN.
_SIGN_TEMPLATE = "CASE WHEN {0} = 0 THEN 'c' WHEN {0} < 0 THEN 'b' WHEN isnan({0}) THEN 'e' WHEN {0} > 0 THEN 'd' ELSE 'a' END"


class Examples:
    """A dataset with ``category``, ``fold_no`` and the model inputs. Models train on the cached ``train_blocks``.

    A *trial* is a single fit, identified by its held-out fold. Trial ``VALIDATION_FOLD`` uses the entire train
    split; trial ``k`` uses the training rows outside fold ``k``. Validation rows are never used for training.

    Each split is hash-partitioned by key, with a partition count derived from its own row count. This makes
    models independent of file layout, cluster size and other splits, and lets partitions be recomputed
    deterministically after executor loss. Use as a context manager to release the cache.
    """

    def __init__(
        self,
        train: DataFrame,
        val: DataFrame | None = None,
        balanced: bool = True,
        recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
        seed: int = DEFAULT_SEED,
    ):
        self.balanced, self.recipe = balanced, recipe
        self.input_names = tuple(
            name for name in numeric_columns(train) if name != "fold_no"
        )
        columns = [*row_key_columns(train), "category", *map(quoted, self.input_names)]
        train = train.selectExpr(
            *columns, "fold_no" if "fold_no" in train.columns else "1 AS fold_no"
        )
        val = (train.limit(0) if val is None else val).selectExpr(
            *columns, f"{VALIDATION_FOLD} AS fold_no"
        )
        sample_df = (
            stratified_sample(train, recipe.max_train_rows, seed)
            if recipe.max_train_rows
            else train
        )

        self._fold_rows = _count_by_category_and_fold(sample_df.union(val))
        self.classes = tuple(
            sorted(
                name
                for name, folds in self._fold_rows.items()
                if set(folds) != {VALIDATION_FOLD}
            )
        )
        if not self.classes or not self.input_names:
            raise InputError(
                "There are no train rows with numeric inputs to learn from"
            )
        warn_unseen_categories(self._fold_rows, self.classes, "val")

        self._train_partitions = partition_count(
            int(self.class_rows(VALIDATION_FOLD).sum())
        )
        self._val_partitions = partition_count(
            sum(folds.get(VALIDATION_FOLD, 0) for folds in self._fold_rows.values())
        )
        self.partitions = self._train_partitions + self._val_partitions
        self._train, self._learned, self._val = (
            df.withColumn("label_index", label_index(self.classes))
            for df in (train, sample_df, val)
        )
        self.train_blocks = pack_blocks(
            self._learned, self.input_names, self._train_partitions
        )

    def __enter__(self) -> "Examples":
        persist_without_codegen(self.train_blocks)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.train_blocks.unpersist()

    @property
    def blocks(self) -> DataFrame:
        """The ``train_blocks`` followed by the validation blocks, in at most ``partitions`` shards."""
        val_blocks = pack_blocks(self._val, self.input_names, self._val_partitions)
        return self.train_blocks.union(
            val_blocks.withColumn("shard_no", col("shard_no") + self._train_partitions)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of ``blocks`` as an unpacked DataFrame in the same order, with one partition per shard."""
        return _repartition_and_sort(self._learned, self._train_partitions).union(
            _repartition_and_sort(self._val, self._val_partitions)
        )

    def learning_rows(self, held_out_fold: int) -> DataFrame:
        """Return the subset of ``rows`` that a trial trains on."""
        return _repartition_and_sort(self._learned, self._train_partitions).filter(
            col("fold_no") != held_out_fold
        )

    def held_out_rows(self, held_out_fold: int) -> DataFrame:
        """Return a trial's evaluation rows, including those excluded from the ``max_train_rows`` sample."""
        return (
            self._val
            if held_out_fold == VALIDATION_FOLD
            else self._train.filter(col("fold_no") == held_out_fold)
        )

    def class_rows(self, held_out_fold: int) -> np.ndarray:
        """Return a trial's training row count for each class."""
        per_class = [self._fold_rows[name].items() for name in self.classes]
        return np.array(
            [
                sum(
                    count
                    for fold, count in folds
                    if fold not in (VALIDATION_FOLD, held_out_fold)
                )
                for folds in per_class
            ]
        )

    def class_weights(self, held_out_fold: int) -> np.ndarray:
        """Return a trial's class weights. Classes with no training rows in the trial get a weight of 0."""
        class_counts = self.class_rows(held_out_fold)
        if not class_counts.any():
            raise InputError(
                f"No train rows are left to learn from when fold {held_out_fold} is held out"
            )
        return (
            balanced_weights(class_counts)
            if self.balanced
            else (class_counts > 0).astype(float)
        )


def _repartition_and_sort(df: DataFrame, num_partitions: int) -> DataFrame:
    # Cluster rows that share a protocol and fall on the same side of the medians; the models exploit this locality.
    # Precompute the signs as a string column, since a sort would re-evaluate the expression for every comparison.
    input_names = [
        name for name in numeric_columns(df) if name not in ("fold_no", "label_index")
    ]
    sign_exprs = without_codegen(
        column_exprs(
            _SIGN_TEMPLATE, dict.fromkeys([*indicator_columns(df), *input_names])
        )
    )
    partitioned_df = df.repartition(num_partitions, *row_key_columns(df)).selectExpr(
        "*", f"concat({', '.join(sign_exprs)}) AS _signs"
    )
    return partitioned_df.sortWithinPartitions(
        "category", "_signs", *row_key_columns(df)
    ).drop("_signs")


def _count_by_category_and_fold(df: DataFrame) -> dict[str, dict[int, int]]:
    counts_df = df.groupBy("category", "fold_no").count()
    per_category_df = counts_df.groupBy("category").agg(
        map_from_entries(collect_list(struct("fold_no", "count")))
    )
    counts_by_category = dict(
        collect_at_most(per_category_df, MAX_CLASSES, "categories")
    )
    if None in counts_by_category:
        raise InputError("Some rows have no category")
    return counts_by_category


def partition_count(num_rows: int) -> int:
    """Return the partition count for ``num_rows``: 2 for 2,000 rows, 41 for 1.2 million and 6,001 for a billion.

    Every task receives and returns a full model; the square root term balances that overhead against the
    per-row work. The linear term keeps partitions below ``_MAX_ROWS_PER_PARTITION``.
    """
    return (
        int(
            math.sqrt(num_rows / _SINGLE_PARTITION_ROWS)
            + num_rows / _MAX_ROWS_PER_PARTITION
        )
        + 1
    )
