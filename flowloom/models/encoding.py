"""Encoding of prepared rows as input vectors, label indices and class weights."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    expr,
    get,
    lit,
    when,
)

from flowloom.functions.columns import (
    IS_FINITE,
    column_exprs,
    numeric_columns,
    string_array,
    without_codegen,
)
from flowloom.sources.files import write_json
from flowloom.sources.tables import collect_at_most, local_frame

logger = logging.getLogger(__name__)

MAX_CLASSES = 1_000
_INPUT_TEMPLATE = f"if({IS_FINITE.format('float({0})')}, float({{0}}), 0F)"


def input_array(input_names: Sequence[str]) -> Column:
    """Assemble the input columns into a float array, replacing null, NaN and infinite values with 0."""
    return expr(
        f"array({', '.join(without_codegen(column_exprs(_INPUT_TEMPLATE, input_names)))})"
    )


def label_index(classes: Sequence[str]) -> Column:
    """Return the zero-based index of each row's ``category`` in ``classes``, or null if it is not found."""
    position = array_position(string_array(classes), col("category"))
    return when(position > 0, position - 1).cast("int")


def argmax_class(classes: Sequence[str], scores: Column | str) -> Column:
    """Return the class with the highest score. Ties resolve to the first class."""
    return get(
        string_array(classes),
        (array_position(scores, array_max(scores)) - 1).cast("int"),
    )


def balanced_weights(class_counts: np.ndarray) -> np.ndarray:
    """Return the weight N / (K * count) for each of the K non-empty classes, and 0 for empty classes."""
    has_rows = class_counts > 0
    return np.divide(
        class_counts.sum(),
        has_rows.sum() * class_counts,
        out=np.zeros(len(class_counts)),
        where=has_rows,
    )


def warn_unseen_categories(
    categories: Iterable[str], classes: Sequence[str], split_description: str
) -> None:
    """Warn about held-out categories that cannot be predicted because they are missing from the train split."""
    unseen = sorted(set(categories) - set(classes), key=str)
    if unseen:
        logger.warning(
            "Train lacks these categories of %s: %s", split_description, unseen
        )


@dataclass(frozen=True)
class Encoding:
    """The training classes in code point order, their row counts, and the input column order."""

    classes: tuple[str, ...]
    class_rows: tuple[int, ...]
    input_names: tuple[str, ...]

    @classmethod
    def fit(cls, prepared_df: DataFrame) -> "Encoding":
        """Count training rows per class, and warn about categories that appear only in other splits."""
        counts_df = prepared_df.groupBy("category").agg(
            count_if(col("split_name") == "train")
        )
        train_counts = dict(collect_at_most(counts_df, MAX_CLASSES, "categories"))
        classes = tuple(sorted(name for name, count in train_counts.items() if count))
        warn_unseen_categories(train_counts, classes, "the other splits")
        return cls(
            classes,
            tuple(train_counts[name] for name in classes),
            tuple(numeric_columns(prepared_df)),
        )

    @property
    def class_weights(self) -> list[float]:
        """Balanced class weights, which give every class the same total weight."""
        return balanced_weights(np.array(self.class_rows)).tolist()

    def class_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with its label index, training row count and weight."""
        rows = zip(
            self.classes,
            range(len(self.classes)),
            self.class_rows,
            self.class_weights,
            strict=True,
        )
        return local_frame(
            spark,
            rows,
            "category string, label_index int, train_rows long, class_weight double",
        )

    def apply(self, prepared_df: DataFrame) -> DataFrame:
        """Encode each row as ``label_index``, ``class_weight`` and ``inputs``. Only training rows get a weight."""
        index = label_index(self.classes)
        weight = get(lit(self.class_weights).cast("array<double>"), index)
        return prepared_df.select(
            "row_id",
            "split_name",
            index.alias("label_index"),
            when(col("split_name") == "train", weight).alias("class_weight"),
            input_array(self.input_names).alias("inputs"),
        )

    def unknown_categories(self, prepared_df: DataFrame) -> DataFrame:
        """Count rows per split for each category that is missing from the train split."""
        unknown_df = prepared_df.filter(label_index(self.classes).isNull())
        return unknown_df.groupBy("split_name", "category").agg(
            F.count("*").alias("row_count")
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save the class list and input order, which are needed to interpret encoded rows."""
        write_json(
            spark,
            f"{output_dir}/encoding.json",
            {"classes": self.classes, "inputs": self.input_names},
        )
