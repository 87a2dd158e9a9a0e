"""Derive labels from file names and model names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    replace,
    struct,
    substring_index,
)

from flowloom.schema import CAPTURE_SUFFIX, CATEGORY_KEYWORDS, UNKNOWN_CATEGORY


def base_name(path_col: str = "file_path") -> Column:
    """Extract the file name after the last slash in a path."""
    return substring_index(path_col, "/", -1)


def is_capture(path_col: str = "file_path") -> Column:
    """Check whether a path ends with the capture file suffix."""
    return col(path_col).endswith(CAPTURE_SUFFIX)


def category(source_file_col: str = "source_file") -> Column:
    """Return the first of ``CATEGORY_KEYWORDS`` found in the file name, e.g. MQTT for ``MQTT-DDoS``."""
    when_clauses = " ".join(
        f"WHEN contains({source_file_col}, '{keyword}') THEN '{keyword}'"
        for keyword in CATEGORY_KEYWORDS
    )
    return expr(f"CASE {when_clauses} ELSE '{UNKNOWN_CATEGORY}' END")


def attack_type(source_file_col: str = "source_file") -> Column:
    """Return the file name with every occurrence of the capture suffix removed."""
    return replace(source_file_col, lit(CAPTURE_SUFFIX), lit(""))


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``category`` and ``attack_type`` columns derived from ``source_file``."""
    return df.withColumns({"category": category(), "attack_type": attack_type()})


def explode_labels(**labels: Column) -> Column:
    """Generate one ``(label_kind, label)`` row per argument, to count several labels in one pass."""
    entries = [
        struct(lit(kind).alias("label_kind"), label.alias("label"))
        for kind, label in labels.items()
    ]
    return inline(array(*entries))


def base_model(model_name_col: str = "model_name") -> Column:
    """Extract the model from an evaluation name, e.g. ``RF`` from ``RF (CV Fold 2)``."""
    return substring_index(model_name_col, " (", 1)


def is_fold(model_name_col: str = "model_name") -> Column:
    """Check whether an evaluation name refers to a cross-validation fold."""
    return col(model_name_col).contains("CV")


def evaluation_suffix(fold_no: int) -> str:
    """Return the evaluation name suffix for a fold. Fold 0 is the single train/validation split."""
    return f" (CV Fold {fold_no})" if fold_no else " (Single)"
