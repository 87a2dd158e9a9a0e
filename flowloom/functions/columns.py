"""Helpers for selecting columns by role and applying an expression to many columns.

Flow tables have about fifty features. Expressions over all of them are written as SQL templates
with ``{0}`` as the column placeholder, which takes one JVM call instead of several per column.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, lit, size, xxhash64
from pyspark.sql.types import NumericType, StringType

from flowloom.errors import InputError
from flowloom.schema import INDICATOR_PREFIX, RESERVED_COLUMNS, ROW_KEYS

# Normalize NaN to null and -0.0 to 0.0.
NORMALIZED_DOUBLE = "(nanvl(double({0}), NULL) + 0D)"
IS_MISSING = "(isnull({0}) OR isnan({0}))"
IS_FINITE = "(abs({0}) < double('inf'))"
FINITE_OR_NULL = f"if({IS_FINITE}, double({{0}}), NULL)"

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a double as an exact SQL literal, including infinities and null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles from one string, which keeps the plan small and is constant-folded."""
    value_strings = ["" if value is None else repr(float(value)) for value in values]
    return F.expr(
        f"try_cast(slice(split('{','.join(value_strings)}', ','), 1, {len(value_strings)}) AS array<double>)"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    escaped = (re.sub(r"([\\'{])", r"\\\1", value) for value in values)
    literals = ", ".join(f"'{value}'" for value in escaped)
    return F.expr(f"CAST(array({literals}) AS array<string>)")


def row_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify each row and sort rows in load order."""
    for key in ROW_KEYS:
        if set(key) <= set(df.columns):
            return list(key)
    raise InputError(
        f"The rows need one of these keys: {', '.join(' + '.join(key) for key in ROW_KEYS)}"
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns in schema order, excluding row keys."""
    key_columns = {name for key in ROW_KEYS for name in key}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in key_columns
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string columns, excluding reserved ones such as labels, keys and file names."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return [name for name in string_columns if name not in RESERVED_COLUMNS]


def indicator_columns(df: DataFrame) -> list[str]:
    """Return the 0/1 protocol indicator columns, matching the prefix case-insensitively."""
    return [
        name for name in df.columns if name.lower().startswith(INDICATOR_PREFIX.lower())
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric feature columns, excluding row keys and protocol indicators."""
    indicators = set(indicator_columns(df))
    return [name for name in numeric_columns(df) if name not in indicators]


def column_exprs(template: str, names: Iterable[str]) -> list[str]:
    """Render the SQL template for each column."""
    return [template.format(quoted(name)) for name in names]


def aliased_exprs(template: str, names: Iterable[str]) -> list[str]:
    """Render the SQL template for each column, aliased to the original column name."""
    return column_exprs(template + " AS {0}", names)


def without_codegen(expressions: Sequence[str]) -> list[str]:
    """Return equivalent SQL expressions whose projection is excluded from whole-stage codegen.

    Codegen would fuse the per-column expressions into one Java method above the JVM's 8,000-byte JIT
    limit, which runs several times slower. Passing one value through a lambda makes Spark generate
    many small methods instead, regardless of the session's ``hugeMethodLimit``.
    """
    return [
        f"transform(array({expr}), same -> same)[0]" for expr in expressions[:1]
    ] + list(expressions[1:])


def array_from_template(template: str, names: Iterable[str]) -> Column:
    """Build an array by applying the SQL template to each column. The template may be an aggregate."""
    return F.expr(f"array({', '.join(column_exprs(template, names))})")


def count_matching_columns(condition: str, names: Sequence[str]) -> Column:
    """Count the columns in each row that satisfy the condition template."""
    flags = array_from_template(f"{condition} <=> true", names).cast("array<boolean>")
    return size(array_remove(flags, False))


def hash_values(*values: Column) -> list[Column]:
    """Hash the values into a 128-bit digest, split across the two ``FINGERPRINT_COLUMNS``."""
    return [xxhash64(lit(name), *values).alias(name) for name in FINGERPRINT_COLUMNS]


def row_fingerprint(names: Sequence[str]) -> list[Column]:
    """Hash the given columns so that rows can be compared by shuffling only 16 bytes each.

    Null equals NaN and 0.0 equals -0.0. Nulls are hashed as NaN because Spark's hash skips them,
    which would lose their position. The probability of any collision among a trillion distinct rows
    is about 1e-15.
    """
    values_sql = ", ".join(column_exprs("coalesce(double({0}), double('nan'))", names))
    return [
        F.expr(f"xxhash64('{name}', {values_sql})").alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
