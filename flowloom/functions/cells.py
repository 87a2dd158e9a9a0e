"""Split capture CSV lines into fields and classify each as numeric, missing or text.

Spark's CSV reader binds columns by position, supports only one null marker and parses ``64d`` as a
number, so captures are read as lines and parsed with these expressions. All patterns use possessive
quantifiers, so they run in linear time on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Strings treated as missing values, in addition to the empty string.
MISSING_WORDS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MISSING_MARK = "?"
TEXT_MARK = "t"
INTEGER_MARK = ""

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_NUMBER = rf"\A(?:{_DECIMAL}|[+-]?+(?i:infinity|inf))\z"
_INTEGER = r"\A[+-]?+\d++\z"
_DECIMAL_FIELD = f'(?:{_DECIMAL}|"{_DECIMAL}")'
_DECIMAL_LINE = rf"\A{_DECIMAL_FIELD}(?:,{_DECIMAL_FIELD})*+\z"
# Fast path for plain unsigned decimals: matches most lines, three times faster than the pattern above.
_UNSIGNED_LINE = r"\A[0123456789,]++(?:\.\d++(?:,[0123456789,]*+|\z))*+\z"
_QUOTED_SEGMENT = r'"[^"]*+"?+'
_FIELD_AFTER_COMMA = rf',((?:[^,"]++|{_QUOTED_SEGMENT})*+)'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def is_decimal_line(line: Column) -> Column:
    """Check whether every field is a decimal number. This common case needs no per-field validation."""
    has_empty_field = line.startswith(",") | line.contains(",,") | line.endswith(",")
    return ~has_empty_field & (line.rlike(_UNSIGNED_LINE) | line.rlike(_DECIMAL_LINE))


def count_fields(line: Column) -> Column:
    """Count the fields in a line without splitting it. Returns null if a quote is unclosed."""
    outside_quotes = regexp_replace(line, _QUOTED_SEGMENT, "")
    n_delimiters = when(~line.contains('"'), _count_occurrences(line, ",")).when(
        _count_occurrences(line, '"') % 2 == 0, _count_occurrences(outside_quotes, ",")
    )
    return n_delimiters + 1


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, unquoted but not trimmed."""
    return transform(_split_raw_fields(line), _unquote)


def parse_fields(line: Column) -> Column:
    """Parse a data line into unquoted, trimmed fields. Missing values become null."""
    return transform(
        _split_and_clean_fields(line),
        lambda cell: when(~cell.isin("", *MISSING_WORDS), cell),
    )


def field_type_signature(line: Column) -> Column:
    """Replace each field with a type marker, so that similar lines share a signature.

    The markers are ``MISSING_MARK``, ``TEXT_MARK``, ``INTEGER_MARK`` and, for other numbers, the
    characters that remain after removing digits and signs.
    """

    def get_type_marker(cell: Column) -> Column:
        numeric_marker = when(cell.rlike(_INTEGER), INTEGER_MARK).when(
            cell.rlike(_NUMBER), "."
        )
        return when(cell.isNull(), MISSING_MARK).otherwise(
            numeric_marker.otherwise(TEXT_MARK)
        )

    signature = array_join(transform(parse_fields(line), get_type_marker), ",")
    return when(
        is_decimal_line(line), regexp_replace(line, '[-+"0123456789]++', "")
    ).otherwise(signature)


def parse_numeric_fields(line: Column) -> Column:
    """Parse a data line into an array of doubles. Missing and non-numeric values become null."""
    return when(
        is_decimal_line(line), _split_decimal_fields(line).cast("array<double>")
    ).otherwise(transform(_split_and_clean_fields(line), number))


def parse_number_at(line: Column, position: Column) -> Column:
    """Parse the field at a zero-based position as a double, without converting the other fields."""
    selected_field = array(get(_split_raw_fields(line), position))
    return transform(transform(selected_field, _clean_field), number)[0]


def number(cell: Column) -> Column:
    """Cast a field from ``parse_fields`` to double. Missing and non-numeric values become null."""
    return when(cell.rlike(_NUMBER), cell.try_cast("double"))


def is_text(cell: Column) -> Column:
    """Check whether a field from ``parse_fields`` is non-numeric. Returns null for a missing value."""
    return ~cell.rlike(_NUMBER)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character), lit("")))


def _split_decimal_fields(line: Column) -> Column:
    return split(replace(line, lit('"'), lit("")), ",")


def _split_raw_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    content = cell.substr(lit(2), length(cell) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(cell)


def _clean_field(cell: Column) -> Column:
    return trim(_unquote(trim(cell)))


def _split_and_clean_fields(line: Column) -> Column:
    trimmed_fields = transform(split(line, ","), lambda cell: trim(cell))
    return when(
        line.contains('"'), transform(_split_raw_fields(line), _clean_field)
    ).otherwise(trimmed_fields)
