"""Data quality checks for raw captures: file inventory, header consistency, malformed lines and invalid fields."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flowloom.functions import cells
from flowloom.functions.columns import hash_values, string_array
from flowloom.functions.labels import (
    attack_type,
    base_name,
    category,
    is_capture,
    explode_labels,
)
from flowloom.functions.numbers import percent
from flowloom.schema import HEADER_TO_FEATURE, STANDARD_HEADERS
from flowloom.session import run_concurrently
from flowloom.sources.captures import (
    Captures,
    deduplicated_header_names,
    malformed_line_reason,
)
from flowloom.sources.tables import local_frame
from flowloom.sources.workspace import materialize

# Case-insensitive pattern for known categorical column names, and the status values of the column report.
CATEGORICAL_NAMES = r"(?i)\A(protocol type|protocol)\z"
STATUS_CATEGORICAL = "Expected Categorical"
STATUS_TEXT = "FLAG: Might need numeric conversion"
STATUS_OK = "OK"


def count_lines(captures: Captures) -> DataFrame:
    """Return each file's data ``row_count`` and one row per ``rejected`` line, in a single scan."""
    rejected = when(
        col("rejected"),
        struct("line_no", malformed_line_reason().alias("reason"), "line_text"),
    )
    return (
        captures.body()
        .groupBy("file_path", rejected.alias("rejected"))
        .agg(count("*").alias("row_count"))
    )


def label_counts(line_counts: DataFrame) -> DataFrame:
    """Count data rows and non-empty files in ``count_lines`` output: overall, per category and per attack type."""
    per_file = line_counts.filter(col("rejected").isNull())
    labelled = per_file.withColumn("source_file", base_name()).select(
        explode_labels(
            total=lit("all"), category=category(), attack_type=attack_type()
        ),
        "row_count",
    )
    zero_total = local_frame(
        per_file.sparkSession, [("total", "all", 0)], labelled.schema.toDDL()
    )
    return (
        labelled.unionByName(zero_total)
        .groupBy("label_kind", "label")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if(col("row_count") > 0).alias("file_count"),
        )
    )


def build_inventory(listing: DataFrame, captures: Captures) -> DataFrame:
    """Return one row per listed file with its labels and line counts, which are null for non-capture files."""
    counts = captures.line_counts()
    details = {
        "category": category("base_name"),
        "attack_type": attack_type("base_name"),
    }
    details.update(
        {name: coalesce(name, lit(0)) for name in counts.columns if name != "file_path"}
    )
    files = listing.select(
        "file_path", base_name().alias("base_name"), is_capture().alias("is_capture")
    )
    return files.join(counts, "file_path", "left").select(
        *files.columns,
        *[
            when(col("is_capture"), value).alias(name)
            for name, value in details.items()
        ],
    )


def header_set_differences(captures: Captures) -> DataFrame:
    """Return each capture's missing and extra column names, relative to the first capture by path."""
    reference_path, reference_names = _first_header(captures)
    differences = captures.headers.select(
        "file_path",
        reference_path.alias("reference_file"),
        sort_array(array_except(reference_names, "names")).alias("missing_columns"),
        sort_array(array_except("names", reference_names)).alias("extra_columns"),
    )
    same_columns = size("missing_columns") + size("extra_columns") == 0
    return differences.select(
        "file_path",
        "reference_file",
        same_columns.alias("same_columns"),
        "missing_columns",
        "extra_columns",
    )


def header_order_differences(captures: Captures) -> DataFrame:
    """Compare each capture's column order with that of the first capture and report the first mismatch."""
    expected = _first_header(captures)[1]
    actual = col("names")
    same_count = size(expected) == size(actual)
    first_mismatch = (
        array_position(
            zip_with(expected, actual, lambda left, right: left == right), False
        )
        - 1
    )
    return captures.headers.withColumn(
        "mismatch_index",
        when(same_count & (expected != actual), first_mismatch.cast("int")),
    ).select(
        "file_path",
        when(expected == actual, "ok")
        .when(same_count, "order_mismatch")
        .otherwise("count_mismatch")
        .alias("status"),
        size(expected).alias("expected_count"),
        size(actual).alias("found_count"),
        "mismatch_index",
        get(expected, "mismatch_index").alias("expected_name"),
        get(actual, "mismatch_index").alias("found_name"),
    )


def faulty_lines(captures: Captures) -> DataFrame:
    """Return lines with an unclosed quote, the wrong field count, or non-numeric text in a standard column."""
    line = col("line_text")
    standard_names = transform(
        deduplicated_header_names(), lambda name: when(_is_standard(name), name)
    )
    candidates = captures.body(standard_names=standard_names).filter(
        malformed_line_reason().isNotNull() | ~cells.is_decimal_line(line)
    )
    text_columns = zip_with(
        "standard_names",
        cells.parse_fields(line),
        lambda name, field: when(cells.is_text(field), name),
    )
    checked = candidates.withColumn(
        "text_column", when(~col("rejected"), get(array_compact(text_columns), 0))
    )
    return checked.filter(
        malformed_line_reason().isNotNull() | col("text_column").isNotNull()
    ).select(
        "file_path",
        "line_no",
        coalesce(malformed_line_reason(), lit("text_cell")).alias("problem"),
        "rejected",
        "expected_cells",
        "found_cells",
        "text_column",
        "line_text",
    )


def count_text_fields(captures: Captures) -> DataFrame:
    """Count text fields as ``text_cells`` per ``file_path`` and ``column_name``, omitting zero counts."""
    candidates = captures.data_lines(names_in_use=deduplicated_header_names()).filter(
        ~cells.is_decimal_line(col("line_text"))
    )
    exploded = candidates.select(
        "*", posexplode(cells.parse_fields(col("line_text"))).alias("position", "cell")
    )
    named_fields = exploded.withColumn("column_name", get("names_in_use", "position"))
    text_fields = named_fields.filter(
        col("column_name").isNotNull() & cells.is_text(col("cell"))
    )
    return text_fields.groupBy("file_path", "column_name").agg(
        count("*").alias("text_cells")
    )


def ingest_losses(
    captures: Captures,
    columns: Mapping[str, str] = STANDARD_HEADERS,
    text_headers: Sequence[str] = (),
) -> DataFrame:
    """Report what ``Captures.flows`` drops from each capture: text in numeric ``columns``, and unselected columns."""
    headers = string_array(columns.values())
    text_counts = (
        count_text_fields(captures)
        .filter(array_contains(headers, col("column_name")))
        .groupBy("file_path")
        .agg(
            F.sum("text_cells").alias("text_cells"),
            collect_list("column_name").alias("text_columns"),
        )
    )
    return captures.headers.join(text_counts, "file_path", "left").select(
        "file_path",
        coalesce("text_cells", lit(0)).alias("text_cells"),
        sort_array(coalesce("text_columns", array())).alias("text_columns"),
        sort_array(
            array_except("names", concat(headers, string_array(text_headers)))
        ).alias("ignored_columns"),
    )


def column_names(captures: Captures) -> DataFrame:
    """Return the distinct ``column_name`` values across all headers."""
    return captures.layouts.select(explode("names").alias("column_name")).distinct()


def column_report(captures: Captures) -> DataFrame:
    """Profile each column's missing and text counts, inferred type and status, with row and duplicate totals.

    Uses long format throughout, so it scales to any number of distinct column names.
    """
    name = col("column_name")
    per_column, totals = run_concurrently(
        captures.lines.sparkSession,
        [
            lambda: materialize(_column_value_counts(captures)),
            lambda: _row_totals(captures),
        ],
    )
    row_count, duplicate_rows = (lit(total).cast("long") for total in totals)
    has_text = col("text_cells") > 0
    data_type = (
        when(has_text, "string")
        .when(col("integer_cells") == row_count, "long")
        .otherwise("double")
    )
    status = when(name.rlike(CATEGORICAL_NAMES), STATUS_CATEGORICAL).when(
        has_text, STATUS_TEXT
    )
    return per_column.select(
        name,
        (row_count - col("filled_cells")).alias("missing_cells"),
        "text_cells",
        data_type.alias("data_type"),
        status.otherwise(STATUS_OK).alias("status"),
        row_count.alias("row_count"),
        duplicate_rows.alias("duplicate_rows"),
        percent(duplicate_rows, row_count).alias("duplicate_pct"),
    )


def _is_standard(name: Column) -> Column:
    return name.rlike(rf"\A({'|'.join(HEADER_TO_FEATURE)})\z")


def _first_header(captures: Captures) -> tuple[Column, Column]:
    """Return the path and header names of the first capture in path order, as literals."""
    path, names = captures.headers.select("file_path", "names").orderBy(
        "file_path"
    ).first() or (None, [])
    return lit(path).cast("string"), string_array(names)


def _column_value_counts(captures: Captures) -> DataFrame:
    """Count ``filled_cells``, ``text_cells`` and ``integer_cells`` for each ``column_name``.

    Lines are pre-aggregated by header layout and field type signature, so only distinct signatures are exploded.
    """
    by_signature = captures.data_lines().groupBy(
        "layout", cells.field_type_signature(col("line_text")).alias("kinds")
    )
    type_counts = (
        by_signature.count()
        .select(
            "layout", "count", posexplode(split("kinds", ",")).alias("position", "kind")
        )
        .groupBy("layout", "position", "kind")
        .agg(F.sum("count").alias("count"))
    )
    columns = captures.layouts.select(
        "layout",
        posexplode(deduplicated_header_names()).alias("position", "column_name"),
    )

    def count_fields_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        columns.dropna()
        .join(type_counts, ["layout", "position"], "left")
        .groupBy("column_name")
        .agg(
            count_fields_where(col("kind") != cells.MISSING_MARK).alias("filled_cells"),
            count_fields_where(col("kind") == cells.TEXT_MARK).alias("text_cells"),
            count_fields_where(col("kind") == cells.INTEGER_MARK).alias(
                "integer_cells"
            ),
        )
    )


def _row_totals(captures: Captures) -> tuple[int, int]:
    """Return the number of data rows and the number of exact duplicates, excluding first occurrences.

    The row hash covers the numeric values of the standard columns, the positions of the missing ones, and the
    name and value of every other non-null field, sorted by name. It is therefore independent of column order
    and absent columns. The last two parts are empty for regular lines, so they are only computed for irregular ones.
    """
    standard_headers = list(HEADER_TO_FEATURE)
    parsed = captures.parsed(standard_headers, names_in_use=deduplicated_header_names())

    def build_extra_field(name: Column, field: Column) -> Column:
        number = cells.number(field)
        entry = struct(
            name.alias("name"),
            number.alias("number"),
            when(number.isNull(), field).alias("text"),
        )
        return when(
            name.isNotNull()
            & field.isNotNull()
            & (cells.is_text(field) | ~_is_standard(name)),
            entry,
        )

    missing_positions = expr(
        f"filter(sequence(0, {len(standard_headers) - 1}), at -> get(chosen_numbers, at) IS NULL)"
    )
    extra_fields = sort_array(
        zip_with(
            "names_in_use", cells.parse_fields(col("line_text")), build_extra_field
        )
    )
    # Parsed values are never NaN, so array_contains returns null exactly when some field is missing or non-numeric.
    has_null = array_contains("chosen_numbers", math.nan).isNull()
    is_irregular = has_null | (col("found_cells") != len(standard_headers))
    hash_inputs = parsed.select(
        "chosen_numbers",
        when(is_irregular, struct(missing_positions, extra_fields)).alias(
            "irregularities"
        ),
    )
    hash_counts = hash_inputs.groupBy(
        *hash_values(*map(col, hash_inputs.columns))
    ).count()
    row_count, distinct_count = hash_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    return row_count, row_count - distinct_count
