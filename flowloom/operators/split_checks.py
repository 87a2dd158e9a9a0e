"""Data quality checks for prepared train, validation and test splits. They report issues and never raise."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import FractionalType

from flowloom.functions.cells import MISSING_WORDS
from flowloom.functions.columns import (
    feature_columns,
    indicator_columns,
    quoted,
    string_array,
)
from flowloom.functions.labels import explode_labels
from flowloom.functions.numbers import rounded_percent
from flowloom.operators.quantiles import QUARTILES, percentiles
from flowloom.operators.reshape import with_feature_names, to_cells
from flowloom.schema import LABEL_COLUMNS

_NOT_BINARY = "({0} IS NULL OR {0} NOT IN (0, 1))"
_NULL_IF_MISSING = f"if(trim({{0}}) IN {('', *MISSING_WORDS)}, NULL, {{0}})"


def data_columns(prepared: DataFrame) -> list[str]:
    """Return the names of the columns stored in the split files."""
    return [name for name in prepared.columns if name not in ("row_id", "split_name")]


def table_cells(prepared: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``missing_cells``, ``text_cells`` and ``bad_cells`` per split and column of a typed table.

    ``bad_cells`` counts indicator values other than 0 or 1, and is null for non-indicator columns.
    """
    float_columns = {
        field.name
        for field in prepared.schema
        if isinstance(field.dataType, FractionalType)
    }
    templates = {
        name: "nanvl({0}, NULL)" if name in float_columns else "{0}"
        for name in data_columns(prepared)
    }
    return _count_cells(
        prepared,
        ["split_name"],
        {name: (template, template) for name, template in templates.items()},
    )


def file_cells(files: Mapping[str, DataFrame], textual: Sequence[str]) -> DataFrame:
    """Compute ``table_cells`` for splits read as strings, using each split's header (null column name if it has none)."""

    def count_split_cells(split_name: str, df: DataFrame) -> DataFrame:
        numeric_template = "nanvl(try_cast({0} AS float), NULL)"
        templates = {
            name: (
                _NULL_IF_MISSING,
                _NULL_IF_MISSING if name in textual else numeric_template,
            )
            for name in data_columns(df)
        }
        return _count_cells(df, [], templates).withColumn("split_name", lit(split_name))

    return reduce(
        DataFrame.unionByName, [count_split_cells(*split) for split in files.items()]
    )


def label_counts(prepared: DataFrame) -> DataFrame:
    """Return the row ``count`` per split, category and attack type."""
    return prepared.groupBy("split_name", *LABEL_COLUMNS).count()


def split_summary(cell_counts_df: DataFrame, label_counts_df: DataFrame) -> DataFrame:
    """Summarize each split: shape, labels, missing values, header length removal and invalid indicator values."""
    distinct_counts_df = label_counts_df.groupBy("split_name").agg(
        count_distinct("category").alias("categories"),
        count_distinct("attack_type").alias("attack_types"),
    )
    agg_exprs = [
        "max(row_count) AS row_count",
        "int(count(column_name)) AS column_count",
        "coalesce(max(categories), 0) AS categories",
        "coalesce(max(attack_types), 0) AS attack_types",
        "coalesce(sum(missing_cells), 0) AS missing_cells",
        "int(count_if(missing_cells > 0)) AS columns_with_missing",
        "if(bool_or(missing_cells > 0), 'WARNING', 'PASS') AS missing_status",
        "if(bool_or(lower(column_name) = 'header_length'), 'FAIL', 'PASS') AS header_length_status",
        "int(count(bad_cells)) AS proto_columns",
        "coalesce(sum(bad_cells), 0) AS bad_proto_cells",
    ]
    return (
        cell_counts_df.join(distinct_counts_df, "split_name", "left")
        .groupBy("split_name")
        .agg(*map(expr, agg_exprs))
    )


def find_layout_issues(cell_counts_df: DataFrame) -> DataFrame:
    """Return one ``finding`` per split file and type of layout issue, with the affected ``columns``."""

    def collect_ordered_names(name: Column) -> Column:
        return array_compact(
            sort_array(collect_list(struct("position", name.alias("name"))))["name"]
        )

    splits_df = cell_counts_df.groupBy("split_name", "row_count").agg(
        collect_ordered_names(col("column_name")).alias("names"),
        collect_ordered_names(when(col("text_cells") > 0, col("column_name"))).alias(
            "with_text"
        ),
    )
    comparison_df = splits_df.withColumn(
        "expected", splits_df.filter("split_name = 'train'").select("names").scalar()
    )
    actual = col("names")
    expected = col("expected")
    affected_columns = {
        "lacks_labels": array_except(string_array(LABEL_COLUMNS), actual),
        "lacks_columns": array_except(expected, actual),
        "adds_columns": array_except(actual, expected),
        "holds_text": col("with_text"),
    }
    findings = {
        finding: when(size(columns) > 0, columns)
        for finding, columns in affected_columns.items()
    }
    findings["other_order"] = when(
        array_intersect(actual, expected) != array_intersect(expected, actual), actual
    )
    findings["no_rows"] = when(col("row_count") == 0, string_array([]))
    findings_map = map_from_arrays(string_array(findings), array(*findings.values()))
    return comparison_df.select(
        "split_name", explode(findings_map).alias("finding", "columns")
    ).dropna()


def label_shares(label_counts_df: DataFrame) -> DataFrame:
    """Compute the percentage of rows in each category and attack type, per split and overall."""
    row_count = col("row_count")
    counts_df = (
        label_counts_df.select(
            "split_name",
            explode_labels(category=col("category"), attack_type=col("attack_type")),
            "count",
        )
        .groupBy("split_name", "label_kind", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "label_rows",
            F.sum(row_count).over(Window.partitionBy("label_kind", "label")),
        )
    )
    split_totals_df = label_counts_df.groupBy("split_name").agg(
        F.sum("count").alias("split_rows")
    )
    return counts_df.join(split_totals_df, "split_name").select(
        "split_name",
        "label_kind",
        "label",
        row_count,
        rounded_percent(row_count, col("split_rows")).alias("pct"),
        rounded_percent(
            col("label_rows"), split_totals_df.agg(F.sum("split_rows")).scalar()
        ).alias("overall_pct"),
    )


def indicator_values(
    prepared: DataFrame, cell_counts_df: DataFrame | None = None
) -> DataFrame:
    """List the values of each indicator column per split and check that they are all 0 or 1.

    ``found_values`` holds the distinct non-null values in ascending order: integers for integer columns and doubles
    for columns read from CSV. If ``cell_counts_df`` is given, each split is limited to its own columns.
    """
    indicators = indicator_columns(prepared)
    group_keys = ["split_name", "position"]
    has_floats = any(
        isinstance(prepared.schema[name].dataType, FractionalType)
        for name in indicators
    )
    value = col("value").cast("double" if has_floats else "int")
    counts_df = (
        to_cells(prepared, indicators, ["split_name"])
        .groupBy(*group_keys, "value")
        .count()
    )
    totals_df = counts_df.groupBy(*group_keys).agg(
        sort_array(collect_list(value)).alias("found_values"),
        expr("sum(if(value = 1, count, 0))").alias("one_rows"),
        expr(f"sum(if({_NOT_BINARY.format('value')}, count, 0))").alias("bad_rows"),
    )
    status_df = totals_df.withColumn(
        "status", when(col("bad_rows") == 0, "PASS").otherwise("FAIL")
    )
    result_df = with_feature_names(status_df, indicators, "column_name")
    return (
        result_df
        if cell_counts_df is None
        else result_df.join(cell_counts_df, ["split_name", "column_name"], "left_semi")
    )


def scaling_summary(prepared: DataFrame) -> DataFrame:
    """Compute the median, IQR, maximum absolute value, and missing and infinite counts per split and scaled feature."""
    percentiles_df = percentiles(
        prepared,
        feature_columns(prepared),
        {"low": 0.0, **QUARTILES, "high": 1.0},
        ["split_name"],
    )
    return percentiles_df.selectExpr(
        "split_name",
        "feature",
        "missing_cells",
        "infinite_cells",
        "median_value",
        "q3 - q1 AS iqr",
        "greatest(abs(low), abs(high)) AS max_abs",
    )


def _count_cells(
    df: DataFrame,
    group_keys: Sequence[str],
    column_templates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Count cells with two SQL templates per column: the first is null for missing values, the second also for text."""
    indicators = indicator_columns(df)
    count_exprs = []
    for name, templates in column_templates.items():
        raw_expr, parsed_expr = (
            template.format(quoted(name)) for template in templates
        )
        invalid_count = (
            f"count_if({_NOT_BINARY.format(parsed_expr)})"
            if name in indicators
            else "bigint(NULL)"
        )
        count_exprs.append(
            f"struct(count(*) - count({raw_expr}), count({raw_expr}) - count({parsed_expr}), {invalid_count})"
        )
    counts_type = (
        "array<struct<missing_cells: bigint, text_cells: bigint, bad_cells: bigint>>"
    )
    column_counts = (
        expr(f"array({', '.join(count_exprs)})").cast(counts_type).alias("per_column")
    )
    wide_df = df.groupBy(*group_keys).agg(count("*").alias("row_count"), column_counts)
    long_df = wide_df.select(
        *group_keys,
        "row_count",
        posexplode_outer("per_column").alias("position", "figures"),
    )
    column_name = get(string_array(column_templates), "position").alias("column_name")
    return long_df.select(
        *group_keys, "row_count", "position", column_name, "figures.*"
    )
