"""Parse CSV files with different headers from a ``(file_id, line_no, line)`` DataFrame.

Spark's CSV reader assumes all files share a header and does not report where a malformed line came
from. This module parses each line with its own file's header and keeps its file ID and line number.
The header is the first line of a file, and quoted fields are not supported. Headers are joined to
the lines so that a single large file can be parsed in parallel.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.literals import in_list_sql, array_literal, quoted, string_sql
from basketmill.plans.joins import join_lookup, join_with_skew_handling
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.sources.summaries import REQUIRED_COLUMNS, SUMMARY_COLUMNS

NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
SUMMARY_VALUE_PATTERNS = {
    "double": r"\A[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
    "bigint": r"\A[0-9]{1,18}\z",
}

_FIELDS_SQL = (
    "transform(split(coalesce(line, ''), ','), field -> btrim(field, ' ' || char(13)))"
)
_MALFORMED_LINE_CASES = """
    WHEN fields = array('') THEN 'blank' WHEN size(fields) != width THEN 'field_count'
"""


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_id, header_no, names, width)`` for each file's header."""
    return (
        lines_df.groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("line"),
        )
        .selectExpr("file_id", "header_no", f"{_FIELDS_SQL} AS names")
        .withColumn("width", F.size("names"))
    )


def parse_feature_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-header line into ``(file_id, line_no, line, status, *columns)``.

    ``status`` is ``bad_header`` (a column is missing or duplicated), ``blank``, ``field_count``,
    ``bad_number`` or ``ok``. Values are doubles, or null if empty or if the status is not ``ok``.
    """
    headers_df = (
        parse_file_headers(lines_df)
        .withColumn("wanted", array_literal(list(columns), "array<string>"))
        .selectExpr(
            "file_id",
            "header_no",
            "width",
            "forall(wanted, name -> size(array_remove(names, name)) = width - 1) AS is_complete",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        )
    )
    status_sql = f"""
        CASE WHEN NOT is_complete THEN 'bad_header' {_MALFORMED_LINE_CASES}
             WHEN has_text THEN 'bad_number' ELSE 'ok' END
    """
    value_exprs = [
        f"IF(status = 'ok', double(texts[{i}]), NULL) AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return (
        _parse_data_lines(lines_df, headers_df)
        .withColumn(
            "texts",
            F.expr("transform(places, place -> nullif(get(fields, place), ''))"),
        )
        .withColumn(
            "has_text", F.exists("texts", lambda text: ~text.rlike(NUMBER_PATTERN))
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr("file_id", "line_no", "line", "status", *value_exprs)
    )


def infer_column_types(lines_df: DataFrame, exclude: Iterable[str]) -> DataFrame:
    """Infer each file's column types from all of its lines.

    Returns ``(file_id, position, column_name, n_values, inferred_type, is_feature)``. This reveals
    columns that a single non-numeric value turns into ``string``, silently excluding them from the
    features.
    """
    headers = checkpoint_and_measure(parse_file_headers(lines_df))
    header_metadata = headers.renamed(
        file_id="file_id", header_no="header_no", width="width"
    )
    value = F.col("value")
    type_rank = (
        F.when(value.rlike(INTEGER_PATTERN), 0)
        .when(value.rlike(NUMBER_PATTERN), 1)
        .otherwise(2)
    )
    column_stats_df = (
        _split_data_lines(
            join_with_skew_handling(
                repartition_if_small(lines_df), header_metadata, ["file_id"]
            )
        )
        .selectExpr(
            "file_id",
            "posexplode(IF(size(fields) = width, fields, NULL)) AS (place, value)",
        )
        .where("value != ''")
        .groupBy("file_id", "place")
        .agg(F.expr("count(*) AS n_values"), F.max(type_rank).alias("generality"))
    )
    columns_df = headers.frame.selectExpr(
        "file_id", "posexplode(names) AS (place, column_name)"
    )
    is_excluded = in_list_sql("column_name", map(string_sql, exclude))
    return columns_df.join(
        column_stats_df.hint("merge"), ["file_id", "place"], "left"
    ).selectExpr(
        "file_id",
        "place + 1 AS position",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        "decode(generality, 0, 'integer', 1, 'double', 'string') AS inferred_type",
        f"coalesce(generality, 2) < 2 AND NOT ({is_excluded}) AS is_feature",
    )


def parse_records(lines_df: DataFrame, headers: Measured) -> DataFrame:
    """Parse data lines into ``(file_id, line_no, numbers, is_text)``.

    Repeated headers and lines with the wrong field count are dropped. For each field, ``numbers``
    holds its numeric value or null, and ``is_text`` flags a non-empty, non-numeric value.
    """
    data_df = _split_data_lines(
        join_with_skew_handling(repartition_if_small(lines_df), headers, ["file_id"])
    )
    is_record = "size(fields) = width AND fields != names"
    numbers = F.transform(
        "record",
        lambda field: F.when(field.rlike(NUMBER_PATTERN), field.cast("double")),
    )
    is_text = (
        "zip_with(record, numbers, (field, number) -> field != '' AND number IS NULL)"
    )
    # Use a generator to block predicate pushdown, which would evaluate the split repeatedly.
    return (
        data_df.selectExpr(
            "*", f"explode_outer(array(IF({is_record}, fields, NULL))) AS record"
        )
        .where("record IS NOT NULL")
        .withColumn("numbers", numbers)
        .selectExpr("file_id", "line_no", "numbers", f"{is_text} AS is_text")
    )


def parse_summary_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header, summary column indexes and ``missing`` required columns."""
    index_exprs = []
    for name, (_, aliases) in SUMMARY_COLUMNS.items():
        matches_sql = (
            f"transform(names, name -> {in_list_sql('name', map(string_sql, aliases))})"
        )
        index_exprs.append(
            f"int(array_position({matches_sql}, true)) - 1 AS {name}_place"
        )
    missing_sql = ", ".join(
        f"IF({name}_place < 0, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    headers_df = parse_file_headers(lines_df).selectExpr("*", *index_exprs)
    return headers_df.selectExpr("*", f"array_compact(array({missing_sql})) AS missing")


def parse_summary_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each non-header line into ``(file_id, line_no, status, *SUMMARY_COLUMNS)``.

    ``status`` is ``missing_column``, ``blank``, ``field_count``, ``bad_value`` or ``ok``.
    """
    field_exprs = [
        f"nullif(get(fields, {name}_place), '') AS {name}" for name in SUMMARY_COLUMNS
    ]
    malformed_conditions = [
        ~F.rlike(name, F.lit(SUMMARY_VALUE_PATTERNS[data_type]))
        for name, (data_type, _) in SUMMARY_COLUMNS.items()
        if data_type in SUMMARY_VALUE_PATTERNS
    ]
    status_sql = f"""
        CASE WHEN size(missing) > 0 THEN 'missing_column' {_MALFORMED_LINE_CASES}
             WHEN min_sup IS NULL OR is_malformed THEN 'bad_value' ELSE 'ok' END
    """
    value_exprs = [
        f"IF(status = 'ok', CAST({name} AS {data_type}), NULL) AS {name}"
        for name, (data_type, _) in SUMMARY_COLUMNS.items()
    ]
    return (
        _parse_data_lines(lines_df, headers_df.drop("names"))
        .selectExpr("*", *field_exprs)
        .withColumn("is_malformed", reduce(operator.or_, malformed_conditions))
        .withColumn("status", F.expr(status_sql))
        .selectExpr("file_id", "line_no", "status", *value_exprs)
    )


def _parse_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    return _split_data_lines(
        join_lookup(repartition_if_small(lines_df), headers_df, ["file_id"])
    )


def _split_data_lines(joined_df: DataFrame) -> DataFrame:
    return joined_df.where("line_no != header_no").selectExpr(
        "*", f"{_FIELDS_SQL} AS fields"
    )
