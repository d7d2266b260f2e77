"""Batch quantile binning of raw CSV files, with a separate schema and bin edges per file."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.literals import in_list_sql, string_sql
from basketmill.operators.binning import N_BINS, build_cut_ranks_sql
from basketmill.operators.quantiles import compute_series_order_statistics
from basketmill.plans.joins import join_lookup
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize_as_parquet
from basketmill.sources.raw_lines import parse_file_headers, parse_records


def encode_files(
    lines: DataFrame, exclude: Iterable[str] = (), n_bins: int = N_BINS
) -> DataFrame:
    """Encode each record as ``(file_id, line_no, items)``, with one token per feature in its file.

    A column is a feature unless it is excluded, is entirely empty or contains non-numeric values.
    Bin edges are exact and deduplicated. They are kept in a DataFrame because their number grows
    with the number of files.
    """
    headers = checkpoint_and_measure(parse_file_headers(lines))
    records = materialize_as_parquet(parse_records(lines, headers), "records")
    cells = records.selectExpr(
        "file_id", "is_text", "posexplode(numbers) AS (place, value)"
    )
    cells = cells.selectExpr(
        "struct(file_id, place) AS series", "value", "is_text[place] is_text"
    )
    numeric_series = (
        cells.groupBy("series")
        .agg(F.expr("count(value) > 0 AND NOT bool_or(is_text) AS is_numeric"))
        .where("is_numeric")
    )
    quantiles = compute_series_order_statistics(
        cells.drop("is_text"), build_cut_ranks_sql(n_bins)
    )
    edges = quantiles.groupBy("series").agg(F.collect_set("value").alias("edges"))
    bins_by_file = (
        headers.frame.selectExpr("file_id", "posexplode(names) AS (place, name)")
        .where(f"NOT ({in_list_sql('name', map(string_sql, exclude))})")
        .selectExpr("*", "struct(file_id, place) AS series")
        .join(numeric_series.hint("merge"), "series")
        .join(edges.hint("merge"), "series", "left")
        .groupBy("file_id")
        .agg(F.expr("sort_array(collect_list(struct(place, name, edges))) AS scales"))
    )
    bin_index_sql = "size(filter(coalesce(scale.edges, array()), edge -> numbers[scale.place] > edge))"
    tokens_sql = (
        f"transform(scales, scale -> concat(scale.name, '_q', {bin_index_sql}))"
    )
    return join_lookup(records, bins_by_file, ["file_id"], "left").selectExpr(
        "file_id", "line_no", f"coalesce({tokens_sql}, array()) AS items"
    )
