"""Encode feature CSV files as transaction tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketmill.functions.literals import quoted
from basketmill.operators.binning import (
    N_BINS,
    REL_ERROR,
    Ties,
    feature_names,
    fit_bins,
    select_features,
)
from basketmill.operators.file_binning import encode_files
from basketmill.operators.reports import profile
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.workspace import materialize, scratch
from basketmill.sources.cuts import write_bins
from basketmill.sources.summaries import write_statistics
from basketmill.sources.tables import read_features, write_transactions

log = logging.getLogger(__name__)


def prepare_transactions(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    exclude: Sequence[str] = (),
    n_bins: int = N_BINS,
    rel_error: float = REL_ERROR,
    *,
    ties: Ties = "merge",
    keep: Sequence[str] = (),
    schema: StructType | str | None = None,
    cuts_path: str | None = None,
    statistics_path: str | None = None,
    dataset: str = "transactions",
) -> DataFrame:
    """Bin the numeric columns of a CSV, write the transactions and return the stored table.

    Columns in ``exclude`` are dropped and those in ``keep`` are passed through; neither are used
    as features. The cuts and the dataset statistics are written if their paths are given.
    """
    df = read_features(spark, csv_path, schema)
    if schema is None:
        df = _cast_empty_columns(df, [*exclude, *keep])
    features = feature_names(df, [*exclude, *keep])
    if not features:
        raise ValueError(f"{csv_path} has no numeric column to bin; found {df.dtypes}")
    if ignored := [
        name for name in df.columns if name not in {*features, *exclude, *keep}
    ]:
        log.warning(
            "leaving out columns of %s that are not all numbers: %s", csv_path, ignored
        )
    # Materialize once: fitting and encoding take several passes, each cheaper than CSV parsing.
    with scratch(spark):
        parsed = materialize(repartition_if_small(select_features(df, exclude, keep)))
        bins = fit_bins(parsed, features, n_bins, rel_error, ties)
        transactions = write_transactions(bins.encode(parsed, keep), output_path)
    if cuts_path:
        write_bins(spark, bins, cuts_path)
    if statistics_path:
        stats = profile(transactions).first()
        write_statistics(spark, stats, statistics_path, dataset, n_bins, rel_error)
    return transactions


def prepare_files(
    spark: SparkSession,
    lines_path: str,
    output_path: str,
    exclude: Sequence[str] = (),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Bin a table of raw CSV lines per file, without a schema, and write the transactions."""
    with scratch(spark):
        encoded = encode_files(spark.read.parquet(lines_path), exclude, n_bins)
        return write_transactions(encoded, output_path)


def _cast_empty_columns(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Cast all-null columns, which Spark infers as strings, to double so they remain features."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    non_null_counts = (
        df.select(*(F.count(quoted(name)) for name in string_cols)).first()
        if string_cols
        else []
    )
    null_cols = [name for name, n in zip(string_cols, non_null_counts) if n == 0]
    return df.withColumns({name: F.lit(None).cast("double") for name in null_cols})
