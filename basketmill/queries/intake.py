"""Queries for raw file ingestion, validation, profiling and sampling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.support import MIN_SUP
from basketmill.jobs.ingest import (
    ingest_features,
    ingest_summaries,
    validate_transactions,
)
from basketmill.jobs.prepare import prepare_files
from basketmill.operators import compaction
from basketmill.operators.reports import profile
from basketmill.operators.sampling import first_n
from basketmill.plans.workspace import new_scratch_path
from basketmill.queries.tables import COLLISION_FEATURES
from basketmill.sources.raw_lines import infer_column_types
from basketmill.sources.tables import read_table, table_path, write_transactions

NOT_FEATURES = ("label", "id", "target")


def feature_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw feature line, returning typed values if it is valid or an error status if not."""
    output_dir = new_scratch_path(spark, "feature-ingest")
    columns = ["label", *COLLISION_FEATURES]
    lines = read_table(spark, data_dir, "feature_lines")
    valid_df, invalid_df = ingest_features(lines, columns, output_dir)
    combined_df = valid_df.withColumn("status", F.lit("ok")).unionByName(
        invalid_df, allowMissingColumns=True
    )
    return combined_df.select("file_id", "line_no", "status", *columns)


def feature_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw feature file and flag the feature columns."""
    lines = read_table(spark, data_dir, "feature_lines")
    return infer_column_types(lines, NOT_FEATURES)


def prepare_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw feature records as transactions, binning each file by its own deciles."""
    lines_path = table_path(data_dir, "feature_lines")
    return prepare_files(
        spark, lines_path, new_scratch_path(spark, "raw-transactions"), NOT_FEATURES
    )


def summary_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every line of the plain, scaling and tagged run summaries into one table."""
    lines = read_table(spark, data_dir, "summary_lines")
    return ingest_summaries(lines, new_scratch_path(spark, "incomplete-summaries"))


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collision transactions without exactly one valid token per feature, with the reason."""
    output_dir = new_scratch_path(spark, "validation")
    transactions = read_table(spark, data_dir, "collision_transactions")
    _, invalid_df = validate_transactions(transactions, COLLISION_FEATURES, output_dir)
    return invalid_df.selectExpr("tid", "array_size(items) AS n_items", "reason")


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three transaction tables: row count, distinct items and transaction lengths."""
    profiles = [
        profile(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in ("collision_transactions", "product_transactions", "baskets")
    ]
    return reduce(DataFrame.unionByName, profiles)


def first_n_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20,000 baskets by ID and revision, a sample independent of file layout."""
    baskets = read_table(spark, data_dir, "baskets").select("tid", "revision", "items")
    return first_n(baskets, ["tid", "revision"])


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the baskets to their frequent items and write them with weights for repeated mining."""
    weighted = compaction.compact_transactions(
        read_table(spark, data_dir, "baskets"), MIN_SUP
    )
    return write_transactions(weighted, new_scratch_path(spark, "compact-baskets"))
