"""Helpers for selecting from and filtering a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns, unique_column_name
from basketmill.plans.joins import join_lookup
from basketmill.plans.partitioning import repartition_if_small


def clean_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(doc_id, *extra_cols, text)``, repartitioning if needed for full parallelism."""
    require_columns(docs, ["doc_id", "text"], "a document table")
    return repartition_if_small(docs.select(document_id(), *extra_cols, clean_text()))


def row_key() -> Column:
    """Build a join key that distinguishes rows even when IDs are null or duplicated.

    The key is a struct, so its fields are compared null-safely.
    """
    return F.struct(document_id(), F.xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def drop_rows(
    docs: DataFrame, keys_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` whose key appears in the ``row_key`` column of ``keys_df``.

    Texts are shuffled only if the keys are too large to broadcast.
    """
    return _filter_rows(docs, keys_df, row_key() if key is None else key, "anti")


def keep_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose key appears in the ``row_key`` column of ``keys_df``."""
    return _filter_rows(docs, keys_df, row_key(), "semi")


def _filter_rows(
    docs: DataFrame, keys_df: DataFrame, key: Column, how: str
) -> DataFrame:
    key_col = unique_column_name("row_key", docs)
    lookup_df = keys_df.select(F.col("row_key").alias(key_col)).distinct()
    return join_lookup(docs.withColumn(key_col, key), lookup_df, [key_col], how).drop(
        key_col
    )
