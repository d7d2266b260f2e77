"""Readers and writers for feature and transaction tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketmill.functions.schemas import require_columns, require_items
from basketmill.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_features(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header row. Pass ``schema`` to skip the schema inference scan.

    A header that does not match the schema or the other files fails the job rather than loading
    values into the wrong features. Use ``sources.raw_lines`` for files with different headers.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
    )


def read_transactions(
    spark: SparkSession, path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read transactions from Parquet, selecting only ``items`` and the columns in ``keep``."""
    transactions_df = spark.read.parquet(path)
    require_items(transactions_df, path)
    require_columns(transactions_df, keep, path)
    return transactions_df.select(*keep, "items")


def write_transactions(transactions_df: DataFrame, path: str) -> DataFrame:
    """Validate the transaction schema, then write with ``write_table``."""
    require_items(transactions_df, "a transaction table")
    return write_table(transactions_df, path)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, **options
) -> DataFrame:
    """Write Snappy Parquet, overwriting previous output, and return the table read back."""
    files.require_replaceable(df.sparkSession, path)
    df.write.options(**options).parquet(path, "overwrite", partition_by, "snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
