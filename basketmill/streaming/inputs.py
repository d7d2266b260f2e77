"""Parquet streaming sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketmill.sources import files
from basketmill.sources.tables import write_table

BASKET_SCHEMA = (
    "tid bigint, revision int, source_id bigint, occurred_at timestamp_ntz, "
    "sent_at timestamp_ntz, items array<string>"
)
BATCH_BYTES = 8 << 30
MIN_BATCHES = 3
FILES_PER_BATCH = 3


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``.

    Micro-batches hold whole files, limited by ``files_per_batch`` if set, else by ``batch_bytes``.
    """
    rate_limit = (
        ("maxFiles", files_per_batch) if files_per_batch else ("maxBytes", batch_bytes)
    )
    # By default Spark skips files a week older than the newest it has seen, which drops late data.
    options = {f"{rate_limit[0]}PerTrigger": rate_limit[1], "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    staging_path: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a table in micro-batches of about ``batch_bytes``, capped at a third of its size.

    The table is read in place unless it is a single file or has a file larger than ``batch_bytes``.
    In that case it is first rewritten to ``staging_path`` as smaller files, preserving rows and
    order. A completed copy is reused so that a resumed stream sees the same files.
    """
    stats_exprs = "count(*)", "coalesce(max(length), 0)", "coalesce(sum(length), 1)"
    n_files, max_file_bytes, total_bytes = (
        files.list_files(spark, path).selectExpr(*stats_exprs).first()
    )
    target_bytes = min(batch_bytes, math.ceil(total_bytes / MIN_BATCHES))
    if n_files == 1 or max_file_bytes > batch_bytes:
        if not files.is_write_complete(spark, staging_path):
            source_df = spark.read.schema(schema).parquet(path)
            rows_per_file = math.ceil(
                source_df.count() * target_bytes / total_bytes / FILES_PER_BATCH
            )
            write_table(source_df, staging_path, maxRecordsPerFile=rows_per_file)
        n_staged_files = len(
            spark.read.schema(schema).parquet(staging_path).inputFiles()
        )
        return read_stream(
            spark,
            staging_path,
            schema,
            math.ceil(n_staged_files / math.ceil(total_bytes / target_bytes)),
        )
    return read_stream(spark, path, schema, batch_bytes=target_bytes)
