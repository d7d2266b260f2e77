"""Central size checks for all data that is broadcast or sent to every task.

Catalyst's size estimates are unreliable after an ``explode`` or an aggregation, so the data is
checkpointed and measured before deciding whether to broadcast it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketmill.plans.workspace import materialize

BROADCAST_LIMIT_KEY = "spark.basketmill.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
ROW_BYTES_SQL = "octet_length(to_json(struct(*)))"


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count and size in bytes."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def limit(self) -> int:
        """The maximum broadcast size in bytes."""
        return int(
            self.frame.sparkSession.conf.get(
                BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= self.limit

    def renamed(self, **columns: str) -> "Measured":
        """Select and alias columns given as ``new_name="old_name"``, keeping the measured size."""
        selected = self.frame.selectExpr(
            *(f"{old} AS {new}" for new, old in columns.items())
        )
        return Measured(selected, self.rows, self.size_bytes)


def checkpoint_and_measure(df: DataFrame, overhead_bytes_sql: str = "0") -> Measured:
    """Checkpoint ``df`` and measure its row count and size in bytes.

    ``overhead_bytes_sql`` is a SQL expression for the additional memory a task needs per row.
    """
    checkpointed = materialize(df)
    [(row_count, size_bytes)] = checkpointed.selectExpr(
        "count(*)", f"sum({ROW_BYTES_SQL} + {overhead_bytes_sql})"
    ).collect()
    return Measured(checkpointed, row_count, size_bytes or 0)


def iter_broadcast_chunks(
    df: DataFrame, key_col: str, overhead_bytes_sql: str = "0"
) -> Iterator[pa.Table]:
    """Yield ``df`` as Arrow tables, splitting it only if it exceeds the broadcast limit.

    Rows with the same ``key_col`` value stay together, so a single-key chunk may exceed the limit.
    """
    pending = [(df, 0)]
    while pending:
        chunk_df, depth = pending.pop()
        chunk = checkpoint_and_measure(chunk_df, overhead_bytes_sql)
        n_keys = 1 if chunk.is_small else chunk.frame.select(key_col).distinct().count()
        if n_keys > 1:
            n_buckets = min(
                n_keys, math.ceil(1.5 * chunk.size_bytes / max(chunk.limit, 1))
            )
            bucket_sql = f"pmod(xxhash64({depth}, {key_col}), {n_buckets})"
            pending += [
                (chunk.frame.where(f"{bucket_sql} = {i}"), depth + 1)
                for i in range(n_buckets)
            ]
        elif chunk.rows:
            yield chunk.frame.toArrow()


def with_join_hint(table: Measured) -> DataFrame:
    """Return the DataFrame with a broadcast hint if it is small, or a sort-merge hint otherwise."""
    return F.broadcast(table.frame) if table.is_small else table.frame.hint("merge")


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as cuts or run summaries, without a job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_as_literals(single_row_df: DataFrame) -> DataFrame:
    """Collect a single-row DataFrame and rebuild it from literal columns.

    Catalyst constant-folds these into filters, which can then be pushed down to a Parquet scan.
    """
    [row] = single_row_df.collect()
    literals = (
        F.lit(row[name]).cast(dtype).alias(name) for name, dtype in single_row_df.dtypes
    )
    return single_row_df.sparkSession.sql("SELECT 1").select(*literals)
