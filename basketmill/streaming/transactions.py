"""Streaming jobs that write transaction tables for itemset mining."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from basketmill.operators.latest import latest_revisions
from basketmill.sources.cuts import read_bins
from basketmill.sources.merge_table import MergeTable
from basketmill.streaming.job import StreamJob, TableJob


class CurrentTransactions(TableJob):
    """Upserts by ``tid``, keeping the highest revision despite duplicate or out-of-order rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{folder}/transactions"
        self.table = MergeTable(
            spark, path, latest_revisions, sort_by=["tid"], key=["tid"]
        )
        self.tables = [self.table]

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.table.add(load_id, latest_revisions(batch_df))

    def result(self) -> DataFrame:
        return self.table.read()


class FeatureEncoder(StreamJob):
    """Encodes incoming feature rows with stored cut points and appends them to ``transactions``.

    The job is stateless, never refits the bins and does not shuffle. The file sink's metadata log
    hides files written by incomplete batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cuts_path: str, keep: Sequence[str] = ()
    ):
        self.bins = read_bins(spark, cuts_path)
        digest = hashlib.sha256(repr(self.bins).encode()).hexdigest()
        super().__init__(spark, folder, cuts=digest, keep=keep)
        self.keep = keep
        self.output_path = f"{folder}/transactions"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        encoded_df = self.bins.encode(stream_df, self.keep)
        return encoded_df.writeStream.format("parquet").option("path", self.output_path)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path)
