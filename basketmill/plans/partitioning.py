"""Repartitioning for inputs that are small on disk but expensive to process per row."""

from pyspark.sql import DataFrame

# Spark's minimum split size for a file scan (spark.sql.files.openCostInBytes).
MIN_SPLIT_BYTES = 4 << 20


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for its scan to use them all.

    A larger input is returned unchanged, so this never shuffles more than a few megabytes of input
    per core. Sizes come from plan statistics, so no Spark job is triggered.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    cores = get_parallelism(df)
    needs_repartition = (
        size_bytes < cores * MIN_SPLIT_BYTES // 2 and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if needs_repartition else df
