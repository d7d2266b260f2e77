"""Wrapper for MLlib's FP-Growth with the same interface as the other miners."""

import math
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import non_null_items
from basketmill.functions.literals import array_literal
from basketmill.functions.support import validate_support, min_count
from basketmill.kernels.incidence import number_items
from basketmill.plans.partitioning import get_parallelism, repartition_if_small
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import materialize_as_parquet

# A run is a batch of identical rows. These limit the FP-tree paths and input rows per task.
RUNS_PER_TASK = 1 << 15
ROWS_PER_RUN = 64
MAX_TREES = 4096
MAX_NUMBERED_ITEMS = 10_000


def fpgrowth_itemsets(
    transactions: DataFrame,
    min_sup: float,
    max_k: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``(items, k, freq)`` for sets of up to ``max_k`` distinct items meeting ``min_sup``.

    FP-Growth mines all sizes before ``max_k`` is applied and keeps entire trees in memory. Use it
    to cross-check other miners on sparse data; it does not finish on wide, dense data at low
    support. Unless ``num_partitions`` is set, each frequent item's tree is mined in its own task.
    """
    threshold = max(1, min_count(min_sup, transactions.count()))
    distinct_df = (
        repartition_if_small(transactions.select("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    # MLlib rejects duplicate items and would exclude null arrays from the transaction count.
    weighted_df = materialize_as_parquet(
        distinct_df.select(non_null_items().alias("items"), "weight"), "distinct-rows"
    )
    occurrences = weighted_df.selectExpr("explode(items) AS item", "weight")
    counts = occurrences.groupBy("item").agg(F.sum("weight").alias("freq"))
    frequent_items = checkpoint_and_measure(counts.where(f"freq >= {threshold}"))
    weighted_df, decoded_items = _encode_item_ids(weighted_df, frequent_items)
    if num_partitions is None:
        num_partitions = min(max(1, frequent_items.rows), MAX_TREES)
    miner = FPGrowth(minSupport=validate_support(min_sup), numPartitions=num_partitions)
    itemsets = miner.fit(_expand_to_sorted_partitions(weighted_df)).freqItemsets.select(
        F.sort_array(decoded_items).alias("items"), F.size("items").alias("k"), "freq"
    )
    return itemsets if max_k is None else itemsets.where(f"k <= {int(max_k)}")


def _encode_item_ids(
    weighted_df: DataFrame, frequent_items: Measured
) -> tuple[DataFrame, Column]:
    """Return encoded ``(items, weight)`` rows for MLlib and a column that decodes ``items``.

    MLlib caches every row, so only frequent items are kept, encoded as integer IDs. Encoding is
    skipped if the vocabulary is too large to send to every task.
    """
    if not frequent_items.is_small or frequent_items.rows > MAX_NUMBERED_ITEMS:
        return weighted_df, F.col("items")
    ranked = frequent_items.frame.toArrow().sort_by(
        [("freq", "descending"), ("item", "ascending")]
    )
    item_names = ranked["item"].combine_chunks()
    encode = partial(number_items, names=item_names)
    encoded_df = repartition_if_small(weighted_df).mapInArrow(
        encode, "items array<int>, weight bigint"
    )
    vocabulary = array_literal(item_names.to_pylist(), "array<string>")
    decoded_items = F.transform("items", lambda item_id: F.get(vocabulary, item_id))
    return (
        encoded_df.groupBy("items").agg(F.sum("weight").alias("weight")),
        decoded_items,
    )


def _expand_to_sorted_partitions(weighted_df: DataFrame) -> DataFrame:
    """Replicate each row ``weight`` times in bounded partitions, as MLlib has no row weights.

    Each task builds FP-trees from its rows and shuffles them. Rows with a common prefix are
    co-located so each path is built once rather than in every task. Very frequent rows are split
    across tasks to avoid skew.
    """
    chunk_starts_sql = (
        f"explode(sequence(0, weight - 1, {ROWS_PER_RUN * RUNS_PER_TASK})) AS first"
    )
    chunk_end_sql = f"least(weight, first + {ROWS_PER_RUN * RUNS_PER_TASK}) - 1"
    runs = (
        weighted_df.selectExpr("*", chunk_starts_sql)
        .selectExpr(
            "*", f"explode(sequence(first, {chunk_end_sql}, {ROWS_PER_RUN})) AS start"
        )
        .selectExpr(
            "items", "start", f"int(least({ROWS_PER_RUN}, weight - start)) AS n_rows"
        )
    )
    runs = materialize_as_parquet(runs, "runs-of-rows")
    num_partitions = max(get_parallelism(runs), math.ceil(runs.count() / RUNS_PER_TASK))
    return (
        runs.repartitionByRange(num_partitions, "items", "start")
        .sortWithinPartitions("items")
        .selectExpr("explode(array_repeat(items, n_rows)) AS items")
    )
