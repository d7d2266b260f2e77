"""Approximate queries with stated error bounds, used to plan or replace an exact run."""

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP
from basketmill.operators import sketches
from basketmill.operators.sampling import estimate_frequent_itemsets
from basketmill.sources.tables import read_table


def approx_itemset_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and pairs in the baskets, per source and overall."""
    return sketches.estimate_itemset_cardinality(
        read_table(spark, data_dir, "baskets"), "source_id"
    )


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product items and pairs in a random sample, logging its size and seed."""
    transactions = read_table(spark, data_dir, "product_transactions")
    return estimate_frequent_itemsets(transactions, MIN_SUP, layout="dense").itemsets


def heavy_hitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent basket pairs in one pass, with counts accurate to 0.05% of the row count."""
    return sketches.find_heavy_hitter_pairs(
        read_table(spark, data_dir, "baskets"), MIN_SUP, 0.0005
    )
