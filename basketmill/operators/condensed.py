"""Condensed representations of frequent itemsets: closed and maximal itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no equally frequent superset. All other counts derive from these."""
    return (
        _with_max_superset_freq(itemsets)
        .where("superset_freq < freq")
        .drop("superset_freq")
    )


def find_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no frequent superset."""
    return (
        _with_max_superset_freq(itemsets)
        .where("superset_freq = 0")
        .drop("superset_freq")
    )


def _with_max_superset_freq(itemsets: DataFrame) -> DataFrame:
    """Add the highest count among each itemset's frequent supersets, or 0 if there are none.

    Support is anti-monotone, so each itemset only needs to emit its count to the subsets with one
    item fewer. This avoids pairwise comparison of itemsets.
    """
    itemset_counts = itemsets.selectExpr("items", "freq", "0L AS superset_freq")
    superset_counts = (
        itemsets.where("k > 1")
        .selectExpr("items", "freq", "explode(items) AS dropped")
        .selectExpr(
            "array_remove(items, dropped) AS items",
            "0L AS freq",
            "freq AS superset_freq",
        )
    )
    return (
        itemset_counts.unionByName(superset_counts)
        .groupBy("items")
        .agg(F.max("freq").alias("freq"), F.max("superset_freq").alias("superset_freq"))
        .selectExpr("items", "size(items) AS k", "freq", "superset_freq")
    )
