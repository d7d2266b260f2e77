"""Extend itemsets one item at a time using only ``explode``, joins and aggregations.

A projected table has one ``(items, tail, weight)`` row per weighted transaction and candidate
itemset it contains. ``tail`` holds the transaction's items that come after that itemset.
"""

from pyspark.sql import DataFrame

from basketmill.plans.joins import join_lookup
from basketmill.plans.workspace import materialize


def project(weighted_df: DataFrame) -> DataFrame:
    """Project weighted transactions onto the empty itemset."""
    return weighted_df.selectExpr(
        "CAST(array() AS array<string>) AS items", "items AS tail", "weight"
    )


def extend_projection(projected: DataFrame) -> DataFrame:
    """Emit one row per tail item, with that item appended to the itemset.

    ``n_left`` is the size of the new tail, so callers that need only the size avoid an array copy.
    """
    return projected.selectExpr("*", "posexplode(tail) AS (place, item)").selectExpr(
        "array_append(items, item) AS items",
        "slice(tail, place + 2, size(tail)) AS tail",
        "size(tail) - place - 1 AS n_left",
        "weight",
    )


def prune_projection(projected: DataFrame, candidates: DataFrame) -> DataFrame:
    """Checkpoint the rows whose itemset is in ``candidates`` and can still be extended."""
    extendable = projected.where("n_left > 0")
    return materialize(
        join_lookup(extendable, candidates.select("items"), ["items"], "semi")
    )
