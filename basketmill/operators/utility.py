"""High-utility itemset mining: find itemsets with a high total utility, regardless of support.

Unlike support, utility is not anti-monotone. An itemset's utility plus its remaining utility (that
of the later items in the same transactions) is an upper bound for its extensions (Liu and Qu, 2012),
so an itemset is extended only while that bound meets the threshold. Each level takes one
aggregation and one join.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize, materialize_as_parquet


def mine_high_utility_itemsets(line_items: DataFrame, min_share: Fraction) -> DataFrame:
    """Return ``(items, k, freq, utility)`` for itemsets with at least ``min_share`` of total utility.

    ``line_items`` has ``(tid, item, utility)`` with non-negative integer utilities. An itemset's
    utility is the sum of its items' utilities over the ``freq`` transactions that contain it.
    Itemsets with zero utility are excluded. Rows with a null item only count toward the total.
    """
    per_item = line_items.groupBy("tid", "item").agg(F.sum("utility").alias("utility"))
    entries_sql = "collect_list(struct(item, utility)) FILTER (WHERE item IS NOT NULL)"
    baskets = per_item.groupBy("tid").agg(
        F.expr(f"sort_array({entries_sql}) AS tail"), F.sum("utility").alias("total")
    )
    baskets = materialize_as_parquet(baskets.drop("tid"), "baskets")
    [(total_utility,)] = baskets.selectExpr(
        "sum(CAST(total AS decimal(38, 0)))"
    ).collect()
    threshold = max(1, math.ceil(min_share * int(total_utility or 0)))

    projection = baskets.selectExpr(
        "CAST(array() AS array<string>) AS items", "0L AS utility", "tail"
    )
    levels = []
    while True:
        extended = _extend_itemsets(repartition_if_small(projection))
        itemset_stats = extended.groupBy("items").agg(
            F.expr("count(*) AS freq"),
            F.sum("utility").alias("utility"),
            F.expr("sum(utility + rest) FILTER (WHERE rest IS NOT NULL) AS reach"),
        )
        level = materialize(
            itemset_stats.where(f"greatest(utility, reach) >= {threshold}")
        )
        levels.append(level.where(f"utility >= {threshold}"))
        candidates = checkpoint_and_measure(
            level.where(f"reach >= {threshold}").select("items")
        )
        if not candidates.rows:
            itemsets = reduce(DataFrame.unionByName, levels)
            return itemsets.selectExpr("items", "size(items) AS k", "freq", "utility")
        pruned = join_with_skew_handling(
            extended.where("rest IS NOT NULL"), candidates, ["items"], "semi"
        )
        projection = materialize_as_parquet(pruned.drop("rest"), "projection")


def _extend_itemsets(projection: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``tail``, with the remaining utility in ``rest``."""
    remaining_utility_sql = (
        "aggregate(tail.utility, 0L, (so_far, next) -> so_far + next)"
    )
    return (
        projection.selectExpr("*", "posexplode(tail) AS (place, added)")
        .selectExpr(
            "array_append(items, added.item) AS items",
            "utility + added.utility AS utility",
            "slice(tail, place + 2, size(tail)) AS tail",
        )
        .selectExpr("*", f"IF(size(tail) > 0, {remaining_utility_sql}, NULL) AS rest")
    )
