"""Reference implementation of item and pair counting, used as ground truth for the miners."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import non_null_items
from basketmill.functions.support import min_count
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import Measured, with_join_hint, checkpoint_and_measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ItemsetSizeStats:
    """Statistics from counting itemsets of size ``k``."""

    k: int
    m_rows: int
    min_count: int
    n_itemsets: int
    time_sec: float


def mine_exact_itemsets(
    transactions: DataFrame, min_sup: float, repeats: bool = False
) -> tuple[DataFrame, list[ItemsetSizeStats]]:
    """Return ``(items, k, freq)`` for frequent items and pairs, plus the stats logged per size.

    Occurrences are exploded and grouped without hash filters, matrices or bitmaps, so this shares
    no counting code or counts with the miners it validates.
    """
    m_rows = transactions.count()
    threshold = min_count(min_sup, m_rows)
    sorted_items = F.sort_array(non_null_items(repeats=repeats)).alias("ordered")
    items = repartition_if_small(transactions.select("items")).select(sorted_items)
    items = items.selectExpr("*", "posexplode_outer(ordered) AS (place, a)").where(
        "a IS NOT NULL"
    )
    levels, stats = [], []
    for k in (1, 2):
        start_time = time.perf_counter()
        occurrences = (
            items.select("a")
            if k == 1
            else _generate_candidate_pairs(items, levels[0], repeats)
        )
        frequent = (
            occurrences.groupBy(occurrences.columns)
            .count()
            .where(f"count >= {threshold}")
        )
        output_exprs = (
            f"array({', '.join(occurrences.columns)}) AS items",
            f"{k} AS k",
            "count AS freq",
        )
        levels.append(checkpoint_and_measure(frequent.selectExpr(*output_exprs)))
        n_itemsets = levels[-1].rows
        stats.append(
            ItemsetSizeStats(
                k, m_rows, threshold, n_itemsets, time.perf_counter() - start_time
            )
        )
        log.info("exact count: %s", stats[-1])
    return DataFrame.unionByName(*(level.frame for level in levels)), stats


def _generate_candidate_pairs(
    items: DataFrame, frequent_items: Measured, repeats: bool
) -> DataFrame:
    """Return ``(a, b)`` for every occurrence of a candidate pair.

    A pair's support cannot exceed that of either item, so tasks only need to count pairs of
    frequent items. This pruning is skipped if there are too many frequent items to broadcast, or
    if ``repeats`` is set: in ``[a, b, b]``, a is counted once but (a, b) twice.
    """
    if repeats or not frequent_items.is_small:
        return _explode_pairs(items)
    frequent_a = with_join_hint(frequent_items.renamed(a="items[0]"))
    frequent_b = with_join_hint(frequent_items.renamed(b="items[0]"))
    return (
        _explode_pairs(items.join(frequent_a, "a", "semi"))
        .join(frequent_b, "b", "semi")
        .select("a", "b")
    )


def _explode_pairs(items: DataFrame) -> DataFrame:
    """Pair each exploded item with every later item in its transaction, returning ``(a, b)``."""
    pairs = items.selectExpr(
        "*", "explode_outer(sequence(place, size(ordered) - 1)) AS other"
    )
    return pairs.where("other > place").selectExpr("a", "ordered[other] AS b")
