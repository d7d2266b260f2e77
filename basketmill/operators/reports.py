"""Summaries of transaction tables and mined itemsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmill.operators.counting import IS_ITEM, IS_PAIR, IS_TOTAL
from basketmill.plans.joins import join_group_column
from basketmill.plans.ranking import top_n_per_group, with_running_totals
from basketmill.plans.workspace import materialize

TOP_N = 10


def profile(transactions: DataFrame) -> DataFrame:
    """Compute a one-row summary ``(m, n, avg_len, max_len)`` in a single scan.

    ``m`` is the row count and ``n`` the number of distinct non-null items. Lengths are measured on
    the non-null arrays as stored, and are null if there are no such arrays.
    """
    # Count each transaction once: on its first item, or on its null row if it has no items.
    occurrences = transactions.selectExpr(
        "items", "array_size(items) AS length"
    ).selectExpr("length", "posexplode_outer(items) AS (place, item)")
    is_first = "coalesce(place, 0) = 0"
    per_item = occurrences.groupBy("item").agg(
        F.expr(f"count_if({is_first}) AS n_rows"),
        F.expr(f"count(length) FILTER (WHERE {is_first}) AS n_lists"),
        F.expr("count(place) AS n_places"),
        F.max("length").alias("length"),
    )
    return per_item.selectExpr(
        "coalesce(sum(n_rows), 0) AS m",
        "count(item) AS n",
        "try_divide(sum(n_places), sum(n_lists)) AS avg_len",
        "max(length) AS max_len",
    )


def count_by_size(itemsets: DataFrame) -> DataFrame:
    """Count itemsets by size, returning one ``(n_items, n_pairs, n_itemsets)`` row."""
    return itemsets.selectExpr(
        "count_if(k = 1) AS n_items",
        "count_if(k = 2) AS n_pairs",
        "count(*) AS n_itemsets",
    )


def top_itemsets(itemsets: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` itemsets of any size, ordered by descending ``freq``, then ``items``."""
    return itemsets.orderBy(F.desc("freq"), "items").limit(n)


def rank_itemsets(itemsets: DataFrame, by: Sequence[str], n: int = TOP_N) -> DataFrame:
    """Return ``(*by, rank, items, freq)`` for the ``n`` most frequent itemsets in each group."""
    ranked = top_n_per_group(itemsets, by, [F.desc("freq"), "items"], n)
    return ranked.select(*by, "rank", "items", "freq")


def rank_with_group_total(
    counts: DataFrame,
    by: Sequence[str],
    tiebreak_cols: Sequence[str],
    n: int,
    total_col: str,
) -> DataFrame:
    """Return each group's top ``n`` rows by ``freq``, with the group total in ``total_col``.

    Each group must contain one total row, with nulls in ``tiebreak_cols``. That row sorts first, so
    the total is available in the same window without a join.
    """
    ranked = top_n_per_group(counts, by, [F.desc("freq"), *tiebreak_cols], n + 1)
    return ranked.withColumns(
        {
            total_col: F.max("freq").over(Window.partitionBy(*by)),
            "rank": F.expr("rank - 1"),
        }
    ).where("rank > 0")


def compute_support_curve(counts: DataFrame) -> DataFrame:
    """Count the items and pairs at or above each distinct frequency in ``counts``."""
    histogram = materialize(
        counts.groupBy("freq").agg(
            F.expr(f"count_if({IS_ITEM}) AS items_at"),
            F.expr(f"count_if({IS_PAIR}) AS pairs_at"),
            F.expr(f"bool_or({IS_TOTAL}) AS is_total"),
        )
    )
    curve = with_running_totals(
        histogram.where("items_at + pairs_at > 0"),
        "freq",
        {"n_items": "items_at", "n_pairs": "pairs_at"},
    )
    total = histogram.where("is_total").selectExpr("freq AS m_rows")
    return join_group_column(curve, total, "m_rows").selectExpr(
        "freq AS min_count",
        "freq / m_rows AS support",
        "n_items",
        "n_pairs",
        "n_items + n_pairs AS n_itemsets",
    )
