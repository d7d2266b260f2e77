"""Positive and negative associations between item pairs. An item counts once per transaction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import non_null_items
from basketmill.functions.support import exact_product_sql, meets_min_support
from basketmill.operators.counting import (
    IS_ITEM,
    IS_PAIR,
    IS_TOTAL,
    Layout,
    count_items,
    count_itemsets,
    explode_itemsets,
    aggregate_occurrences,
)
from basketmill.operators.frequent import count_among, count_frequent, count_rows
from basketmill.operators.reports import TOP_N, rank_with_group_total
from basketmill.plans.joins import join_group_column, join_with_skew_handling
from basketmill.plans.partitioning import get_parallelism, repartition_if_small
from basketmill.plans.ranking import with_running_totals
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import materialize

MAX_COMMON_ITEMS = 1 << 18


def with_item_counts(
    pairs: DataFrame, items: Measured, how: str = "inner"
) -> DataFrame:
    """Add ``freq_a`` and ``freq_b`` to pairs from an ``(item, freq)`` lookup table."""
    pairs = join_with_skew_handling(
        pairs, items.renamed(item_a="item", freq_a="freq"), ["item_a"], how
    )
    return join_with_skew_handling(
        pairs, items.renamed(item_b="item", freq_b="freq"), ["item_b"], how
    )


def pair_measures(
    transactions: DataFrame, min_sup: float, layout: Layout = "sparse"
) -> DataFrame:
    """Return every frequent pair with its item counts, support, both confidences and lift."""
    return _frequent_pairs_with_item_counts(transactions, min_sup, layout).selectExpr(
        "item_a",
        "item_b",
        "freq",
        "freq_a",
        "freq_b",
        "freq / m_rows AS support",
        "freq / freq_a AS confidence_ab",
        "freq / freq_b AS confidence_ba",
        "CAST(freq AS double) * m_rows / (CAST(freq_a AS double) * freq_b) AS lift",
    )


def strong_pairs(transactions: DataFrame, min_sup: float, min_lift: int) -> DataFrame:
    """Return ``(item_a, item_b)`` for frequent pairs whose exact lift is at least ``min_lift``."""
    scaled_observed = exact_product_sql("freq", "m_rows")
    scaled_expected = exact_product_sql("freq_a", "freq_b")
    pairs = _frequent_pairs_with_item_counts(transactions, min_sup, "sparse")
    return pairs.where(f"{scaled_observed} >= {min_lift} * {scaled_expected}").select(
        "item_a", "item_b"
    )


def top_partners(transactions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return ``(item, rank, partner, freq, confidence)`` for each item's top co-occurring items."""
    directed_pairs = (
        count_itemsets(transactions)
        .where(f"NOT ({IS_TOTAL})")
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)", "freq"
        )
        .where("item IS NOT NULL")
    )
    return rank_with_group_total(
        directed_pairs, ["item"], ["partner"], n, "item_freq"
    ).selectExpr("item", "rank", "partner", "freq", "freq / item_freq AS confidence")


def negatively_associated_pairs(
    transactions: DataFrame, min_sup: float, min_expected: int = 5, min_ratio: int = 4
) -> DataFrame:
    """Return ``(item_a, item_b, freq, expected)`` for negatively associated frequent items.

    A pair is reported if its expected count under independence is at least ``min_expected`` and at
    least ``min_ratio`` times its observed count. That includes pairs that never occur, so
    candidates are generated by pairing each frequent item with every item ranked above it by
    frequency. There are at most (mean row length / ``min_sup``) such items, for any row count.
    """
    counts = join_group_column(
        count_items(transactions), count_rows(transactions), "m_rows"
    )
    frequent = materialize(counts.where(meets_min_support(min_sup)))
    items = checkpoint_and_measure(
        with_running_totals(frequent, "freq", {"place": "1"}, ["item"])
    )
    left_items = items.frame.where("place > 1").repartition(get_parallelism(frequent))
    partner_ranks = left_items.selectExpr(
        "item", "freq AS freq_a", "m_rows", "explode(sequence(1, place - 1)) AS place"
    )
    scaled_expected = exact_product_sql("freq_a", "freq_b")
    candidates = (
        join_with_skew_handling(
            partner_ranks,
            items.renamed(place="place", other="item", freq_b="freq"),
            ["place"],
        )
        .where(f"{scaled_expected} >= {min_expected} * m_rows")
        .selectExpr(
            "*", "least(item, other) AS item_a", "greatest(item, other) AS item_b"
        )
    )
    observed_pairs = count_among(transactions, frequent).where(IS_PAIR)
    return (
        candidates.join(observed_pairs.hint("merge"), ["item_a", "item_b"], "left")
        .fillna({"freq": 0})
        .where(
            f"{min_ratio} * {exact_product_sql('freq', 'm_rows')} <= {scaled_expected}"
        )
        .selectExpr(
            "item_a",
            "item_b",
            "freq",
            f"CAST({scaled_expected} AS double) / m_rows AS expected",
        )
    )


def correlated_pairs(
    transactions: DataFrame, min_jaccard: float = 0.5, min_rows: int = 5
) -> DataFrame:
    """Return pairs of items, each in at least ``min_rows`` rows, that meet ``min_jaccard``.

    The result is exact. Two items can only qualify if their counts are within a factor of
    ``min_jaccard``, which prunes most pairs before the shuffle: those of a common item with a
    rare one. That filter only needs the counts of the common items, whose number is bounded.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard!r}"
        )
    items = checkpoint_and_measure(
        count_items(transactions).where(f"freq >= {int(min_rows)}")
    )
    [(occurrences,)] = items.frame.selectExpr("coalesce(sum(freq), 0)").collect()
    min_common_freq = max(min_rows, math.ceil(occurrences / MAX_COMMON_ITEMS))
    common = checkpoint_and_measure(items.frame.where(f"freq >= {min_common_freq}"))

    pairs = explode_itemsets(
        repartition_if_small(transactions.select("items")), non_null_items()
    ).where(IS_PAIR)
    if common.is_small:
        smaller_freq = f"least(coalesce(freq_a, {min_common_freq - 1}), coalesce(freq_b, {min_common_freq - 1}))"
        pairs = with_item_counts(pairs, common, "left").where(
            f"{smaller_freq} >= {min_rows} AND {smaller_freq} / greatest(freq_a, freq_b, 1) >= {min_jaccard}D"
        )
    min_overlap = math.floor(2 * min_rows * min_jaccard / (1 + min_jaccard))
    return (
        with_item_counts(
            aggregate_occurrences(pairs).where(f"freq >= {min_overlap}"), items
        )
        .select("item_a", "item_b", "freq_a", "freq_b", "freq")
        .withColumn("jaccard", F.expr("freq / (freq_a + freq_b - freq)"))
        .where(f"jaccard >= {min_jaccard}D")
    )


def _frequent_pairs_with_item_counts(
    transactions: DataFrame, min_sup: float, layout: Layout
) -> DataFrame:
    frequent = materialize(count_frequent(transactions, min_sup, layout=layout))
    items = checkpoint_and_measure(
        frequent.where(IS_ITEM).selectExpr("item_a AS item", "freq")
    )
    return with_item_counts(frequent.where(IS_PAIR), items)
