"""Exact top-N itemset mining without a minimum support threshold."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.operators.compaction import deduplicate_with_weights
from basketmill.operators.counting import IS_PAIR, as_itemsets, count_items
from basketmill.operators.frequent import count_among_own
from basketmill.operators.levelwise import mine_frequent_levels, union_levels
from basketmill.operators.projection import extend_projection, prune_projection, project
from basketmill.operators.reports import TOP_N, rank_itemsets
from basketmill.plans.joins import join_lookup
from basketmill.plans.ranking import top_n_per_group
from basketmill.plans.sizing import with_join_hint, checkpoint_and_measure
from basketmill.plans.workspace import materialize

# These settings affect performance only, not results.
PROBE_ITEMS = 256
PROBE_ITEMSETS = 100_000
BEAM_WIDTH = 1000


def find_top_items_and_pairs(
    transactions: DataFrame, by: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Return each group's top ``n`` items and top ``n`` pairs as ``(*by, k, rank, items, freq)``.

    Nearly all pairs within a group are rare, so not all are counted. Pairs of the group's top items
    give a frequency threshold, and a pair can meet it only if both its items do. Rows with a null
    in any ``by`` column are excluded.
    """

    def find_top_pairs(candidate_items: DataFrame) -> DataFrame:
        pairs = count_among_own(transactions, candidate_items, by).where(IS_PAIR)
        return rank_itemsets(as_itemsets(pairs, by), [*by, "k"], n)

    item_counts = materialize(count_items(transactions.dropna(subset=list(by)), by))
    ranked_items = materialize(
        top_n_per_group(item_counts, by, [F.desc("freq"), "item"], n)
    )
    thresholds = (
        find_top_pairs(ranked_items).where(f"rank = {n}").selectExpr(*by, "freq AS bar")
    )
    candidates = join_lookup(item_counts, thresholds, by, "left").where(
        "freq >= coalesce(bar, 1)"
    )
    top_items = ranked_items.selectExpr(
        *by, "1 AS k", "rank", "array(item) AS items", "freq"
    )
    return top_items.unionByName(find_top_pairs(candidates))


def find_top_itemsets_by_size(
    transactions: DataFrame, n: int = TOP_N, max_k: int = 5
) -> DataFrame:
    """Return ``(k, rank, items, freq)`` for the top ``n`` itemsets of each size up to ``max_k``.

    Mining at the frequency of the ``PROBE_ITEMS``-th item usually yields ``n`` itemsets of every
    size, in which case rarer itemsets cannot affect the result. Otherwise a beam search sets a
    threshold per size, and a branch-and-bound search explores every itemset that could meet it.
    """
    if n < 1 or max_k < 1:
        raise ValueError("n and max_k must be at least 1")
    probe_result = _find_top_at_probe_threshold(transactions, n, max_k)
    if probe_result is not None:
        return probe_result
    weighted_df = materialize(deduplicate_with_weights(transactions))
    thresholds = _beam_search(weighted_df, n, max_k, bars=None).where(f"rank = {n}")
    thresholds = checkpoint_and_measure(
        thresholds.selectExpr("k", "freq AS bar_freq", "items AS bar_items")
    )
    return _beam_search(weighted_df, n, max_k, with_join_hint(thresholds))


def _find_top_at_probe_threshold(
    transactions: DataFrame, n: int, max_k: int
) -> DataFrame | None:
    """Return the top itemsets, or None if the probe threshold yields too few or far too many."""
    counts = materialize(count_items(transactions))
    top_counts = (
        counts.select("freq").orderBy(F.desc("freq")).limit(PROBE_ITEMS + 1).collect()
    )
    threshold = top_counts[-1].freq + 1 if len(top_counts) > PROBE_ITEMS else 1
    items = checkpoint_and_measure(counts.where(f"freq >= {threshold}"))
    levels, n_itemsets = [], 0
    for level in mine_frequent_levels(
        transactions, items, transactions.count(), threshold, max_k
    ):
        levels.append(level)
        n_itemsets += level.where(f"size(items) < {max_k}").count()
        if n_itemsets > PROBE_ITEMSETS:
            return None
    top = materialize(rank_itemsets(union_levels(levels), ["k"], n))
    return top if threshold == 1 or top.count() == n * max_k else None


def _beam_search(
    weighted_df: DataFrame, n: int, max_k: int, bars: DataFrame | None
) -> DataFrame:
    """Extend itemsets in item order, keeping the beam and any that could meet the thresholds.

    ``bars`` holds the optional per-size thresholds. For each target size ``k``, an itemset's
    ``freq`` counts the rows with enough items left to reach that size, an upper bound on the
    frequency of any extension. If only one distinct row remains the bound is exact, so the top
    ``n`` such itemsets suffice. This avoids enumerating a long row's many equally frequent subsets.
    """
    projected, levels = project(weighted_df), []
    for size in range(1, max_k + 1):
        extended = extend_projection(projected)
        target_sizes_sql = (
            f"explode(sequence({size}, least({max_k}, {size} + n_left))) AS k"
        )
        upper_bounds = materialize(
            extended.selectExpr(target_sizes_sql, "items", "weight")
            .groupBy("k", "items")
            .agg(F.sum("weight").alias("freq"), F.expr("count(*) = 1 AS is_certain"))
        )
        beam = materialize(
            rank_itemsets(upper_bounds, ["k", "is_certain"], max(n, BEAM_WIDTH))
        )
        levels.append(beam.where(f"k = {size}").select("k", "items", "freq"))
        if size < max_k:
            should_extend = f"k > {size} AND (rank <= {n} OR NOT is_certain)"
            candidates = beam.where(should_extend).select("items")
            if bars is not None:
                candidates = candidates.union(
                    _filter_candidates(upper_bounds.where(f"k > {size}"), bars)
                )
            projected = prune_projection(extended, candidates)
    return rank_itemsets(reduce(DataFrame.unionByName, levels), ["k"], n)


def _filter_candidates(upper_bounds: DataFrame, bars: DataFrame) -> DataFrame:
    can_meet_threshold = "freq > bar_freq OR (freq = bar_freq AND items <= bar_items)"
    return (
        upper_bounds.where("NOT is_certain")
        .join(bars, "k")
        .where(can_meet_threshold)
        .select("items")
    )
