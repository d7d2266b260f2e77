"""Single-pass mining of frequent items and pairs with exact counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.support import pruning_support, meets_min_support
from basketmill.kernels.incidence import from_items
from basketmill.kernels.pairs import MAX_GRAM_ITEMS
from basketmill.operators.binning import Bins
from basketmill.operators.counting import (
    IS_PAIR,
    IS_TOTAL,
    Layout,
    as_itemsets,
    count_as_matrices,
    count_binned,
    count_items,
    count_itemsets,
    explode_itemsets,
    aggregate_occurrences,
)
from basketmill.plans.joins import join_group_column
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sieve import GROUP_HASH_FILTER, TABLE_HASH_FILTER, HashFilter
from basketmill.plans.sizing import checkpoint_and_measure


def frequent_itemsets(
    transactions: DataFrame,
    min_sup: float,
    repeats: bool = False,
    layout: Layout = "sparse",
) -> DataFrame:
    """Return ``(items, k, freq)`` for every item and pair that meets ``min_sup``."""
    return as_itemsets(
        count_frequent(transactions, min_sup, repeats=repeats, layout=layout)
    )


def frequent_items(
    transactions: DataFrame, min_sup: float, repeats: bool = False
) -> DataFrame:
    """Return ``(item, freq)`` for every item that meets ``min_sup``."""
    counts = count_items(transactions, repeats=repeats)
    return filter_frequent(counts, count_rows(transactions), min_sup).drop("m_rows")


def frequent_pairs(
    transactions: DataFrame, min_sup: float, repeats: bool = False
) -> DataFrame:
    """Return ``(item_a, item_b, freq)`` for every pair that meets ``min_sup``."""
    return (
        count_frequent(transactions, min_sup, repeats=repeats)
        .where(IS_PAIR)
        .drop("m_rows")
    )


def count_frequent(
    transactions: DataFrame,
    min_sup: float,
    by: Sequence[str] = (),
    repeats: bool = False,
    layout: Layout = "sparse",
) -> DataFrame:
    """Return count table rows that meet ``min_sup`` in their group, with the group's ``m_rows``.

    Rows with a null grouping key are excluded. In the sparse layout most pairs contain an
    infrequent item, so items are counted first and only frequent ones are paired.
    """
    totals = count_rows(transactions, by)
    if layout == "sparse":
        upper_bounds = (
            _compute_repeat_upper_bounds(transactions, by)
            if repeats
            else count_items(transactions, by)
        )
        candidate_items = filter_frequent(upper_bounds, totals, min_sup, by)
        count_fn = count_among_own if by else count_among
        counts = count_fn(transactions, candidate_items, by, repeats)
    else:
        counts = count_itemsets(transactions, by, repeats, layout)
    return filter_frequent(counts, totals, min_sup, by)


def count_frequent_binned(
    features: DataFrame, bins: Bins, min_sup: float, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_frequent``, but computed directly from a feature table and its bins."""
    return filter_frequent(
        count_binned(features, bins, by), count_rows(features, by), min_sup, by
    )


def count_among(
    transactions: DataFrame,
    wanted: DataFrame,
    by: Sequence[str] = (),
    repeats: bool = False,
) -> DataFrame:
    """Build a count table that includes all itemsets of ``wanted`` items and skips most others.

    All counts are exact. A small vocabulary is sent to every task, which then counts pairs of
    integer IDs. A large one is replaced by a hash filter, and pairs are generated in the JVM.
    """
    vocabulary = checkpoint_and_measure(wanted.select("item").distinct())
    if vocabulary.is_small and vocabulary.rows <= MAX_GRAM_ITEMS:
        read = partial(
            from_items, names=vocabulary.frame.toArrow()["item"].combine_chunks()
        )
        return count_as_matrices(transactions.select(*by, "items"), read, by, repeats)
    df = join_group_column(
        repartition_if_small(transactions),
        TABLE_HASH_FILTER.build(vocabulary.frame, "item"),
        "sieve",
    )
    return _count_candidates(df, TABLE_HASH_FILTER, by, repeats)


def count_among_own(
    transactions: DataFrame, wanted: DataFrame, by: Sequence[str], repeats: bool = False
) -> DataFrame:
    """Like ``count_among``, but ``wanted`` lists the candidate items per group."""
    df = join_group_column(
        repartition_if_small(transactions),
        GROUP_HASH_FILTER.build(wanted, "item", by),
        "sieve",
        by,
    )
    return _count_candidates(df, GROUP_HASH_FILTER, by, repeats)


def count_rows(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, m_rows)``, the support denominator, without reading the ``items`` column."""
    return transactions.groupBy(*by).agg(F.expr("count(*) AS m_rows"))


def get_stored_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, m_rows, n_parts)`` from a stored count table or its partial tables."""
    totals = counts.where(IS_TOTAL).groupBy(*by)
    return totals.agg(
        F.expr("coalesce(sum(freq), 0) AS m_rows"), F.expr("count(*) AS n_parts")
    )


def filter_frequent(
    counts: DataFrame, totals: DataFrame, min_sup: float, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose ``freq`` meets ``min_sup`` relative to their group's ``m_rows``."""
    return join_group_column(counts, totals, "m_rows", by).where(
        meets_min_support(min_sup)
    )


def prune_partial_counts(
    partial_counts: DataFrame,
    min_sup: float,
    by: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Prune a union of partial count tables before it is shuffled and summed.

    An itemset that is frequent across groups must be frequent in at least one group, and one of
    that group's partial counts must then reach the threshold divided by ``n_parts``. All partial
    counts for such itemsets are kept, so their sums are exact.

    ``totals`` is the result of ``get_stored_totals`` on ``partial_counts``. Passing it through
    ``collect_as_literals`` lets the candidate scan skip Parquet pages with only lower counts.
    """
    if totals is None:
        totals = get_stored_totals(partial_counts, by)
    avg_part_sizes = totals.selectExpr(*by, "try_divide(m_rows, n_parts) AS m_rows")
    candidates = filter_frequent(
        partial_counts, avg_part_sizes, pruning_support(min_sup), by
    )
    joined = join_group_column(
        partial_counts, TABLE_HASH_FILTER.build(candidates, "item_a, item_b"), "sieve"
    )
    return joined.where(TABLE_HASH_FILTER.passes_sql("item_a, item_b")).drop("sieve")


def _count_candidates(
    df: DataFrame, hash_filter: HashFilter, by: Sequence[str], repeats: bool
) -> DataFrame:
    predicate_sql = f"item IS NOT NULL AND {hash_filter.passes_sql('item')}"
    candidates = F.expr(f"filter(coalesce(items, array()), item -> {predicate_sql})")
    return aggregate_occurrences(
        explode_itemsets(
            df, candidates if repeats else F.array_distinct(candidates), by
        ),
        by,
    )


def _compute_repeat_upper_bounds(
    transactions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, item, freq)``: an upper bound on the count of any itemset with that item.

    With repeats, this can exceed the item's own count: in ``[a, b, b]``, a is counted once but
    (a, b) twice.
    """
    max_repeats_sql = "1 + size(items) - size(array_distinct(items))"
    return (
        transactions.selectExpr(*by, "items", f"{max_repeats_sql} AS most_copies")
        .selectExpr(*by, "most_copies", "explode_outer(items) AS item")
        .where("item IS NOT NULL")
        .groupBy(*by, "item")
        .agg(F.sum("most_copies").alias("freq"))
    )
