"""Exact counting prunes pairs that cannot be frequent without dropping any frequent pair."""

import pytest

from basketmill.operators.exact import mine_exact_itemsets
from tests.helpers import (
    brute_force_frequent,
    collect_counts,
    random_baskets,
    make_transactions,
)
from tests.scaling.helpers import work_done


def test_pairs_with_infrequent_items_are_pruned_before_aggregation(spark):
    baskets = [["a", "z", *(f"rare {row}-{i}" for i in range(50))] for row in range(40)]
    with work_done(spark) as metrics:
        itemsets, level_stats = mine_exact_itemsets(
            make_transactions(spark, baskets), 0.5
        )
    assert collect_counts(itemsets) == {("a",): 40, ("z",): 40, ("a", "z"): 40}
    assert [(s.k, s.m_rows, s.n_itemsets) for s in level_stats] == [
        (1, 40, 2),
        (2, 40, 1),
    ]
    assert 0 < metrics["rows_shuffled"] < 2 * sum(map(len, baskets))


@pytest.mark.parametrize("min_sup", [0, 0.15, 1])
@pytest.mark.usefixtures("either_path")
def test_null_empty_and_duplicate_rows_are_counted_exactly(spark, min_sup):
    baskets = random_baskets(60)
    df = make_transactions(spark, baskets)
    itemsets, _ = mine_exact_itemsets(df.union(df), min_sup)
    assert collect_counts(itemsets) == brute_force_frequent(baskets * 2, min_sup)


def test_pair_with_infrequent_item_can_be_frequent_when_counting_repeats(spark):
    baskets = [["a", "b", "b", "b"], None, []]
    itemsets, _ = mine_exact_itemsets(
        make_transactions(spark, baskets), 1, repeats=True
    )
    assert collect_counts(itemsets) == {("b",): 3, ("a", "b"): 3, ("b", "b"): 3}


def test_empty_table_has_no_itemsets(spark):
    itemsets, level_stats = mine_exact_itemsets(make_transactions(spark, []), 0.5)
    assert collect_counts(itemsets) == {}
    assert [(s.k, s.m_rows, s.n_itemsets) for s in level_stats] == [
        (1, 0, 0),
        (2, 0, 0),
    ]
