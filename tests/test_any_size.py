from unittest.mock import Mock

import pytest

from basketmill import all_frequent_itemsets, association_rules, fpgrowth_itemsets
from basketmill.operators import containment, levelwise, top_search
from basketmill.operators.condensed import find_closed_itemsets, find_maximal_itemsets
from basketmill.operators.rules import suggest_items
from basketmill.plans.sizing import create_local_df
from basketmill.queries import patterns
from tests.helpers import (
    BASKETS,
    as_set,
    brute_force_counts,
    brute_force_frequent,
    collect_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)

ROWS = random_baskets(120, longest=12)


@pytest.mark.parametrize("miner", [all_frequent_itemsets, fpgrowth_itemsets])
@pytest.mark.parametrize("max_k", [1, 2, 3, None])
def test_miners_match_brute_force(spark, miner, max_k):
    actual = collect_counts(miner(make_transactions(spark, ROWS), 0.03, max_k))
    assert actual == brute_force_frequent(ROWS, 0.03, max_k or 99)


@pytest.mark.parametrize(("look_ahead", "max_k"), [(0, None), (30, 4)])
def test_candidates_over_broadcast_limit_stay_distributed(
    spark, monkeypatch, broadcast_limit, look_ahead, max_k
):
    monkeypatch.setattr(levelwise, "LOOK_AHEAD_CANDIDATES", look_ahead)
    monkeypatch.setattr(levelwise, "_grid", grid_spy := Mock(wraps=levelwise._grid))
    broadcast_limit(1000)
    actual = collect_counts(
        all_frequent_itemsets(make_transactions(spark, ROWS), 0.05, max_k)
    )
    assert actual == brute_force_frequent(ROWS, 0.05, max_k or 99)
    assert grid_spy.called


def test_falls_back_to_joins_when_vocabulary_exceeds_bitmap_limit(spark, monkeypatch):
    monkeypatch.setattr(levelwise, "MAX_BITMAP_ITEMS", 3)
    actual = collect_counts(all_frequent_itemsets(make_transactions(spark, ROWS), 0.05))
    assert actual == brute_force_frequent(ROWS, 0.05, 99)


@pytest.mark.parametrize("baskets", [[], [None, []], [["a"], ["b"], ["c"]]])
def test_result_is_empty_when_no_itemset_is_frequent(spark, baskets):
    assert all_frequent_itemsets(make_transactions(spark, baskets), 0.5).collect() == []


def test_closed_and_maximal_itemsets(spark):
    frequent = all_frequent_itemsets(make_transactions(spark, BASKETS), 0.1)
    assert collect_counts(find_maximal_itemsets(frequent)) == {
        ("a", "b", "c"): 2,
        ("b", "d"): 1,
    }
    closed = {
        "".join(items) for items in collect_counts(find_closed_itemsets(frequent))
    }
    assert closed == {"a", "b", "ab", "ac", "bd", "abc"}


def test_rule_confidence_threshold_is_inclusive(spark):
    rules = association_rules(make_transactions(spark, BASKETS), 0.25)
    assert (["b"], "c", 2, 0.25, 0.5, pytest.approx(4 / 3)) in collect_sorted_rows(
        rules
    )
    assert rules.count() == 9


@pytest.mark.parametrize("bitmap_patterns", [0, 1000])
def test_suggests_missing_consequents_of_all_matching_rules(
    spark, monkeypatch, bitmap_patterns
):
    monkeypatch.setattr(containment, "MAX_BITMAP_PATTERNS", bitmap_patterns)
    rules = association_rules(make_transactions(spark, ROWS), 0.04)
    rule_rows = rules.select("antecedent", "consequent").collect()
    new_baskets = random_baskets(40, seed=5)
    expected = [
        (
            tid,
            sorted(
                {rhs for lhs, rhs in rule_rows if as_set(basket) >= set(lhs)}
                - as_set(basket)
            ),
        )
        for tid, basket in enumerate(new_baskets)
    ]
    assert (
        collect_sorted_rows(
            suggest_items(make_transactions(spark, new_baskets), rules, ["tid"])
        )
        == expected
    )


def rank_itemsets(counts: dict, n: int, max_k: int) -> list[tuple]:
    sorted_itemsets = sorted(counts, key=lambda items: (-counts[items], items))
    return [
        (k, rank, list(items), counts[items])
        for k in range(1, max_k + 1)
        for rank, items in enumerate(
            [items for items in sorted_itemsets if len(items) == k][:n], 1
        )
    ]


@pytest.mark.parametrize("probe_items", [256, 3])
def test_top_itemsets_match_brute_force_with_or_without_probe(
    spark, monkeypatch, probe_items
):
    monkeypatch.setattr(top_search, "PROBE_ITEMS", probe_items)
    monkeypatch.setattr(top_search, "BEAM_WIDTH", 1)
    baskets = random_baskets(80) + [["w", "x", "y", "z"]] * 4
    itemsets = top_search.find_top_itemsets_by_size(
        make_transactions(spark, baskets), n=3, max_k=4
    )
    assert collect_sorted_rows(itemsets) == rank_itemsets(
        brute_force_counts(baskets, 4), 3, 4
    )


def test_top_pairs_per_group_are_not_limited_to_top_items(spark):
    shops = {
        0: [["a"], ["b"], ["c"]] * 9 + [["a", "b", "c"]] * 2 + [["x", "y"]] * 3,
        1: ROWS,
    }
    rows = [
        (shop, basket)
        for shop, baskets in {**shops, None: ROWS}.items()
        for basket in baskets
    ]
    df = create_local_df(spark, rows, "shop int, items array<string>")
    assert collect_sorted_rows(
        top_search.find_top_items_and_pairs(df, ["shop"], n=3)
    ) == [
        (shop, *row)
        for shop, baskets in shops.items()
        for row in rank_itemsets(brute_force_counts(baskets), 3, 2)
    ]


def test_top_itemsets_do_not_enumerate_tied_subsets_of_long_basket(spark):
    long_basket = [f"{i:03d}" for i in range(300)]
    df = make_transactions(spark, [long_basket] * 3 + [["x", "y"]] * 5)
    expected = rank_itemsets(
        brute_force_counts([long_basket[:10]] * 3 + [["x", "y"]] * 5, 5), 2, 5
    )
    assert (
        collect_sorted_rows(top_search.find_top_itemsets_by_size(df, n=2)) == expected
    )


def test_top_basket_itemsets_match_ranked_fpgrowth_results(spark, tables):
    baskets = spark.read.parquet(f"{tables('sf0.001')}/baskets.parquet")
    expected = rank_itemsets(collect_counts(fpgrowth_itemsets(baskets, 0.005)), 10, 5)
    assert (
        collect_sorted_rows(patterns.top_itemsets_by_size(spark, tables("sf0.001")))
        == expected
    )
