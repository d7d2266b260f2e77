import random
from datetime import date, datetime

from basketmill.operators.associations import (
    negatively_associated_pairs,
    correlated_pairs,
    top_partners,
)
from basketmill.operators.components import connected_components
from basketmill.operators.containment import compute_watchlist_support
from basketmill.operators.contrast import compute_monthly_changes
from basketmill.operators.cover import greedy_pair_cover
from basketmill.plans.sizing import create_local_df
from tests.helpers import (
    BASKETS,
    NAN,
    brute_force_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)


def test_top_partners_handles_pair_count_tied_with_item_total(spark):
    partners = top_partners(
        make_transactions(spark, [["a", ""], ["a", "", "b"], ["z"]]), n=1
    )
    assert collect_sorted_rows(partners) == [
        ("", 1, "a", 2, 1.0),
        ("a", 1, "", 2, 1.0),
        ("b", 1, "", 1, 1.0),
    ]


def test_negative_associations_include_pairs_that_never_cooccur(spark):
    baskets = [["a", "x"]] * 19 + [["b"]] * 19 + [["b", "x"], ["a"]]
    pairs = negatively_associated_pairs(make_transactions(spark, baskets), 0.1)
    assert collect_sorted_rows(pairs) == [("a", "b", 0, 10.0), ("b", "x", 1, 10.0)]


def test_correlated_pairs_are_exact_with_low_common_item_limit(
    spark, monkeypatch, either_path
):
    monkeypatch.setattr("basketmill.operators.associations.MAX_COMMON_ITEMS", 16)
    baskets = random_baskets(100) + [["p", "q"]] * 5 + [["r", "s"]] * 4
    counts = brute_force_counts(baskets)
    expected = []
    for (a, b), pair_count in sorted(
        entry for entry in counts.items() if len(entry[0]) == 2
    ):
        jaccard = pair_count / (counts[a,] + counts[b,] - pair_count)
        if min(counts[a,], counts[b,]) >= 5 and jaccard >= 0.2:
            expected.append((a, b, counts[a,], counts[b,], pair_count, jaccard))
    assert (
        collect_sorted_rows(correlated_pairs(make_transactions(spark, baskets), 0.2))
        == expected
    )


def test_connected_components_on_long_path_graph(spark):
    path = [f"{i:02d}" for i in range(60)]
    random.Random(3).shuffle(path)
    edges = [tuple(sorted(edge)) for edge in zip(path, path[1:])] + [
        ("x", "z"),
        ("y", "z"),
    ]
    actual = collect_sorted_rows(
        connected_components(
            create_local_df(spark, edges, "item_a string, item_b string")
        )
    )
    endpoints = {path[0], path[-1]}
    assert actual[:60] == [
        (item, "00", 60, 1 if item in endpoints else 2) for item in sorted(path)
    ]
    assert actual[60:] == [("x", "x", 3, 1), ("y", "x", 3, 1), ("z", "x", 3, 2)]


def test_greedy_cover_breaks_ties_by_item_and_stops_at_zero_gain(spark, either_path):
    assert collect_sorted_rows(
        greedy_pair_cover(make_transactions(spark, BASKETS), 0.25)
    ) == [
        (1, "a", "b", 3, 3, 3),
        (2, "a", "c", 3, 1, 4),
    ]


def test_watchlist_support_with_edge_case_entries(spark, either_path):
    entries = [
        (1, ["c", "a", "a", None, "b"], 0.25),
        (2, ["a", "b", "c"], 0.26),
        (3, ["a", "unknown"], 0.0),
        (4, ["d"], NAN),
        (5, ["d"], 7.0),
        (6, [None], None),
        (7, None, 0.1),
    ]
    watchlist = create_local_df(
        spark, entries, "watch_id bigint, items array<string>, min_sup double"
    )
    assert collect_sorted_rows(
        compute_watchlist_support(make_transactions(spark, BASKETS), watchlist)
    ) == [
        (1, 3, 2, True),
        (2, 3, 2, False),
        (3, 2, 0, False),
        (4, 1, 1, True),
        (5, 1, 1, True),
    ]


def test_monthly_changes_report_exact_counts_and_skip_gaps(spark):
    months = {1: ["ab", "a", "ac", "c"], 2: ["b", "bc", "ac", ""], 4: ["z"]}
    rows = [
        (datetime(2025, m, 1), list(items))
        for m, baskets in months.items()
        for items in baskets
    ]
    df = create_local_df(
        spark, [*rows, (None, ["a"])], "at timestamp_ntz, items array<string>"
    )
    february = date(2025, 2, 1)
    assert collect_sorted_rows(compute_monthly_changes(df, "at", 0.5)) == [
        (february, ["a"], 3, 1, "vanished"),
        (february, ["b"], 1, 2, "emerged"),
        (february, ["c"], 2, 2, "stayed"),
    ]
