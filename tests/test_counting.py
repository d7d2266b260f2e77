import pytest

from basketmill import (
    as_itemsets,
    count_by_size,
    count_itemsets,
    frequent_items,
    frequent_itemsets,
    frequent_pairs,
    profile,
    top_itemsets,
)
from basketmill.functions.support import min_count
from basketmill.operators import counting
from basketmill.operators.compaction import compact_transactions
from basketmill.operators.frequent import count_frequent
from basketmill.operators.reports import compute_support_curve
from tests.helpers import (
    BASKETS,
    EDGE_CASE_ITEMS,
    brute_force_counts,
    brute_force_frequent,
    collect_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)

parametrize_layouts = pytest.mark.parametrize("layout", ["sparse", "dense"])


@parametrize_layouts
@pytest.mark.parametrize("repeats", [False, True])
def test_counts_match_brute_force_on_edge_case_rows(spark, layout, repeats):
    baskets = random_baskets(200)
    counts_df = count_itemsets(
        make_transactions(spark, baskets), repeats=repeats, layout=layout
    )
    assert collect_counts(as_itemsets(counts_df)) == brute_force_counts(
        baskets, repeats=repeats
    )


@parametrize_layouts
def test_null_and_empty_lists_count_as_transactions(spark, layout):
    frequent_df = frequent_itemsets(
        make_transactions(spark, BASKETS), 0.4, layout=layout
    )
    assert collect_counts(frequent_df) == {("a",): 5, ("b",): 4}


@parametrize_layouts
def test_support_threshold_is_computed_per_group(spark, layout):
    baskets = random_baskets(150)
    df = make_transactions(spark, baskets).selectExpr(
        "items", "nullif(least(tid % 6, 2), 0) AS shop"
    )
    frequent_rows = as_itemsets(
        count_frequent(df, 0.1, ["shop"], layout=layout), ["shop"]
    ).collect()
    for shop in (1, 2):
        shop_baskets = [
            basket for tid, basket in enumerate(baskets) if min(tid % 6, 2) == shop
        ]
        actual = {
            tuple(row.items): row.freq for row in frequent_rows if row.shop == shop
        }
        assert actual == brute_force_frequent(shop_baskets, 0.1)
    assert {row.shop for row in frequent_rows} == {1, 2}


@parametrize_layouts
def test_empty_table_has_no_itemsets(spark, layout):
    assert (
        frequent_itemsets(make_transactions(spark, []), 0.1, layout=layout).collect()
        == []
    )


def test_repeats_allow_frequent_pair_with_infrequent_item(spark, either_path):
    df = make_transactions(spark, [["a", "b", "b", "b"], ["c"], ["c"], ["d"]])
    assert collect_sorted_rows(frequent_items(df, 0.75, repeats=True)) == [("b", 3)]
    assert collect_sorted_rows(frequent_pairs(df, 0.75, repeats=True)) == [
        ("a", "b", 3),
        ("b", "b", 3),
    ]


def test_slicing_long_transactions_preserves_pair_counts(spark):
    baskets = [[f"{i % 17}" for i in range(length)] for length in range(22)] + [
        [None] * 9,
        None,
    ]
    counts_df = count_itemsets(
        make_transactions(spark, baskets), repeats=True, slice_items=4
    )
    assert collect_counts(as_itemsets(counts_df)) == brute_force_counts(
        baskets, repeats=True
    )
    assert counts_df.where(counting.IS_TOTAL).first().freq == len(baskets)


@pytest.mark.parametrize(
    ("min_sup", "m_rows", "expected"),
    [(0.005, 20000, 100), (0.005, 14743, 74), (0.07, 100, 8)],
)
def test_min_count_is_ceiling_of_floating_point_product(min_sup, m_rows, expected):
    assert min_count(min_sup, m_rows) == expected


@pytest.mark.parametrize("min_sup", [-0.1, 1.5, float("nan")])
def test_min_count_rejects_out_of_range_support(min_sup):
    with pytest.raises(ValueError, match="between 0 and 1"):
        min_count(min_sup, 10)


def test_totals_and_top_itemsets_use_inclusive_threshold(spark):
    frequent_df = frequent_itemsets(
        make_transactions(spark, BASKETS), 0.25, layout="dense"
    )
    assert tuple(count_by_size(frequent_df).first()) == (3, 3, 6)
    assert [row.items for row in top_itemsets(frequent_df, 3).collect()] == [
        ["a"],
        ["b"],
        ["a", "b"],
    ]


def test_support_curve_accumulates_from_highest_count(spark):
    curve_df = compute_support_curve(count_itemsets(make_transactions(spark, BASKETS)))
    assert collect_sorted_rows(curve_df) == [
        (1, 0.125, 4, 4, 8),
        (2, 0.25, 3, 3, 6),
        (3, 0.375, 3, 2, 5),
        (4, 0.5, 2, 0, 2),
        (5, 0.625, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    ("baskets", "expected"),
    [
        ([["a", "a", None], ["A"], [], None], (4, 2, 4 / 3, 3)),
        ([None], (1, 0, None, None)),
        ([], (0, 0, None, None)),
    ],
)
def test_profile(spark, baskets, expected):
    assert tuple(profile(make_transactions(spark, baskets)).first()) == expected


def test_compaction_preserves_edge_case_items_and_transaction_count(spark, either_path):
    baskets = [
        EDGE_CASE_ITEMS,
        [*EDGE_CASE_ITEMS, "rare", "a"],
        ["other", None],
        None,
        ["a"],
    ]
    compacted_df = compact_transactions(make_transactions(spark, baskets), 0.4)
    assert collect_sorted_rows(compacted_df) == [
        ([], 2),
        (sorted(EDGE_CASE_ITEMS), 2),
        (["a"], 1),
    ]


def test_dense_mining_scans_items_once_and_shuffles_only_counts(spark, tables, capsys):
    df = spark.read.parquet(f"{tables('sf0.001')}/collision_transactions.parquet")
    frequent_itemsets(df, 0.005, layout="dense").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema: struct<items:array<string>>") == 1
    assert plan.count("hashpartitioning") == 1
    assert "tid" not in plan and "Join" not in plan


def test_sparse_counting_scans_items_once_with_long_transaction(
    spark, tmp_path, capsys
):
    make_transactions(spark, [list(map(str, range(1200))), ["0", "1"]]).write.parquet(
        f"{tmp_path}/t"
    )
    counts_df = count_itemsets(spark.read.parquet(f"{tmp_path}/t"))
    counts_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<items:array<string>>") == 1
    pair_totals_df = counts_df.where(counting.IS_PAIR).selectExpr(
        "count(*)", "sum(freq)"
    )
    assert collect_sorted_rows(pair_totals_df) == [
        (1200 * 1199 // 2, 1200 * 1199 // 2 + 1)
    ]


def test_large_vocabulary_is_mined_in_jvm_without_join(spark, broadcast_limit, capsys):
    broadcast_limit(0)
    baskets = random_baskets(100)
    frequent_df = frequent_itemsets(make_transactions(spark, baskets), 0.15)
    assert collect_counts(frequent_df) == brute_force_frequent(baskets, 0.15)
    frequent_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Arrow", "Python", "Join"))
