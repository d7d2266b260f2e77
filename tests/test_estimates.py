import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest

from basketmill import first_n
from basketmill.operators import sampling, sketches
from basketmill.plans.sizing import create_local_df
from basketmill.queries import estimates, features
from tests.helpers import (
    as_set,
    assert_near_decile,
    brute_force_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
    sorted_valid_values,
)


@pytest.mark.parametrize("merged_rows", [10, 1_000_000])
def test_first_n_returns_same_rows_with_or_without_key_cutoff(
    spark, monkeypatch, merged_rows
):
    monkeypatch.setattr(sampling, "MAX_MERGED_ROWS", merged_rows)
    keys = [2**60 + i // 2 for i in range(2000)]
    random.Random(0).shuffle(keys)
    sample_df = first_n(
        create_local_df(spark, [(key,) for key in keys], "tid bigint"), ["tid"], 5
    )
    assert collect_sorted_rows(sample_df) == list(enumerate(sorted(keys)[:5], 1))


def test_sampled_support_estimates_are_within_tolerance(spark):
    baskets = random_baskets(20_000)
    estimate = sampling.estimate_frequent_itemsets(
        make_transactions(spark, baskets), 0.2, risk=1e-6, seed=7
    )
    actual = {tuple(row.items): row.est_support for row in estimate.itemsets.collect()}
    expected = {
        items: count / len(baskets)
        for items, count in brute_force_counts(baskets).items()
    }
    assert estimate.sample_size == pytest.approx(
        estimate.fraction * len(baskets), rel=0.05
    )
    assert estimate.fraction < 0.5 and estimate.seed == 7
    assert actual.keys() >= {
        items for items, support in expected.items() if support >= 0.24
    }
    assert actual == pytest.approx(
        {items: expected[items] for items in actual}, rel=0.15
    )


def test_small_table_is_sampled_in_full(spark, tables):
    rows = spark.read.parquet(
        f"{tables('sf0.001')}/product_transactions.parquet"
    ).collect()
    counts = brute_force_counts([row.items for row in rows])
    estimated = estimates.sampled_frequent_itemsets(spark, tables("sf0.001")).collect()
    expected = {
        items: n / len(rows) for items, n in counts.items() if n / len(rows) >= 0.005
    }
    assert {tuple(row.items): row.est_support for row in estimated} == expected


def assert_cardinality_close(estimated: list, rows: list[tuple]) -> None:
    assert {row.scope for row in estimated} == {
        str(s) for s, _ in rows if s is not None
    } | {"all"}
    for row in estimated:
        scope_baskets = [
            items for source, items in rows if row.scope in ("all", str(source))
        ]
        sizes = [len(items) for items in brute_force_counts(scope_baskets)]
        assert row.m_rows == len(scope_baskets)
        assert row.pair_occurrences == sum(
            math.comb(len(as_set(items)), 2) for items in scope_baskets
        )
        assert row.n_items == pytest.approx(sizes.count(1), rel=0.05, abs=2)
        assert row.n_pairs == pytest.approx(sizes.count(2), rel=0.05, abs=2)


@pytest.mark.parametrize("n_rows", [0, 50])
def test_itemset_cardinality_on_edge_case_rows(spark, n_rows):
    rows = [
        (5, None),
        *((i % 3 or None, row) for i, row in enumerate(random_baskets(50))),
    ][:n_rows]
    df = create_local_df(spark, rows, "source int, items array<string>")
    assert_cardinality_close(
        sketches.estimate_itemset_cardinality(df, "source").collect(), rows
    )


def test_itemset_cardinality_on_baskets_table(spark, tables):
    baskets_df = spark.read.parquet(f"{tables('sf0.001')}/baskets.parquet").select(
        "source_id", "items"
    )
    estimated = estimates.approx_itemset_space(spark, tables("sf0.001")).collect()
    assert_cardinality_close(estimated, baskets_df.collect())


def assert_heavy_hitters(
    actual: list, baskets: list, min_sup: float, error: float
) -> None:
    exact_counts = brute_force_counts(baskets)
    m_rows = len(baskets)
    frequent_pairs = {
        items
        for items, n in exact_counts.items()
        if len(items) == 2 and n >= min_sup * m_rows
    }
    assert frequent_pairs and frequent_pairs <= {(a, b) for a, b, _, _ in actual}
    for a, b, lower_bound, upper_bound in actual:
        assert (
            lower_bound
            <= exact_counts[a, b]
            <= upper_bound
            <= lower_bound + error * m_rows
        )
        assert exact_counts[a, b] >= (min_sup - error) * m_rows


def test_heavy_hitters_on_edge_case_rows_across_partitions(spark):
    baskets = random_baskets(800)
    pairs_df = sketches.find_heavy_hitter_pairs(
        make_transactions(spark, baskets).repartition(8), 0.06, 0.04
    )
    assert_heavy_hitters(pairs_df.collect(), baskets, 0.06, 0.04)


def test_heavy_hitters_on_baskets_table(spark, tables):
    rows = spark.read.parquet(f"{tables('sf0.001')}/baskets.parquet").collect()
    actual = estimates.heavy_hitter_pairs(spark, tables("sf0.001")).collect()
    assert_heavy_hitters(actual, [row.items for row in rows], 0.005, 0.0005)


def test_approximate_collision_cutpoints_overall_and_by_week(spark, tables):
    collisions_pdf = pd.read_parquet(f"{tables('sf0.001')}/collisions.parquet")
    overall_cutpoints = features.approx_cutpoints(spark, tables("sf0.001")).collect()
    assert len(overall_cutpoints) == 28 * 9
    for row in overall_cutpoints:
        assert_near_decile(
            sorted_valid_values(collisions_pdf[row.feature]), row.cut_idx, row.cut
        )
    for row in features.running_cutpoints_by_week(spark, tables("sf0.001")).collect():
        is_before_week_end = collisions_pdf.recorded_at < pd.Timestamp(
            row.week_start + timedelta(7)
        )
        sorted_values = sorted_valid_values(
            collisions_pdf[row.feature][is_before_week_end]
        )
        assert row.n_values == len(sorted_values)
        assert_near_decile(sorted_values, row.cut_idx, row.cut)
