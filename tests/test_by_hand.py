"""Check reports against hand-calculated expected values on small tables."""

import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketmill import fit_bins
from basketmill.operators import bin_analysis, comparison
from basketmill.operators.associations import pair_measures
from basketmill.operators.contrast import find_contrast_itemsets
from basketmill.operators.rules import backtest_rules
from basketmill.operators.utility import mine_high_utility_itemsets
from basketmill.plans.sizing import create_local_df
from tests.helpers import INF, NAN, collect_sorted_rows, make_transactions


def test_weekly_drift(spark):
    """The cut point is 2: null and 2 go in the lower bin, NaN in the upper. Weeks end on Sunday."""
    sunday = datetime(2025, 1, 5, 23)
    monday = datetime(2025, 2, 3)
    rows = [(sunday, x) for x in (1.0, 2.0, 3.0, 4.0)] + [(None, 9.0)]
    rows += [(monday, x) for x in (None, 2.0, -INF, NAN)] + [
        (datetime(2025, 2, 11), 7.0)
    ]
    df = create_local_df(spark, rows, "at timestamp_ntz, x double")
    is_baseline = F.expr("month(at) = 1")
    bins = fit_bins(df.where(is_baseline), ["x"], n_bins=2)
    assert collect_sorted_rows(
        bin_analysis.weekly_drift(df, bins, "at", is_baseline)
    ) == [
        (date(2024, 12, 30), "x", 4, 0.0),
        (date(2025, 2, 3), "x", 4, 0.25),
        (date(2025, 2, 10), "x", 1, 0.5),
    ]
    drift_without_baseline = bin_analysis.weekly_drift(df, bins, "at", F.lit(False))
    assert {row.drift for row in drift_without_baseline.collect()} == {None}


def test_feature_dependence(spark):
    """f10 bins like f2 (a null replaces one zero), f3 is independent of both, and f4 is constant."""
    rows = [(0, None, 0, 5), (0, 0, 1, 5), (1, 9, 0, 5), (1, 9, 1, 5)]
    df = create_local_df(spark, rows, "f2 int, f10 int, f3 int, f4 int")
    assert collect_sorted_rows(
        bin_analysis.feature_dependence(df, fit_bins(df, df.columns))
    ) == [
        ("f10", "f2", 2, round(math.log(2), 9)),
        ("f10", "f3", 4, 0.0),
        ("f10", "f4", 2, 0.0),
        ("f2", "f3", 4, 0.0),
        ("f2", "f4", 2, 0.0),
        ("f3", "f4", 2, 0.0),
    ]


def test_frequent_pairs_as_ranges(spark):
    """The cut points are 0 for x and 5 for y. Minimum support is exactly two of the five rows."""
    rows = [(-0.0, 5.0), (None, 1.0), (NAN, 7.0), (3.0, 8.0), (-1.0, NAN)]
    df = create_local_df(spark, rows, "x double, y double")
    assert collect_sorted_rows(
        bin_analysis.frequent_ranges(df, fit_bins(df, ["x", "y"], 2), 0.4)
    ) == [
        ("x_q0", "y_q0", 2, None, 0.0, None, 5.0),
        ("x_q1", "y_q1", 2, 0.0, None, 5.0, None),
    ]


def test_label_contrast(spark):
    """Unlabelled rows affect only the cut points. Growth rate and support equal their thresholds."""
    rows = [
        (1.0, None),
        (1.0, NAN),
        (0.0, 1.0),
        *[(0.0, 3.0)] * 3,
        (None, 2.0),
        (0.5, 2.0),
    ]
    df = create_local_df(spark, rows, "label double, x double")
    assert collect_sorted_rows(
        find_contrast_itemsets(df, fit_bins(df, ["x"]), "label", 0.5)
    ) == [
        (0, ["x_q2"], 3, 0, None),
        (1, ["x_q0"], 1, 1, 2.0),
        (1, ["x_q3"], 1, 0, None),
    ]


@pytest.mark.parametrize("layout", ["sparse", "dense"])
def test_pair_measures(spark, layout):
    baskets = [
        ["b", "a", "a"],
        ["a", None, "b"],
        ["a", "c"],
        ["a"],
        ["c"],
        ["A"],
        [],
        None,
    ]
    measures = pair_measures(make_transactions(spark, baskets), 0.25, layout)
    assert collect_sorted_rows(measures) == [("a", "b", 2, 4, 2, 0.25, 0.5, 1.0, 2.0)]


def test_runtime_by_support(spark):
    runs = [("a", 0.1, t) for t in (1.0, 2.0, 6.0, 0.0, -1.0, None, NAN, INF)]
    runs += [(None, 0.1, 4.0), ("a", 0.2, NAN)]
    df = create_local_df(spark, runs, "miner string, min_sup double, time_sec double")
    assert collect_sorted_rows(
        comparison.summarize_runtime_by_support(df, ["miner"])
    ) == [
        (None, 0.1, 1, 4.0, 4.0, 4.0),
        ("a", 0.1, 3, 1.0, 3.0, 6.0),
    ]


def test_reconciliation_ignores_item_order(spark):
    rows = [
        (1, "fast", ["B", "a"], 3),
        (1, "slow", ["a", None, "B", "a"], 3),
        (2, "slow", ["a", "B"], 3),
        (2, "FAST", ["a", "B"], 3),
        (2, "fast", [None], 1),
        (2, "fast", None, 1),
    ]
    df = create_local_df(
        spark, rows, "id int, miner string, items array<string>, freq bigint"
    )
    assert collect_sorted_rows(
        comparison.reconcile_reports(df, "fast", "slow", ["id"])
    ) == [
        (1, ["B", "a"], 3, 3, "match"),
        (2, ["B", "a"], None, 3, "right_only"),
    ]


def test_rules_are_backtested_with_exact_counts(spark, either_path):
    rules = [(["a"], "b", 9, 0.9), (["a", "b"], "c", 8, 0.8), (["z"], "a", 7, 0.7)]
    schema = (
        "antecedent array<string>, consequent string, freq bigint, confidence double"
    )
    held_out = [
        ["a", "b", "c"],
        ["b", "a", "a"],
        ["a"],
        ["a", None],
        ["b"],
        ["c"],
        [],
        None,
    ]
    result = backtest_rules(
        create_local_df(spark, rules, schema), make_transactions(spark, held_out), 0.25
    )
    assert collect_sorted_rows(result) == [
        (*rules[0], 4, 2, 0.5, True),
        (*rules[1], 2, 1, 0.5, False),
        (*rules[2], 0, 0, None, False),
    ]


def test_itemset_can_meet_min_utility_when_no_subset_does(spark):
    """{a, b, c} has utility of exactly 60 out of 200 and still qualifies with the zero-utility item d."""
    rows = [
        (1, "a", 20),
        (1, "b", 15),
        (1, "b", 5),
        (1, "c", 20),
        (1, "d", 0),
        (1, None, 71),
    ]
    rows += [(2, "a", 9), (2, "e", 30), (3, "e", 30)]
    line_items = create_local_df(spark, rows, "tid int, item string, utility bigint")
    assert collect_sorted_rows(
        mine_high_utility_itemsets(line_items, Fraction(3, 10))
    ) == [
        (["a", "b", "c"], 3, 1, 60),
        (["a", "b", "c", "d"], 4, 1, 60),
        (["e"], 1, 2, 60),
    ]
    assert mine_high_utility_itemsets(line_items.limit(0), Fraction(0)).count() == 0
