import pytest

from basketmill import compare_runs, diff_itemsets
from basketmill.operators.comparison import compute_core_scaling
from basketmill.plans.sizing import create_local_df
from tests.helpers import INF, NAN, collect_sorted_rows

SUMMARY_SCHEMA = "min_sup double, min_count bigint, time_sec double"


def test_diff_itemsets_reports_each_status(spark):
    def make_itemsets_df(*rows):
        return create_local_df(
            spark, [([i], n) for i, n in rows], "items array<string>, freq bigint"
        )

    left_df = make_itemsets_df(
        ("a", 5), ("a", 5), ("b", 4), ("c", 3), ("e", 1), ("e", None)
    )
    right_df = make_itemsets_df(("a", 5), ("b", 2), ("d", None), ("e", 1))
    assert collect_sorted_rows(diff_itemsets(left_df, right_df)) == [
        (["a"], 5, 5, "match"),
        (["b"], 4, 2, "differs"),
        (["c"], 3, None, "left_only"),
        (["d"], None, None, "right_only"),
        (["e"], 1, 1, "differs"),
    ]


def test_compare_runs_joins_runs_unless_min_counts_conflict(spark):
    fast_df = create_local_df(
        spark, [(0.1, 74, 2.0), (0.2, None, 2.0), (0.3, 9, 0.0)], SUMMARY_SCHEMA
    )
    slow_df = create_local_df(
        spark, [(0.1, 73, 8.0), (0.2, 5, 9.0), (0.3, 9, 1.0)], SUMMARY_SCHEMA
    )
    comparison_df = compare_runs(fast_df, slow_df).select(
        "min_sup", "min_count", "speedup"
    )
    assert collect_sorted_rows(comparison_df) == [(0.2, 5, 4.5), (0.3, 9, None)]
    assert compare_runs(fast_df.drop("min_count"), slow_df).count() == 3
    with pytest.raises(
        ValueError, match=r"baseline summary lacks the columns \['time_sec'\]"
    ):
        compare_runs(fast_df, slow_df.drop("time_sec"))


def test_core_scaling_ignores_invalid_runs(spark):
    runs = [
        (1, 1, NAN),
        (1, 2, 6.0),
        (1, 8, 2.0),
        (1, 16, INF),
        (1, None, 1.0),
        (2, 4, 1.0),
    ]
    scaling_df = compute_core_scaling(
        create_local_df(spark, runs, "id int, cores int, time_sec double"), ["id"]
    )
    assert collect_sorted_rows(scaling_df) == [
        (1, 2, 6.0, 2, 1.0, 1.0),
        (1, 8, 2.0, 2, 3.0, 0.75),
    ]
