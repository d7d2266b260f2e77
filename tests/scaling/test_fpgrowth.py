"""MLlib receives every row, pruned to the items its FP-trees need, in partitions of bounded size."""

from unittest import mock

import pytest
from pyspark.ml.fpm import FPGrowth

from basketmill.operators import fpgrowth
from tests.helpers import (
    brute_force_frequent,
    collect_counts,
    random_baskets,
    make_transactions,
)


def collect_mllib_input(spark, baskets: list, min_sup: float) -> list:
    """Verify the mined itemsets and return MLlib's input as ``(task, items)`` rows."""
    with mock.patch.object(
        FPGrowth, "fit", autospec=True, side_effect=FPGrowth.fit
    ) as fit_spy:
        itemsets = fpgrowth.fpgrowth_itemsets(
            make_transactions(spark, baskets), min_sup
        )
    assert collect_counts(itemsets) == brute_force_frequent(baskets, min_sup, 99)
    rows = (
        fit_spy.call_args.args[1]
        .selectExpr("spark_partition_id() AS task", "items")
        .collect()
    )
    assert len(rows) == len(baskets)
    return rows


def test_infrequent_items_are_pruned_before_mllib_fit(spark):
    rows = collect_mllib_input(spark, [["a", f"rare {i}", "b"] for i in range(50)], 0.1)
    assert {len(items) for _, items in rows} == {2}


@pytest.mark.parametrize(
    "baskets", [[], [None, [], [None], ["a"], ["b"]], random_baskets(40)]
)
def test_handles_empty_tables_and_vocabularies_too_large_to_collect(
    spark, either_path, baskets
):
    collect_mllib_input(spark, baskets, 0.25)


def test_each_fp_tree_path_is_built_by_a_single_task(spark):
    rows = collect_mllib_input(
        spark, [[f"x{i % 5}", f"y{i % 7}"] for i in range(700)], 0.01
    )
    assert len({(task, frozenset(items)) for task, items in rows}) == 35


def test_rows_per_task_are_bounded_when_all_rows_are_identical(spark, monkeypatch):
    monkeypatch.setattr(fpgrowth, "RUNS_PER_TASK", 2)
    tasks = [task for task, _ in collect_mllib_input(spark, [["a", "b"]] * 2001, 0.5)]
    assert max(map(tasks.count, set(tasks))) <= 3 * fpgrowth.ROWS_PER_RUN
