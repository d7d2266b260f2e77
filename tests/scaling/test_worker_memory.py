"""Python worker memory must not grow with the number of rows per task or with batch size."""

import tracemalloc
from functools import partial
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from basketmill.kernels import incidence, pairs
from basketmill.kernels.patterns import from_cover
from basketmill.operators import levelwise
from tests.helpers import (
    BASKETS,
    brute_force_frequent,
    collect_counts,
    make_transactions,
)


def random_batch(n_rows: int, items_per_row: int, n_items: int) -> pa.RecordBatch:
    items = pa.array(
        np.random.default_rng(0).integers(n_items, size=n_rows * items_per_row)
    ).cast("string")
    offsets = np.arange(0, len(items) + 1, items_per_row)
    return pa.record_batch({"items": pa.ListArray.from_arrays(offsets, items)})


def measure_peak_bytes(batches: list, read=incidence.from_items) -> int:
    tracemalloc.start()
    try:
        assert sum(map(len, pairs.count_batches(batches, read, [], False)))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_batch_count():
    batch = random_batch(500, 28, 280)
    assert measure_peak_bytes([batch] * 80) < 1.2 * measure_peak_bytes([batch] * 8)


def test_cover_peak_memory_does_not_grow_with_batch_size_for_wide_rows():
    read = partial(from_cover, patterns=[("1", "2"), ("3", "4", "5")])
    small_peak, large_peak = (
        measure_peak_bytes([random_batch(n, 93, 200)], read) for n in (5_000, 25_000)
    )
    assert large_peak < 1.5 * small_peak


def test_baseline_packs_and_counts_pairs_in_one_worker(spark, monkeypatch):
    monkeypatch.setattr(
        levelwise, "materialize", materialize_spy := Mock(wraps=levelwise.materialize)
    )
    itemsets = levelwise.all_frequent_itemsets(
        make_transactions(spark, BASKETS), 0.1, max_k=2
    )
    assert collect_counts(itemsets) == brute_force_frequent(BASKETS, 0.1)
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.partition("RepartitionByExpression")[2].count("MapInArrow") == 1


def test_multi_batch_task_with_large_vocabulary_emits_each_itemset_once():
    batch = random_batch(5_000, 8, 1_000)
    single_batch_counts, multi_batch_counts = (
        pa.Table.from_batches(
            pairs.count_batches([batch] * n, incidence.from_items, [], False)
        )
        for n in (1, 30)
    )
    assert sorted(multi_batch_counts["freq"].to_pylist()) == sorted(
        30 * single_batch_counts["freq"].to_numpy()
    )
