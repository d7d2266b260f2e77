"""Daily report state is bounded by input size, and results stay exact when late data changes the ranking."""

from datetime import datetime

from basketmill.plans.sizing import create_local_df
from basketmill.streaming import daily
from basketmill.streaming.inputs import BASKET_SCHEMA
from tests.helpers import (
    brute_force_counts,
    brute_force_frequent,
    collect_counts,
    collect_sorted_rows,
)

LONG_BASKET = [f"item {i:03d}" for i in range(150)]


def make_daily_baskets(spark, day: int, baskets: list):
    ts = datetime(2025, 3, day)
    return create_local_df(
        spark, [(0, 1, 0, ts, ts, items) for items in baskets], BASKET_SCHEMA
    )


def test_finds_top_pairs_outside_top_items_without_storing_pairs(spark, tmp_path):
    job, ingested = daily.DailyTopPairs(spark, str(tmp_path), n=2), []
    job.counts.fan_in = 2
    single_item_baskets = [[item] for item in LONG_BASKET] * 5
    batches = [
        [*single_item_baskets, ["x", "y"], None],
        [LONG_BASKET, ["y", "x"]],
        [["y", "z"]] * 3,
    ]
    for batch_id, baskets in enumerate(batches):
        job.process(make_daily_baskets(spark, 1, baskets), f"batch-{batch_id}")
        ingested += baskets
        pairs = sorted(
            (-n, items)
            for items, n in brute_force_counts(ingested).items()
            if len(items) == 2
        )
        expected = [
            (rank, *items, -n, len(ingested))
            for rank, (n, items) in enumerate(pairs[:2], 1)
        ]
        assert collect_sorted_rows(job.result().drop("event_day")) == expected
    assert job.counts.parts().count() < 2 * len(ingested)


def test_newly_frequent_pair_includes_earlier_counts_without_storing_pairs(
    spark, tmp_path
):
    job = daily.SlidingWindowItemsets(spark, str(tmp_path), min_sup=0.2, n_days=2)
    first = [LONG_BASKET, ["x", "y"], None, *[["a", "b"]] * 9]
    second = [["y", "x", "x"]] * 2
    job.process(make_daily_baskets(spark, 1, first), "first")
    job.process(make_daily_baskets(spark, 2, second), "second")
    for start, baskets in [
        ("02-28", first),
        ("03-01", first + second),
        ("03-02", second),
    ]:
        window_df = job.result().where(f"window_start = '2025-{start}'")
        assert collect_counts(window_df) == brute_force_frequent(baskets, 0.2)
    assert job.counts.parts().count() < 2 * len(LONG_BASKET)
