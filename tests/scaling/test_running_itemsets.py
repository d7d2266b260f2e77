"""Each batch scans the stored counts of infrequent itemsets at most once."""

import pytest

from basketmill.streaming.running import RunningItemsets
from tests.helpers import (
    brute_force_frequent,
    collect_counts,
    random_baskets,
    make_transactions,
)
from tests.scaling.helpers import work_done

LONG_BASKET = [f"rare {i}" for i in range(1000)]


def test_infrequent_counts_are_scanned_only_for_aggregation(spark, tmp_path):
    job = RunningItemsets(spark, str(tmp_path), min_sup=0.25)

    def measure_rows_read(load_id: str, baskets: list) -> int:
        with work_done(spark) as metrics:
            job.process(make_transactions(spark, [*baskets, LONG_BASKET]), load_id)
        return metrics["rows_read"]

    base_batch = [["a"]] * 10 + [["late"]]
    assert (
        0 < measure_rows_read("first", base_batch) < 0.5 * job.counts.newest().count()
    )
    assert measure_rows_read("steady", base_batch) < 1.5 * job.counts.newest().count()
    assert (
        measure_rows_read("newcomer", [["late"]] * 10)
        < 1.5 * job.counts.parts().count()
    )
    assert collect_counts(job.result()) == {("a",): 20, ("late",): 12}


@pytest.mark.usefixtures("either_path")
def test_empty_batches_and_null_or_duplicate_rows_are_counted_exactly(spark, tmp_path):
    job, ingested = RunningItemsets(spark, str(tmp_path), min_sup=0.2), []
    batches = [
        [],
        [*random_baskets(20), ["y", "x"]],
        [None, [], [None]],
        [["x", "y", "y"]] * 4,
    ]
    for batch_id, baskets in enumerate(batches):
        df = make_transactions(spark, baskets)
        job.process(df.union(df), f"batch-{batch_id}")
        ingested += baskets * 2
        assert collect_counts(job.result()) == brute_force_frequent(
            ingested, 0.2, repeats=True
        )
        assert all(
            row.m_rows == len(ingested) for row in job.published.read().collect()
        )
