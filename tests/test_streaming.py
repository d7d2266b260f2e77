"""Check that streaming jobs match their reference SQL after a mid-batch failure and restart."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from basketmill import fit_bins
from basketmill.plans.sizing import create_local_df
from basketmill.queries import updates_sql
from basketmill.sources import files
from basketmill.sources.cuts import write_bins
from basketmill.streaming.alerts import WatchlistAlerts
from basketmill.streaming.daily import DailyTopPairs, SlidingWindowItemsets
from basketmill.streaming.inputs import BASKET_SCHEMA, read_stream, replay_as_stream
from basketmill.streaming.running import RunningItemsets
from basketmill.streaming.transactions import CurrentTransactions, FeatureEncoder
from tests.helpers import (
    brute_force_frequent,
    collect_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)
from tests.sql_check import assert_matches_sql

WATCHLIST_SCHEMA = "watch_id bigint, items array<string>, min_sup double"
START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two basket files with overlapping dates, duplicates, revisions and null timestamps."""
    rng = random.Random(2)
    folder = tmp_path_factory.mktemp("stream")
    rows = []
    for i, items in enumerate(random_baskets(600)):
        occurred_at = START + timedelta(hours=i + rng.randint(-30, 30))
        sent_at = occurred_at + timedelta(hours=rng.choice([-1, 1, 1, 24, 25]))
        rows.append(
            (
                i % 500,
                2 - i // 500,
                i % 3,
                None if i % 41 == 0 else occurred_at,
                sent_at,
                items,
            )
        )
    for batch_rows in (rows[:350], rows[340:]):
        batch_df = create_local_df(spark, batch_rows, BASKET_SCHEMA).coalesce(1)
        batch_df.write.parquet(str(folder / "baskets.parquet"), mode="append")
    watchlist_rows = [
        (1, ["a", ""], 0.15),
        (2, ["null"], 0.4),
        (3, ["a", "A", None], None),
        (4, [], 0.1),
    ]
    create_local_df(spark, watchlist_rows, WATCHLIST_SCHEMA).write.parquet(
        str(folder / "watchlist.parquet")
    )
    return str(folder)


@pytest.fixture
def run_with_a_stop(spark, data_dir, monkeypatch):
    """Return a runner that fails a job just after its second batch's first commit, then restarts it."""
    original_commit = files.commit_text

    def commit_then_fail(session, path, text):
        original_commit(session, path, text)
        if '"batch-1"' in text:
            raise OSError("stopped on purpose")

    def run(make_job):
        stream = read_stream(spark, f"{data_dir}/baskets.parquet", BASKET_SCHEMA, 1)
        with monkeypatch.context() as patch:
            patch.setattr(files, "commit_text", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                make_job().run(stream)
        return make_job().run(stream)

    return run


def test_running_itemsets(spark, data_dir, tmp_path, run_with_a_stop):
    result = run_with_a_stop(lambda: RunningItemsets(spark, str(tmp_path)))
    assert_matches_sql(result, updates_sql.STREAM_FREQUENT_ITEMSETS, data_dir)
    assert RunningItemsets(spark, str(tmp_path)).published.read().first().m_rows == 612


def test_history_is_read_only_for_new_candidate_itemsets(spark, tmp_path):
    job = RunningItemsets(spark, str(tmp_path), min_sup=0.25)
    processed_baskets = []
    base_baskets = [["a", "b"]] * 7 + [["b", "x"], ["c"], ["c", None]]
    batches = [
        (base_baskets, 1),
        (base_baskets, 1),
        ([["c"]] * 5, 1),
        ([], 1),
        ([["x", "b"]] * 6, 2),
    ]
    with mock.patch.object(job.counts, "parts", wraps=job.counts.parts) as parts_spy:
        for batch_id, (baskets, expected_total_reads) in enumerate(batches):
            job.process(make_transactions(spark, baskets), f"batch-{batch_id}")
            processed_baskets += baskets
            assert collect_counts(job.result()) == brute_force_frequent(
                processed_baskets, 0.25
            )
            assert parts_spy.call_count == expected_total_reads


def test_daily_top_pairs(spark, data_dir, tmp_path, run_with_a_stop):
    result = run_with_a_stop(lambda: DailyTopPairs(spark, str(tmp_path)))
    assert_matches_sql(result, updates_sql.STREAM_DAILY_TOP_PAIRS, data_dir)
    late_rows_sql = (
        "FROM baskets WHERE (sent_at <= occurred_at + INTERVAL 24 HOURS) IS NOT TRUE"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/set_aside").drop("load"),
        late_rows_sql,
        data_dir,
    )


def test_sliding_itemsets(spark, data_dir, tmp_path, run_with_a_stop):
    result = run_with_a_stop(lambda: SlidingWindowItemsets(spark, str(tmp_path)))
    assert_matches_sql(result, updates_sql.STREAM_SLIDING_ITEMSETS, data_dir)
    stream = read_stream(spark, f"{data_dir}/baskets.parquet", BASKET_SCHEMA, 1)
    with pytest.raises(ValueError, match="another output folder"):
        SlidingWindowItemsets(spark, str(tmp_path), n_days=3).run(stream)


@pytest.mark.parametrize(
    ("kind", "n_periods"), [("top", 1), ("alerts", 1), ("sliding", 7)]
)
def test_single_day_batch_rewrites_only_affected_partitions(
    spark, tmp_path, kind, n_periods
):
    def make_batch(*days):
        timestamps = [START + timedelta(days=day) for day in days]
        return create_local_df(
            spark, [(0, 1, 0, ts, ts, ["a", "b"]) for ts in timestamps], BASKET_SCHEMA
        )

    if kind == "alerts":
        watchlist = create_local_df(spark, [(1, ["a"], 0.5)], WATCHLIST_SCHEMA)
        job = WatchlistAlerts(spark, str(tmp_path), watchlist)
    else:
        job = {"top": DailyTopPairs, "sliding": SlidingWindowItemsets}[kind](
            spark, str(tmp_path)
        )
    job.process(make_batch(0, 2, 20), "first")
    counts_files, report_files = (
        set(table.parts().inputFiles()) for table in job.tables
    )
    # Corrupt a counts file in an unaffected day partition to verify that it is never read.
    unaffected_files = job.counts.parts(
        {(START - datetime(1970, 1, 1)).days + 20}
    ).inputFiles()
    Path(unaffected_files[0].removeprefix("file:")).write_text("unreadable")
    job.process(make_batch(2), "second")
    assert counts_files < set(job.counts.parts().inputFiles())
    assert len(report_files ^ set(job.result().inputFiles())) == 2 * n_periods


def test_watchlist_alerts(spark, data_dir, tmp_path, run_with_a_stop):
    watchlist = spark.read.parquet(f"{data_dir}/watchlist.parquet")
    result = run_with_a_stop(lambda: WatchlistAlerts(spark, str(tmp_path), watchlist))
    assert_matches_sql(result, updates_sql.STREAM_WATCHLIST_ALERTS, data_dir)


def test_current_transactions(spark, data_dir, tmp_path, run_with_a_stop):
    result = run_with_a_stop(lambda: CurrentTransactions(spark, str(tmp_path)))
    current_df = result.drop("occurred_at", "sent_at")
    assert_matches_sql(current_df, updates_sql.STREAM_BASKET_UPSERT, data_dir)


def test_alert_is_retracted_and_reissued_with_cumulative_count(
    spark, tmp_path, broadcast_limit
):
    broadcast_limit(60)
    watchlist = create_local_df(spark, [(1, ["a"], 0.5)], WATCHLIST_SCHEMA)
    job = WatchlistAlerts(spark, f"{tmp_path}/job", watchlist)
    for items, expected_alerts in [("a", [(1, 1)]), ("bb", []), ("a", [(2, 4)])]:
        rows = [(0, 1, 0, START, START, [item]) for item in items]
        create_local_df(spark, rows, BASKET_SCHEMA).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        result = job.run(read_stream(spark, f"{tmp_path}/in", BASKET_SCHEMA, 100))
        assert collect_sorted_rows(result.select("freq", "m_rows")) == expected_alerts


def test_encoder_reuses_bin_edges_and_is_idempotent_on_replay(spark, tmp_path):
    bins_path = f"{tmp_path}/cuts.json"
    write_bins(spark, fit_bins(spark.range(1, 11), ["id"]), bins_path)
    batches = [[-7, 3], [500]]
    for values in batches:
        batch_df = create_local_df(spark, [(value,) for value in values], "id bigint")
        batch_df.write.parquet(f"{tmp_path}/in", mode="append")
        job = FeatureEncoder(spark, f"{tmp_path}/job", bins_path, ["id"])
        result = job.run(read_stream(spark, f"{tmp_path}/in", "id bigint", 100))
        # Delete the first batch's commit log entry so Spark treats it as incomplete and replays it.
        for commit_file in Path(tmp_path, "job", "checkpoint", "commits").glob("*0*"):
            commit_file.unlink()
    assert collect_sorted_rows(result) == [
        (-7, ["id_q0"]),
        (3, ["id_q2"]),
        (500, ["id_q9"]),
    ]


def test_backfill_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        job = RunningItemsets(spark, str(tmp_path))
        result = job.backfill(f"{data_dir}/baskets.parquet", BASKET_SCHEMA)
    assert_matches_sql(result, updates_sql.STREAM_FREQUENT_ITEMSETS, data_dir)


def collect_batch_sizes(stream, folder) -> list[int]:
    sizes = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: sizes.append(batch_df.count())
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return sizes


def test_replay_streams_all_rows_in_multiple_batches(spark, tables, tmp_path):
    stream = replay_as_stream(
        spark, f"{tables('sf0.001')}/baskets.parquet", BASKET_SCHEMA, f"{tmp_path}/in"
    )
    sizes = collect_batch_sizes(stream, tmp_path)
    assert len(sizes) == 3
    assert (
        sum(sizes) == spark.read.parquet(f"{tables('sf0.001')}/baskets.parquet").count()
    )


def test_backfill_reads_files_in_place_within_batch_byte_limit(spark, tmp_path):
    spark.range(600, numPartitions=6).write.parquet(f"{tmp_path}/in")
    max_file_bytes = max(
        path.stat().st_size for path in (tmp_path / "in").glob("part-*")
    )
    stream = replay_as_stream(
        spark, f"{tmp_path}/in", "id bigint", f"{tmp_path}/copy", max_file_bytes + 10
    )
    assert (
        collect_batch_sizes(stream, tmp_path) == [100] * 6
        and not (tmp_path / "copy").exists()
    )
