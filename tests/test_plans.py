from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest

from basketmill.plans import joins
from basketmill.plans.ranking import top_n_per_group, with_running_totals
from basketmill.plans.sieve import HashFilter
from basketmill.plans.sizing import create_local_df, iter_broadcast_chunks
from basketmill.plans.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    release_shuffles,
    scratch,
    get_shared_folder,
    materialize_as_parquet,
)
from tests.helpers import collect_sorted_rows


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_cluster_session({}))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_splitting_hot_keys_preserves_join_result(
    spark, monkeypatch, broadcast_limit, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    broadcast_limit(200)
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN 99 WHEN id % 7 > 0 THEN id % 60 END"
    skewed_df = spark.range(300).selectExpr(f"{key_expr} AS key", "id")
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_over_size_limit_is_not_broadcast(spark, broadcast_limit, capsys):
    broadcast_limit(0)
    joins.join_lookup(spark.range(100), spark.range(10), ["id"]).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and plan.count("Range (0, 100,") == 1


def test_scratch_deletes_only_files_written_in_its_scope(spark):
    def list_checkpoints():
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
        )

    existing_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with scratch(spark):
        scratch_df = materialize_as_parquet(materialize(spark.range(5)), "numbers")
        parquet_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
        assert (
            scratch_df.count() == 5
            and list_checkpoints() > initial_checkpoints
            and parquet_dir.exists()
        )
    assert (
        list_checkpoints() == initial_checkpoints
        and not parquet_dir.exists()
        and existing_df.count() == 3
    )


def test_broadcast_chunks_fit_limit_cover_all_rows_and_colocate_keys(
    spark, broadcast_limit
):
    broadcast_limit(400)
    chunks = list(
        iter_broadcast_chunks(spark.range(40).selectExpr("id", "id % 10 AS key"), "key")
    )
    assert max(map(len, chunks)) <= 400 / len('{"id":0,"key":0}')
    assert sorted(i for chunk in chunks for i in chunk["id"].to_pylist()) == list(
        range(40)
    )
    assert sum(len(set(chunk["key"].to_pylist())) for chunk in chunks) == 10


def test_running_totals_span_buckets_without_single_partition_shuffle(spark, capsys):
    counts = [2**62, 10**9, 1001, 1000, 1000, 3, 2, 1, 1]
    df = create_local_df(spark, list(enumerate(counts)), "id int, freq bigint")
    totals = with_running_totals(df, "freq", {"place": "1", "ids": "id"}, ["id"])
    assert collect_sorted_rows(totals.select("place", "ids")) == list(
        enumerate(accumulate(range(9)), 1)
    )
    totals.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hash_filter = HashFilter(slots=1 << 14)
    keys = spark.range(5000).withColumn(
        "sieve", hash_filter.build(spark.range(100), "id").scalar()
    )
    matched_ids = {
        row.id
        for row in keys.where(hash_filter.passes_sql("id")).select("id").collect()
    }
    assert matched_ids >= set(range(100)) and len(matched_ids) < 200


def test_release_shuffles_unregisters_shuffles_and_keeps_results_readable(spark):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    counts = spark.range(100).selectExpr("id % 2 AS key").groupBy("key").count()
    materialized_df = materialize(counts)
    shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() - 1
    assert map_output_tracker.containsShuffle(shuffle_id)
    release_shuffles(counts)
    assert not map_output_tracker.containsShuffle(shuffle_id)
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(counts)
        == [(0, 50), (1, 50)]
    )
