from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from basketmill import read_features, read_transactions, write_transactions
from basketmill.operators.sweep import SupportRun
from basketmill.plans.sizing import create_local_df
from basketmill.sources import files, summaries
from basketmill.sources.day_table import DayPartitionedTable
from tests.helpers import collect_sorted_rows, make_transactions

RUNS = [
    SupportRun(0.002, 1000, 2, 7, 1.23456789, []),
    SupportRun(0.001, 1000, 1, 9, 2.5, []),
]


def test_write_summary_overwrites_single_file_sorted_by_support(spark, tmp_path):
    path = tmp_path / "new" / "summary.csv"
    summaries.write_summary(spark, RUNS * 2, str(path))
    summaries.write_summary(spark, RUNS, str(path), digits=4)
    assert path.read_text().splitlines() == [
        "minSup,m_rows,minCount,freq_itemsets_k<=2,time_sec",
        "0.001,1000,1,9,2.5",
        "0.002,1000,2,7,1.2346",
    ]


def test_read_summary_supports_all_three_layouts(spark, tmp_path):
    plain_path, scaling_path, tagged_path = (
        str(tmp_path / name) for name in ("a.csv", "b.csv", "c")
    )
    summaries.write_summary(spark, RUNS[1:], plain_path)
    header = "cores,m_rows,minSup,minCount,freq_itemsets_k<=2,time_sec"
    files.write_text(spark, scaling_path, f"{header}\n4,1000,0.001,1,9,2.5\n")
    summaries.write_tagged_runs(spark, RUNS[1:], "shop", tagged_path)
    totals = (0.001, 1000, 1, 9, 2.5)
    assert collect_sorted_rows(summaries.read_summary(spark, plain_path)) == [totals]
    assert collect_sorted_rows(summaries.read_summary(spark, scaling_path)) == [
        (*totals, 4)
    ]
    assert collect_sorted_rows(summaries.read_summary(spark, tagged_path)) == [
        (*totals, "shop_sup_0.001")
    ]


def test_read_summary_reports_missing_file_or_column(spark, tmp_path):
    path = tmp_path / "summary.csv"
    with pytest.raises(FileNotFoundError, match="summary.csv"):
        summaries.read_summary(spark, str(path))
    path.write_text("minSup,seconds\n0.1,2\n")
    with pytest.raises(ValueError, match=r"lacks the columns \['time_sec'\].*seconds"):
        summaries.read_summary(spark, str(path))


@pytest.mark.parametrize("column", ["array('a') AS basket", "array(1) AS items"])
def test_read_transactions_rejects_invalid_schema(spark, tmp_path, column):
    spark.sql(f"SELECT 1 AS tid, {column}").write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="found: tid int"):
        read_transactions(spark, str(tmp_path / "t"))


def test_write_transactions_overwrites_only_previous_output(spark, tmp_path):
    write_transactions(make_transactions(spark, [["old"]]), str(tmp_path / "t"))
    written_df = write_transactions(
        make_transactions(spark, [["new"]]), str(tmp_path / "t")
    )
    with pytest.raises(FileExistsError, match="more than earlier output"):
        write_transactions(make_transactions(spark, [["stray"]]), str(tmp_path))
    assert collect_sorted_rows(written_df) == [(0, ["new"])]


def test_read_features_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "f.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_features(spark, str(tmp_path), "x double, y double").collect()


def total_per_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def load(spark, *rows):
    return create_local_df(spark, list(rows), "key string, n bigint")


def test_day_table_compacts_and_reads_only_affected_partitions(spark, tmp_path):
    def make_batch(*days):
        return load(spark, *((None, day) for day in days)).selectExpr(
            "date_from_unix_date(int(n)) AS key", "1L AS n"
        )

    table = DayPartitionedTable(spark, str(tmp_path), "key", total_per_key, fan_in=2)
    table.add("both", make_batch(-3, 7))
    unaffected_files = table.parts({-3}).inputFiles()
    for load_id in ["a", "b", "b", "c", "d"]:
        table.add(load_id, make_batch(7))
        table.clean_up()
    assert (
        table.newest_days() == {7}
        and table.parts({-3}).inputFiles() == unaffected_files
    )
    assert [n for _, n in collect_sorted_rows(table.parts())] == [1, 1, 4]
    table.replace_days("emptied", make_batch(), {7})
    assert (table.parts().inputFiles(), table.parts({7}).count()) == (
        unaffected_files,
        0,
    )


def test_commit_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.commit_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.commit_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_only_one_concurrent_commit_succeeds_and_no_temp_files_remain(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "a b%é" / "commit.json"
    original_publish = files._publish
    barrier = Barrier(6)

    def publish_after_barrier(*args) -> bool:
        barrier.wait(timeout=60)
        return original_publish(*args)

    monkeypatch.setattr(files, "_publish", publish_after_barrier)
    with ThreadPoolExecutor(6) as pool:
        futures = [
            pool.submit(files.commit_text, spark, str(path), str(i)) for i in range(6)
        ]
    [winner] = [
        i
        for i, future in enumerate(futures)
        if not isinstance(future.exception(), FileExistsError)
    ]
    assert files.read_text(spark, str(path)) == str(winner)
    assert list(path.parent.iterdir()) == [path]
