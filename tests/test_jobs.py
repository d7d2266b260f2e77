import json
import logging
import time
from pathlib import Path

import pytest

from basketmill import choose_miner, sweep
from basketmill.jobs import agreement, resumable, study, sweeps, timing
from basketmill.jobs.prepare import prepare_transactions
from basketmill.jobs.progress import ProgressTracker
from basketmill.queries.runs import miner_timing_study
from basketmill.queries.tables import get_encoded_paths
from basketmill.sources.summaries import read_summary
from tests.helpers import (
    BASKETS,
    brute_force_frequent,
    collect_counts,
    random_baskets,
    collect_sorted_rows,
    make_transactions,
)

SUPPORTS = [0.25, 0.4, 1.0]
EXPECTED_TOTALS = [(0.25, 8, 2, 6), (0.4, 8, 4, 2), (1.0, 8, 8, 0)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("jobs") / "baskets")
    make_transactions(spark, BASKETS).coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def feature_csv(tmp_path) -> str:
    lines = [f"{i},{i + 1},{max(0, i - 6)},class_{i % 2}" for i in range(10)]
    (tmp_path / "features.csv").write_text("\n".join(["id,x,z,target", *lines]))
    return str(tmp_path / "features.csv")


def read_saved_totals(spark, path) -> list[tuple]:
    return [row[:4] for row in collect_sorted_rows(read_summary(spark, str(path)))]


def test_prepare_infers_types_and_writes_transactions_and_statistics(
    spark, feature_csv, tmp_path
):
    output_dir = tmp_path / "transactions"
    statistics_path = tmp_path / "statistics.txt"
    encoded_df = prepare_transactions(
        spark,
        feature_csv,
        str(output_dir),
        ["id"],
        ties="keep",
        statistics_path=str(statistics_path),
    )
    assert collect_sorted_rows(encoded_df) == [
        ([f"x_q{i}", f"z_q{i if i > 6 else 0}"],) for i in range(10)
    ]
    assert list(output_dir.glob("*.snappy.parquet"))
    assert statistics_path.read_text().splitlines() == [
        "dataset=transactions",
        "m=10",
        "n=14",
        "avg_len=2.0",
        "max_len=2",
        "encoding=quantile_bins=10, relError=0.001",
    ]


@pytest.mark.parametrize(("mine_each", "mined_at"), [(False, [0.25]), (True, SUPPORTS)])
def test_sweep_mines_once_unless_mine_each_is_set(spark, mine_each, mined_at):
    calls = []

    def spy_miner(df, min_sup):
        calls.append(min_sup)
        return choose_miner("one_pass")(df, min_sup)

    runs = list(
        sweep(
            make_transactions(spark, BASKETS),
            spy_miner,
            SUPPORTS[::-1],
            3,
            mine_each=mine_each,
        )
    )
    assert calls == mined_at
    assert [
        (r.min_sup, r.m_rows, r.min_count, r.n_itemsets) for r in runs
    ] == EXPECTED_TOTALS
    assert [len(run.top) for run in runs] == [3, 2, 0]


def test_tagged_sweep_logs_runs_and_writes_single_part_file(
    spark, stored, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "basketmill"):
        sweeps.tagged_sweep(spark, stored, str(tmp_path / "runs"), "shop", SUPPORTS)
    assert (
        "shop_sup_0.4: m=8 min_count=4 itemsets=2" in caplog.text
        and "5 ['a']" in caplog.text
    )
    assert len(list((tmp_path / "runs").glob("*.csv"))) == 1
    assert read_saved_totals(spark, tmp_path / "runs") == EXPECTED_TOTALS


@pytest.mark.parametrize("miner", ["baseline", "fpgrowth"])
def test_baseline_sweep_resolves_dataset_name_and_mines_up_to_max_k(
    spark, stored, tmp_path, miner
):
    paths = {"shop": stored}
    output_dir = str(tmp_path)
    options = {"max_k": 3, "miner": miner, "num_partitions": 2}
    sweeps.baseline_sweep(spark, " SHOP ", paths, output_dir, SUPPORTS, **options)
    assert read_saved_totals(spark, tmp_path / "shop.csv") == [
        (0.25, 8, 2, 7),
        *EXPECTED_TOTALS[1:],
    ]
    with pytest.raises(ValueError, match="unknown data set 'stall'; choose from shop"):
        sweeps.baseline_sweep(spark, "stall", paths, output_dir)


def test_exact_baseline_samples_in_file_order_by_default(spark, stored):
    assert collect_sorted_rows(
        sweeps.exact_sample_counts(spark, stored, sample_size=2, min_sup=1.0)
    ) == [
        (1, 1, ["a"], 2, 2, 2, 2, 3),
        (1, 2, ["b"], 2, 2, 2, 2, 3),
        (2, 1, ["a", "b"], 2, 2, 2, 1, 3),
    ]


def test_resumed_sweep_processes_only_remaining_supports(
    spark, stored, tmp_path, monkeypatch
):
    def interrupt_after_first_run(*args):
        yield next(sweep(*args))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(resumable, "sweep", interrupt_after_first_run)
        resumable.resumable_sweep(spark, stored, str(tmp_path), SUPPORTS)
    partial_summary = (tmp_path / "summary.csv").read_text()
    assert read_saved_totals(spark, tmp_path / "summary.csv") == EXPECTED_TOTALS[:1]

    monkeypatch.setattr(
        resumable, "choose_miner", lambda *_: lambda *_: pytest.fail("mined again")
    )
    runs = resumable.resumable_sweep(spark, stored, str(tmp_path), SUPPORTS)
    assert read_saved_totals(spark, tmp_path / "summary.csv") == EXPECTED_TOTALS
    assert (tmp_path / "summary.csv").read_text().startswith(partial_summary)
    assert (tmp_path / "sweep.log").read_text().count("baseline_sup_0.25") == 1
    assert runs == resumable.resumable_sweep(spark, stored, str(tmp_path), SUPPORTS)
    with pytest.raises(ValueError, match="another output folder"):
        resumable.resumable_sweep(spark, stored, str(tmp_path), SUPPORTS, max_k=3)


def test_resumed_study_reuses_completed_phases(
    spark, feature_csv, tmp_path, monkeypatch
):
    def interrupt_mid_write(_transactions, _supports, path):
        Path(path).mkdir()
        # Simulate a partial file left by an interrupted write.
        Path(path, "part-0.parquet").write_text("cut off")
        raise KeyboardInterrupt

    output_dir = tmp_path / "study"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(study, "_mine", interrupt_mid_write)
        study.run_study(spark, feature_csv, str(output_dir), ["id"], [0.1, 0.7, 0.8])
    transaction_files = sorted((output_dir / "transactions").iterdir())

    itemsets_df = study.run_study(
        spark, feature_csv, str(output_dir), ["id"], [0.1, 0.7, 0.8]
    )
    assert sorted((output_dir / "transactions").iterdir()) == transaction_files
    assert collect_counts(itemsets_df.where("highest_sup = 0.7")) == {("z_q0",): 7}
    assert [row[3] for row in read_saved_totals(spark, output_dir / "summary.csv")] == [
        24,
        1,
        0,
    ]

    Path(feature_csv).write_text("id,x\n1,2\n")
    with pytest.raises(ValueError, match="another output folder"):
        study.run_study(spark, feature_csv, str(output_dir), ["id"], [0.1, 0.7, 0.8])


def test_check_counts_raises_on_mismatch(spark):
    df = make_transactions(spark, BASKETS)
    with pytest.raises(study.CountMismatchError, match="right_only"):
        study.check_counts(choose_miner("one_pass")(df, 0.4), df, 0.25)


def test_timing_study_records_failures_and_continues(spark, stored, tmp_path):
    def delay_batches(batches):
        for batch in batches:
            time.sleep(120)
            yield batch

    miners = {
        "broken": lambda df, _: df.selectExpr(
            "items", "int(raise_error('no memory')) AS freq"
        ),
        "one_pass": choose_miner("one_pass"),
    }
    runs_df = timing.run_timing_study(
        spark, {"shop": stored}, f"{tmp_path}/a", [0.25], miners
    )
    outcomes_df = runs_df.selectExpr(
        "miner", "status", "n_itemsets", "error LIKE '%no memory%'"
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("broken", "failed", None, True),
        ("one_pass", "ok", 6, None),
    ]
    slow_miners = {
        "slow": lambda df, _: df.selectExpr("1L AS freq").mapInArrow(
            delay_batches, "freq long"
        )
    }
    run = timing.run_timing_study(
        spark, {"shop": stored}, f"{tmp_path}/b", [0.25], slow_miners, 0.5
    ).first()
    assert run.status == "timeout" and run.time_sec < 60


def test_timing_study_itemset_counts_match_brute_force(spark, tmp_path):
    datasets = {
        "collisions": random_baskets(500),
        "products": random_baskets(900, seed=1),
    }
    for name, path in get_encoded_paths(str(tmp_path)).items():
        make_transactions(spark, datasets[name]).coalesce(1).write.parquet(path)
    runs = miner_timing_study(spark, str(tmp_path)).collect()
    assert len({(run.dataset, run.miner, run.min_sup) for run in runs}) == 20
    for run in runs:
        expected = brute_force_frequent(
            datasets[run.dataset], run.min_sup, repeats=run.miner == "one_pass"
        )
        assert (run.status, run.n_itemsets) == (
            "ok",
            len(expected),
        ) and run.time_sec > 0


def test_resumed_timing_study_keeps_completed_runs(spark, stored, tmp_path):
    calls = []

    def stub_miner(df, min_sup):
        calls.append(min_sup)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return df.selectExpr("items", "4L AS freq")

    args = spark, {"shop": stored}, str(tmp_path), SUPPORTS, {"stub": stub_miner}
    with pytest.raises(KeyboardInterrupt):
        timing.run_timing_study(*args)
    runs_df = timing.run_timing_study(*args)
    assert collect_sorted_rows(runs_df.select("min_sup", "n_itemsets")) == [
        (0.25, 8),
        (0.4, 8),
        (1.0, 0),
    ]
    warmup_support = SUPPORTS[-1]
    assert calls == [warmup_support, 0.25, 0.4, warmup_support, 0.4, 1.0]


def test_compare_miners_times_each_support_and_compares_saved_summaries(
    spark, stored, tmp_path, monkeypatch
):
    """Use a fake clock that advances only inside the miners, by a support-dependent duration."""
    fake_clock = [0.0]

    def choose_stub_miner(name, *_, **__):
        def stub_miner(df, min_sup):
            fake_clock[0] += 2 if name == "one_pass" else 10 / min_sup
            return df.selectExpr("items", "2L AS freq")

        return stub_miner

    monkeypatch.setattr(sweeps, "choose_miner", choose_stub_miner)
    monkeypatch.setattr(time, "perf_counter", lambda: fake_clock[0])
    assert collect_sorted_rows(
        sweeps.compare_miners(spark, stored, str(tmp_path), SUPPORTS)
    ) == [
        (0.25, 8, 2, 8, 8, 2.0, 40.0, 20.0),
        (0.4, 8, 4, 0, 0, 2.0, 25.0, 12.5),
        (1.0, 8, 8, 0, 0, 2.0, 10.0, 5.0),
    ]
    assert (tmp_path / "baseline.csv").read_text().splitlines()[1] == "0.25,8,2,8,40.0"


def test_compare_summaries_reports_missing_file_or_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("minSup,time_sec\n0.1,2\n")
    with pytest.raises(FileNotFoundError, match="b.csv"):
        sweeps.compare_summaries(spark, f"{tmp_path}/a.csv", f"{tmp_path}/b.csv")
    (tmp_path / "b.csv").write_text("minSup,minCount\n0.1,2\n")
    with pytest.raises(ValueError, match="b.csv lacks the columns .'time_sec'"):
        sweeps.compare_summaries(spark, f"{tmp_path}/a.csv", f"{tmp_path}/b.csv")


def test_check_agreement_detects_injected_mismatches(
    spark, stored, tmp_path, monkeypatch
):
    incorrect_df = spark.sql(
        "VALUES (array('a'), 6L), (array('c'), 3L), (array('x'), 9L)"
    )
    monkeypatch.setattr(
        agreement, "frequent_itemsets", lambda *_: incorrect_df.toDF("items", "freq")
    )
    comparison_df = agreement.check_agreement(spark, stored, str(tmp_path), 0.3)
    assert collect_sorted_rows(comparison_df.where("k = 1")) == [
        (["a"], 1, 6, 5, 5, "differs"),
        (["b"], 1, None, 4, 4, "differs"),
        (["c"], 1, 3, 3, 3, "match"),
        (["x"], 1, 9, None, None, "differs"),
    ]
    assert read_saved_totals(spark, tmp_path / "baseline.csv") == [(0.3, 8, 3, 5)]
    totals_by_size = json.loads((tmp_path / "exact.json").read_text())
    assert [(t["k"], t["n_itemsets"], t["time_sec"] > 0) for t in totals_by_size] == [
        (1, 3, 1),
        (2, 2, 1),
    ]


def test_failed_count_check_is_not_skipped_on_rerun(
    spark, feature_csv, tmp_path, monkeypatch
):
    def raise_count_mismatch(*_):
        raise study.CountMismatchError

    args = spark, feature_csv, f"{tmp_path}/study", ["id"], [0.5]
    study.run_study(*args)
    first_summary = (tmp_path / "study" / "summary.csv").read_text()
    (tmp_path / "study" / "itemsets" / "_SUCCESS").unlink()
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(study.CountMismatchError):
            patch.setattr(study, "check_counts", raise_count_mismatch)
            study.run_study(*args)
    study.run_study(*args)
    assert (tmp_path / "study" / "summary.csv").read_text() != first_summary


def test_progress_tracker_rejects_same_size_change_to_nested_input_file(
    spark, tmp_path
):
    (tmp_path / "in" / "day").mkdir(parents=True)
    (tmp_path / "in" / "day" / "a.csv").write_text("x\n1\n")
    for _ in range(2):
        ProgressTracker(spark, f"{tmp_path}/out", f"{tmp_path}/in")
    (tmp_path / "in" / "day" / "a.csv").write_text("x\n2\n")
    with pytest.raises(ValueError, match="another output folder"):
        ProgressTracker(spark, f"{tmp_path}/out", f"{tmp_path}/in")


def test_schema_inference_treats_nan_infinity_and_empty_fields_as_numeric(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "x,void,word\nNaN,,a\nInfinity,,1\n,,\n-Infinity,,\n1e1,,\n"
    )
    encoded_df = prepare_transactions(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    assert collect_sorted_rows(encoded_df) == [
        ([f"x_q{bin_idx}", "void_q0"],) for bin_idx in (0, 0, 1, 2, 3)
    ]
