"""Run support sweeps over stored transactions and compare their saved summaries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP, SUPPORTS
from basketmill.operators.comparison import compare_runs
from basketmill.operators.counting import Layout
from basketmill.operators.reports import TOP_N
from basketmill.operators.sampling import SAMPLE_SIZE, exact_baseline
from basketmill.operators.sweep import SupportRun, choose_miner, sweep
from basketmill.sources.summaries import read_summary, write_summary, write_tagged_runs
from basketmill.sources.tables import read_transactions


def one_pass_sweep(
    spark: SparkSession,
    transactions_path: str,
    run_name: str = "sweep",
    supports: Iterable[float] = SUPPORTS,
    *,
    summary_path: str | None = None,
    digits: int | None = None,
    top_n: int = TOP_N,
    layout: Layout = "dense",
    mine_each: bool = False,
) -> list[SupportRun]:
    """Mine items and pairs at every support, log each run and optionally save the summary CSV."""
    transactions = read_transactions(spark, transactions_path)
    miner = choose_miner("one_pass", layout=layout)
    runs = list(sweep(transactions, miner, supports, top_n, run_name, mine_each))
    if summary_path:
        write_summary(spark, runs, summary_path, digits)
    return runs


def tagged_sweep(
    spark: SparkSession,
    transactions_path: str,
    output_folder: str,
    run_name: str,
    supports: Iterable[float] = SUPPORTS,
) -> DataFrame:
    """Run a one-pass sweep and write a table of runs tagged ``<run_name>_sup_<support>``."""
    runs = one_pass_sweep(spark, transactions_path, run_name, supports)
    return write_tagged_runs(spark, runs, run_name, output_folder)


def baseline_sweep(
    spark: SparkSession,
    dataset: str,
    paths: Mapping[str, str],
    output_folder: str,
    supports: Iterable[float] = SUPPORTS,
    max_k: int | None = 2,
    *,
    miner: str = "baseline",
    num_partitions: int | None = None,
) -> list[SupportRun]:
    """Run a k-itemset miner sweep on ``dataset``, looked up case-insensitively in ``paths``.

    The miner's cost depends on the support, so each support is mined and timed separately. The
    summary is written to ``<name>.csv`` in ``output_folder``, with the same header for any ``max_k``.
    """
    paths_by_name = {name.lower(): path for name, path in paths.items()}
    name = dataset.strip().lower()
    if name not in paths_by_name:
        raise ValueError(
            f"unknown data set {dataset!r}; choose from {', '.join(sorted(paths_by_name))}"
        )
    transactions = read_transactions(spark, paths_by_name[name])
    if num_partitions:
        transactions = transactions.repartition(num_partitions)
    mine = choose_miner(miner, max_k)
    runs = list(sweep(transactions, mine, supports, run_name=name, mine_each=True))
    write_summary(spark, runs, f"{output_folder}/{name}.csv", digits=6)
    return runs


def exact_sample_counts(
    spark: SparkSession,
    transactions_path: str,
    sample_size: int = SAMPLE_SIZE,
    min_sup: float = MIN_SUP,
    order_by: str | None = None,
) -> DataFrame:
    """Compute exact totals and top itemsets for the first N rows, by a column or in file order."""
    if order_by:
        transactions = read_transactions(spark, transactions_path, [order_by])
    else:
        transactions = read_transactions(spark, transactions_path).select(
            "_metadata.file_path", "_metadata.row_index", "items"
        )
    return exact_baseline(transactions, transactions.columns[:-1], sample_size, min_sup)


def compare_summaries(
    spark: SparkSession, one_pass_path: str, baseline_path: str
) -> DataFrame:
    """Compute the speedup per support from two saved summaries, or raise listing missing data."""
    comparison = compare_runs(
        read_summary(spark, one_pass_path), read_summary(spark, baseline_path)
    )
    return comparison.drop("one_pass", "baseline").orderBy("min_sup")


def compare_miners(
    spark: SparkSession,
    transactions_path: str,
    output_folder: str,
    supports: Iterable[float] = SUPPORTS,
) -> DataFrame:
    """Benchmark both miners at each support, save their summaries and compare the saved results."""
    supports = list(supports)
    one_pass_path, baseline_path = (
        f"{output_folder}/{name}.csv" for name in ("one_pass", "baseline")
    )
    settings = {
        "summary_path": one_pass_path,
        "digits": 6,
        "top_n": 0,
        "mine_each": True,
    }
    one_pass_sweep(spark, transactions_path, "one_pass", supports, **settings)
    baseline_sweep(
        spark, "baseline", {"baseline": transactions_path}, output_folder, supports
    )
    comparison = compare_runs(
        read_summary(spark, one_pass_path), read_summary(spark, baseline_path)
    )
    return comparison.orderBy("min_sup").selectExpr(
        "min_sup",
        "one_pass.m_rows",
        "min_count",
        "one_pass.n_itemsets AS n_one_pass",
        "baseline.n_itemsets AS n_baseline",
        "time_one_pass",
        "time_baseline",
        "speedup",
    )
