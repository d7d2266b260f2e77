"""Support threshold sweeps, miner comparisons and run history reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns
from basketmill.functions.support import MIN_SUP
from basketmill.jobs import sweeps
from basketmill.jobs.agreement import check_agreement
from basketmill.jobs.resumable import resumable_sweep
from basketmill.jobs.timing import run_timing_study
from basketmill.operators import comparison
from basketmill.operators.latest import latest_runs
from basketmill.operators.sweep import (
    choose_miner,
    build_summary_table,
    build_top_itemsets_table,
)
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.workspace import new_scratch_path
from basketmill.queries.tables import load_lineitems_with_bins, get_encoded_paths
from basketmill.sources.tables import read_table, table_path, write_transactions

_TOTALS = ("min_sup", "m_rows", "min_count", "n_itemsets")


def collision_sweep_top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and the top ten collision itemsets at each of five support thresholds."""
    runs = sweeps.one_pass_sweep(
        spark, get_encoded_paths(data_dir)["collisions"], "collisions"
    )
    return build_top_itemsets_table(spark, runs, "collisions")


def collision_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent collision itemsets at five support thresholds and write a summary CSV."""
    summary_path = f"{new_scratch_path(spark, 'collision-sweep')}/summary.csv"
    input_path = get_encoded_paths(data_dir)["collisions"]
    runs = sweeps.one_pass_sweep(
        spark, input_path, "collisions", summary_path=summary_path, top_n=0
    )
    return build_summary_table(spark, runs).select(*_TOTALS)


def product_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and the top ten product itemsets at five thresholds; write a summary CSV."""
    summary_path = f"{new_scratch_path(spark, 'product-sweep')}/summary.csv"
    input_path = get_encoded_paths(data_dir)["products"]
    runs = sweeps.one_pass_sweep(
        spark, input_path, "products", summary_path=summary_path, digits=4
    )
    return build_top_itemsets_table(spark, runs).drop("tag")


def product_sweep_tagged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the products in one tagged run per support threshold and write the results as CSV."""
    output_dir = new_scratch_path(spark, "product-runs")
    runs = sweeps.tagged_sweep(
        spark, get_encoded_paths(data_dir)["products"], output_dir, "products"
    )
    return runs.select("tag", "m", "min_sup", "min_count", "frequent_itemsets")


def baseline_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline item and pair totals for both encoded datasets at five support thresholds."""
    output_dir = new_scratch_path(spark, "baseline-sweeps")
    paths = get_encoded_paths(data_dir)
    summaries = []
    for dataset in paths:
        summary = build_summary_table(
            spark, sweeps.baseline_sweep(spark, dataset, paths, output_dir)
        )
        summaries.append(summary.select(F.lit(dataset).alias("dataset"), *_TOTALS))
    return reduce(DataFrame.unionByName, summaries)


def fpgrowth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run FP-Growth, up to pairs, on binned line items at five thresholds; write totals as CSV."""
    output_dir = new_scratch_path(spark, "fpgrowth-sweep")
    lineitems, bins = load_lineitems_with_bins(spark, data_dir)
    paths = {"lines": f"{output_dir}/transactions"}
    write_transactions(bins.encode(repartition_if_small(lineitems)), paths["lines"])
    runs = sweeps.baseline_sweep(spark, "lines", paths, output_dir, miner="fpgrowth")
    return build_summary_table(spark, runs).select(*_TOTALS)


def baseline_sweep_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and the top ten basket itemsets from a resumable sweep of five thresholds."""
    output_dir = new_scratch_path(spark, "resumable-sweep")
    runs = resumable_sweep(spark, table_path(data_dir, "baskets"), output_dir)
    return build_top_itemsets_table(spark, runs).drop("tag")


def exact_baseline_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independently compute totals and top ten items and pairs for the first 20,000 collisions."""
    return sweeps.exact_sample_counts(
        spark, get_encoded_paths(data_dir)["collisions"], order_by="tid"
    )


def miner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-pass and baseline miners, which differ only on rows with duplicate items."""
    transactions = read_table(spark, data_dir, "collision_transactions")
    left, right = (
        choose_miner(name)(transactions, MIN_SUP) for name in ("one_pass", "baseline")
    )
    return comparison.diff_itemsets(left, right)


def three_way_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare basket itemset counts from the one-pass miner, the baseline and a direct count."""
    return check_agreement(
        spark, table_path(data_dir, "baskets"), new_scratch_path(spark, "agreement")
    )


def fpgrowth_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``three_way_agreement`` check with MLlib's FP-Growth as an independent baseline."""
    output_dir = new_scratch_path(spark, "agreement")
    return check_agreement(
        spark, table_path(data_dir, "baskets"), output_dir, miner="fpgrowth"
    )


def miner_timing_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure both miners' runtimes in seconds on both encoded datasets at every threshold."""
    return run_timing_study(
        spark, get_encoded_paths(data_dir), new_scratch_path(spark, "timing-study")
    )


def speedup_from_saved_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both miners' totals and runtimes on the collisions using their saved summaries."""
    output_dir = new_scratch_path(spark, "saved-sweeps")
    return sweeps.compare_miners(
        spark, get_encoded_paths(data_dir)["collisions"], output_dir
    )


def itemset_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two miners' stored outputs across all past experiments."""
    reported = read_table(spark, data_dir, "reported_itemsets")
    return comparison.reconcile_reports(
        reported, "one_pass", "baseline", ["experiment_id"]
    )


def compare_runs_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-pass miner's speedup over the baseline per experiment and threshold."""
    runs = _latest_runs(spark, data_dir)
    one_pass = runs.where("miner = 'one_pass'")
    baseline = runs.where("miner = 'baseline'")
    paired_runs = comparison.compare_runs(
        one_pass, baseline, ["experiment_id", "cores"]
    )
    return paired_runs.selectExpr(
        "one_pass.run_id AS one_pass_run_id",
        "baseline.run_id AS baseline_run_id",
        "* EXCEPT (one_pass, baseline)",
    )


def runtime_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged runtimes by dataset, miner, core count and support threshold."""
    runs = _latest_runs(spark, data_dir)
    return comparison.summarize_runtime_by_support(runs, ["dataset", "miner", "cores"])


def core_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the one-pass miner's logged runtime scales with core count, per experiment."""
    runs = _latest_runs(spark, data_dir).where(
        f"miner = 'one_pass' AND min_sup = {MIN_SUP}D"
    )
    return comparison.compute_core_scaling(runs, ["experiment_id"])


def _latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "run_summaries")
    require_columns(runs, ["min_sup", "time_sec"], "run_summaries")
    return latest_runs(runs)
