"""Reconcile itemset counts across three independent implementations."""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP
from basketmill.operators.comparison import compare_itemsets
from basketmill.operators.exact import mine_exact_itemsets
from basketmill.operators.frequent import frequent_itemsets
from basketmill.operators.sweep import Miner, choose_miner, sweep
from basketmill.sources import files
from basketmill.sources.summaries import write_summary
from basketmill.sources.tables import read_transactions, write_table


def check_agreement(
    spark: SparkSession,
    transactions_path: str,
    output_folder: str,
    min_sup: float = MIN_SUP,
    miner: str = "baseline",
) -> DataFrame:
    """Compare the one-pass miner, a k-itemset miner and an exact count on items and pairs.

    Returns ``(items, k, freq_one_pass, freq_baseline, freq_exact, status)``; an item counts once
    per row. Writes each miner's itemsets and summary CSV to ``output_folder``, along with
    ``exact.json``, which holds the exact count's totals and elapsed seconds for items and pairs.
    """
    transactions = read_transactions(spark, transactions_path)
    miners = {"one_pass": frequent_itemsets, "baseline": choose_miner(miner)}
    results = {}
    for name, mine in miners.items():
        path = f"{output_folder}/{name}"
        runs = sweep(
            transactions, partial(_mine_and_write, mine, path), [min_sup], run_name=name
        )
        write_summary(spark, runs, f"{path}.csv", digits=6)
        results[name] = spark.read.parquet(path)
    results["exact"], exact_stats = mine_exact_itemsets(transactions, min_sup)
    report = json.dumps([asdict(stats) for stats in exact_stats], indent=2)
    files.write_text(spark, f"{output_folder}/exact.json", report)
    return compare_itemsets(results)


def _mine_and_write(
    mine: Miner, path: str, transactions: DataFrame, min_sup: float
) -> DataFrame:
    return write_table(mine(transactions, min_sup), path)
