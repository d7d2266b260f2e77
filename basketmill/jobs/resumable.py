"""A support sweep that saves each result and can resume after an interruption."""

import json
import time
from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from basketmill.functions.support import SUPPORTS, ordered_supports
from basketmill.jobs.progress import ProgressTracker
from basketmill.operators.reports import TOP_N
from basketmill.operators.sweep import SupportRun, choose_miner, sweep
from basketmill.plans.workspace import scratch
from basketmill.sources import files
from basketmill.sources.summaries import write_summary
from basketmill.sources.tables import read_transactions, write_table


def resumable_sweep(
    spark: SparkSession,
    transactions_path: str,
    output_folder: str,
    supports: Iterable[float] = SUPPORTS,
    max_k: int | None = 2,
    miner: str = "baseline",
) -> list[SupportRun]:
    """Run a support sweep, saving each result and skipping supports that are already complete.

    Itemsets at the lowest support are stored in a separate step and filtered for each support, so
    a resumed sweep does not mine again. Each ``time_sec`` includes that mining time.

    ``summary.csv`` and ``sweep.log`` are rewritten from the saved results after every support
    rather than appended to, so an interruption cannot cause duplicate entries. Returns all runs.
    """
    transactions = read_transactions(spark, transactions_path)
    mine = choose_miner(miner, max_k)
    progress = ProgressTracker(
        spark, output_folder, transactions_path, miner=miner, max_k=max_k
    )
    records = {
        min_sup: progress.record(_step_name(min_sup))
        for min_sup in ordered_supports(supports)
    }
    runs = [_run_from_record(record) for record in records.values() if record]

    def write_reports() -> None:
        runs.sort(key=lambda run: run.min_sup)
        write_summary(spark, runs, f"{output_folder}/summary.csv", digits=6)
        header = f"settings: {json.dumps(progress.settings)} supports: {list(records)}"
        entries = [header, *(run.describe(miner) for run in runs)]
        files.write_text(spark, f"{output_folder}/sweep.log", "\n".join(entries) + "\n")

    lowest_sup = min(records)
    itemsets_path = f"{output_folder}/itemsets-{min(records)}"

    def store_itemsets() -> dict:
        start_time = time.perf_counter()
        with scratch(spark):
            write_table(mine(transactions, lowest_sup), itemsets_path)
        return {"time_sec": time.perf_counter() - start_time}

    write_reports()
    if pending_supports := [
        min_sup for min_sup, record in records.items() if record is None
    ]:
        mining_record = progress.run(
            f"mine-{lowest_sup}", store_itemsets, itemsets_path
        )
        itemsets = spark.read.parquet(itemsets_path)
        for run in sweep(
            transactions, lambda *_: itemsets, pending_supports, TOP_N, miner
        ):
            runs.append(replace(run, time_sec=mining_record["time_sec"] + run.time_sec))
            progress.finish(_step_name(run.min_sup), asdict(runs[-1]))
            write_reports()
    return runs


def _step_name(min_sup: float) -> str:
    return f"support-{min_sup}"


def _run_from_record(record: dict) -> SupportRun:
    return SupportRun(**record | {"top": [tuple(entry) for entry in record["top"]]})
