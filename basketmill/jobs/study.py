"""A resumable end-to-end pipeline: encode, mine, validate and summarise."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.support import SUPPORTS, ordered_supports, meets_min_support
from basketmill.jobs.prepare import prepare_transactions
from basketmill.jobs.progress import ProgressTracker
from basketmill.operators.binning import N_BINS
from basketmill.operators.comparison import diff_itemsets
from basketmill.operators.counting import as_itemsets
from basketmill.operators.frequent import count_frequent
from basketmill.operators.sweep import SupportRun, choose_miner, sweep
from basketmill.sources import files
from basketmill.sources.summaries import write_summary
from basketmill.sources.tables import read_transactions, write_table


class CountMismatchError(RuntimeError):
    """Raised when the mined counts differ from the independent baseline counts."""


def run_study(
    spark: SparkSession,
    csv_path: str,
    output_folder: str,
    exclude: Sequence[str] = (),
    supports: Iterable[float] = SUPPORTS,
    n_bins: int = N_BINS,
    schema: str | None = None,
) -> DataFrame:
    """Encode a feature CSV, mine it, validate the counts and summarise, resuming if interrupted.

    Writes ``cuts.json``, ``transactions``, ``itemsets`` and ``summary.csv`` to ``output_folder``.
    Returns the itemsets as ``(items, k, freq, highest_sup)``.

    A step is reused only if it was marked finished and its output is complete. Rerunning a step
    also reruns all downstream steps.
    """
    supports = ordered_supports(supports)
    settings = {
        "exclude": sorted(exclude),
        "supports": supports,
        "bins": n_bins,
        "schema": schema,
    }
    progress = ProgressTracker(spark, output_folder, csv_path, **settings)
    transactions_path = f"{output_folder}/transactions"
    itemsets_path = f"{output_folder}/itemsets"

    def encode() -> None:
        cuts_path = f"{output_folder}/cuts.json"
        prepare_transactions(
            spark,
            csv_path,
            transactions_path,
            exclude,
            n_bins,
            0.0,
            schema=schema,
            cuts_path=cuts_path,
        )

    def mine() -> dict:
        runs = _mine(
            read_transactions(spark, transactions_path), supports, itemsets_path
        )
        return {"runs": [asdict(run) for run in runs]}

    def check() -> None:
        transactions = read_transactions(spark, transactions_path)
        check_counts(spark.read.parquet(itemsets_path), transactions, supports[0])

    progress.run("encode", encode, transactions_path)
    mining_record = progress.run("mine", mine, itemsets_path, after="encode")
    progress.run("check", check, after="mine")
    runs = [SupportRun(**run) for run in mining_record["runs"]]
    write_summary(spark, runs, f"{output_folder}/summary.csv")
    return spark.read.parquet(itemsets_path)


def check_counts(itemsets: DataFrame, transactions: DataFrame, min_sup: float) -> None:
    """Raise unless the baseline miner finds the same items and pairs with the same counts."""
    expected = choose_miner("baseline")(transactions, min_sup)
    if (
        mismatches := diff_itemsets(itemsets, expected)
        .where("status != 'match'")
        .take(5)
    ):
        raise CountMismatchError(
            f"the independent count disagrees, for example on {mismatches}"
        )


def _mine(
    transactions: DataFrame, supports: list[float], path: str
) -> list[SupportRun]:
    def mine_and_store(df: DataFrame, min_sup: float) -> DataFrame:
        supports_met = F.array(
            *(F.when(meets_min_support(support), support) for support in supports)
        )
        frequent = count_frequent(df, min_sup, layout="dense")
        frequent = frequent.withColumn("highest_sup", F.array_max(supports_met))
        return write_table(as_itemsets(frequent, extra=["highest_sup"]), path)

    return list(sweep(transactions, mine_and_store, supports, run_name="study"))
