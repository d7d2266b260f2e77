"""Command-line interface with one subcommand per job. ``spark-submit`` sets the cluster config."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP, SUPPORTS
from basketmill.jobs import incremental, ingest, sweeps, timing
from basketmill.jobs.agreement import check_agreement
from basketmill.jobs.prepare import prepare_files, prepare_transactions
from basketmill.jobs.resumable import resumable_sweep
from basketmill.jobs.study import run_study
from basketmill.operators.binning import N_BINS, REL_ERROR, feature_names
from basketmill.operators.sampling import SAMPLE_SIZE
from basketmill.operators.sweep import MINERS, choose_miner
from basketmill.queries.catalog import discover_queries
from basketmill.queries.tables import get_encoded_paths
from basketmill.sources.cuts import read_bins
from basketmill.sources.tables import read_transactions, write_table
from basketmill.streaming.alerts import WatchlistAlerts
from basketmill.streaming.daily import DailyTopPairs, SlidingWindowItemsets
from basketmill.streaming.inputs import BASKET_SCHEMA, BATCH_BYTES, read_stream
from basketmill.streaming.running import RunningItemsets
from basketmill.streaming.transactions import CurrentTransactions, FeatureEncoder


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    paths = [
        path.rstrip("/")
        for name, path in arguments.items()
        if name.endswith("path") and path
    ]
    if len(set(paths)) < len(paths):
        parser.error("every input and output needs a path of its own")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"basketmill {arguments.pop('command')}"
    ).getOrCreate()
    result = arguments.pop("job")(spark, **arguments)
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Subcommand argument names match the job function's parameters."""
    parser = argparse.ArgumentParser(
        "basketmill", description="Frequent-itemset mining on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        for argument in " ".join(arguments).split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
        return subparser

    add_command(
        "prepare",
        prepare_transactions,
        "csv_path output_path --exclude --keep --bins --rel-error --ties --schema",
        "--cuts-path --statistics-path --dataset",
    )
    add_command(
        "mine",
        _mine,
        "transactions_path output_path --min-sup --miner --max-k --layout",
    )
    add_command(
        "sweep",
        sweeps.one_pass_sweep,
        "transactions_path run_name --supports --summary-path --digits --layout --mine-each",
    )
    add_command(
        "tagged-sweep",
        sweeps.tagged_sweep,
        "transactions_path output_folder run_name --supports",
    )
    add_command(
        "baseline-sweep",
        _run_baseline_sweep,
        "dataset data_dir output_folder --supports --miner --max-k --num-partitions",
    ).set_defaults(miner="baseline")
    add_command(
        "resumable-sweep",
        resumable_sweep,
        "transactions_path output_folder --supports --miner --max-k",
    ).set_defaults(miner="baseline")
    add_command(
        "exact",
        sweeps.exact_sample_counts,
        "transactions_path --sample-size --min-sup --order-by",
    )
    add_command("compare", sweeps.compare_summaries, "one_pass_path baseline_path")
    add_command(
        "study",
        run_study,
        "csv_path output_folder --exclude --supports --bins --schema",
    )
    add_command(
        "timing",
        _run_timing_study,
        "data_dir output_folder --supports --time-limit-sec",
    )
    add_command(
        "speedup", sweeps.compare_miners, "transactions_path output_folder --supports"
    )
    add_command(
        "agree", check_agreement, "transactions_path output_folder --min-sup --miner"
    ).set_defaults(miner="baseline")
    add_command(
        "prepare-files", prepare_files, "lines_path output_path --exclude --bins"
    )
    add_command("ingest-features", _ingest_features, "lines_path output_path columns")
    add_command(
        "ingest-summaries", _ingest_summaries, "lines_path table_path report_path"
    )
    add_command("validate", _validate, "transactions_path cuts_path output_path")
    add_command("count", _count_itemsets, "transactions_path output_path --layout")
    add_command(
        "from-counts", incremental.frequent_from_stored, "counts_path --min-sup"
    )
    add_command(
        "merge-load", _merge_load, "transactions_path output_folder load_date --min-sup"
    )
    add_command("revise", _apply_revisions, "transactions_path output_folder load")
    add_command("upsert-runs", _upsert_runs, "runs_path output_folder load")
    add_command(
        "weekly-cuts",
        _update_weekly_cuts,
        "features_path output_folder load time_column --exclude",
    )
    add_command(
        "stream",
        _run_stream,
        "report input_folder output_folder --schema --files-per-batch --batch-bytes --every",
        "--min-sup --watchlist-path --cuts-path --keep",
    )
    add_command("query", _run_query, "name data_dir --output-path")
    return parser


_ARGUMENTS = {
    "columns": {"nargs": "+", "help": "the numeric columns that every file must have"},
    "load": {"help": "a name for this delivery; offering it again changes nothing"},
    "load_date": {
        "type": datetime.date.fromisoformat,
        "help": "names the load, as YYYY-MM-DD",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "report": {
        "choices": ["frequent", "daily-top", "sliding", "alerts", "upsert", "encode"]
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input in one batch",
    },
    "--bins": {
        "dest": "n_bins",
        "type": int,
        "default": N_BINS,
        "help": "bins per feature",
    },
    "--cuts-path": {"help": "JSON file of fitted cuts"},
    "--dataset": {"default": "transactions", "help": "name for the statistics file"},
    "--digits": {"type": int, "help": "decimal places of the saved times"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--exclude": {"nargs": "+", "default": (), "help": "columns that are not features"},
    "--files-per-batch": {
        "type": int,
        "help": "bound a batch in files instead of bytes",
    },
    "--keep": {
        "nargs": "+",
        "default": (),
        "help": "columns to carry along with the items",
    },
    "--layout": {
        "choices": ["dense", "sparse"],
        "default": "dense",
        "help": "dense for encoded features, sparse for baskets; affects only the speed",
    },
    "--max-k": {"type": int, "default": 2, "help": "largest itemset size"},
    "--min-sup": {
        "type": float,
        "default": MIN_SUP,
        "help": "share of rows that is frequent",
    },
    "--mine-each": {"action": "store_true", "help": "mine every support from scratch"},
    "--miner": {"choices": MINERS, "default": "one_pass"},
    "--num-partitions": {"type": int, "help": "repartition the input first"},
    "--order-by": {"help": "column that orders the rows; file order if not given"},
    "--rel-error": {
        "type": float,
        "default": REL_ERROR,
        "help": "rank error of cuts; 0 is exact",
    },
    "--sample-size": {"type": int, "default": SAMPLE_SIZE},
    "--schema": {"help": "columns of the input, such as 'id bigint, x double'"},
    "--supports": {"nargs": "+", "type": float, "default": SUPPORTS},
    "--ties": {
        "choices": ["merge", "keep"],
        "default": "merge",
        "help": "how equal cuts count",
    },
    "--time-limit-sec": {"type": float, "help": "give up on a run after this long"},
}


def _mine(
    spark, transactions_path, output_path, min_sup, miner, max_k, layout
) -> DataFrame:
    """Mine stored transactions at one support and write the itemsets as Parquet."""
    mine = choose_miner(miner, max_k, layout)
    return write_table(
        mine(read_transactions(spark, transactions_path), min_sup), output_path
    )


def _run_baseline_sweep(spark, dataset, data_dir, output_folder, **settings) -> None:
    """Run a support sweep on a named dataset with a k-itemset miner and write <dataset>.csv."""
    sweeps.baseline_sweep(
        spark, dataset, get_encoded_paths(data_dir), output_folder, **settings
    )


def _run_timing_study(spark, data_dir, output_folder, **settings) -> DataFrame:
    """Benchmark both miners on the encoded datasets in a folder, recording failed runs."""
    return timing.run_timing_study(
        spark, get_encoded_paths(data_dir), output_folder, **settings
    )


def _ingest_features(spark, lines_path, **outputs) -> DataFrame:
    """Parse a table of raw feature CSV lines into a typed table and quarantine invalid lines."""
    result = ingest.ingest_features(spark.read.parquet(lines_path), **outputs)
    return result.set_aside.groupBy("status").count()


def _ingest_summaries(spark, lines_path, table_path, report_path) -> DataFrame:
    """Parse a table of raw run summary lines into a typed table, reporting missing columns."""
    parsed = ingest.ingest_summaries(spark.read.parquet(lines_path), report_path)
    return write_table(parsed, table_path).groupBy("status").count()


def _validate(spark, transactions_path, cuts_path, **outputs) -> DataFrame:
    """Validate encoded transactions against the fitted features and quarantine invalid rows."""
    bins = read_bins(spark, cuts_path)
    n_bins = 1 + max(len(fit.cuts) for fit in bins.fitted)
    transactions = spark.read.parquet(transactions_path)
    result = ingest.validate_transactions(
        transactions, bins.features, n_bins=n_bins, **outputs
    )
    return result.set_aside.groupBy("reason").count()


def _count_itemsets(spark, transactions_path, output_path, layout) -> None:
    """Store all item and pair counts so they can be queried later at any support."""
    transactions = read_transactions(spark, transactions_path)
    incremental.store_counts(transactions, output_path, layout=layout)


def _merge_load(
    spark, transactions_path, output_folder, load_date, min_sup
) -> DataFrame:
    """Merge an incremental load into the stored counts and show the current frequent itemsets."""
    history = incremental.CountHistory(spark, output_folder)
    history.merge_load(load_date, read_transactions(spark, transactions_path))
    return history.frequent(min_sup)


def _apply_revisions(spark, transactions_path, output_folder, load) -> DataFrame:
    """Apply new and revised transactions to stored counts and show which counts changed."""
    transactions = read_transactions(spark, transactions_path, ["tid", "revision"])
    counts = incremental.RevisedCounts(spark, output_folder)
    counts.store_originals(transactions)
    return counts.revise(load, transactions)


def _upsert_runs(spark, runs_path, output_folder, load) -> DataFrame:
    """Upsert run summaries into the stored results, replacing earlier runs with their reruns."""
    results = incremental.RunResults(spark, output_folder)
    results.upsert(load, spark.read.parquet(runs_path))
    return results.read()


def _update_weekly_cuts(
    spark, features_path, output_folder, load, time_column, exclude
) -> DataFrame:
    """Add feature rows to the stored weekly sketches and show the latest decile cuts."""
    features_df = spark.read.parquet(features_path)
    history = incremental.WeeklyCuts(spark, output_folder)
    history.add_load(
        load, features_df, feature_names(features_df, exclude), time_column
    )
    return history.cuts().orderBy(
        ["week_start", "feature", "cut_idx"], ascending=[0, 1, 1]
    )


def _run_stream(
    spark,
    report,
    input_folder,
    output_folder,
    schema,
    files_per_batch,
    every,
    **options,
) -> DataFrame:
    """Run a streaming job that updates a report as Parquet files arrive in a folder."""
    match report:
        case "frequent":
            job = RunningItemsets(spark, output_folder, options["min_sup"])
        case "daily-top":
            job = DailyTopPairs(spark, output_folder)
        case "sliding":
            job = SlidingWindowItemsets(spark, output_folder, options["min_sup"])
        case "upsert":
            job = CurrentTransactions(spark, output_folder)
        case "alerts" if options["watchlist_path"]:
            watchlist = spark.read.parquet(options["watchlist_path"])
            job = WatchlistAlerts(spark, output_folder, watchlist)
        case "encode" if options["cuts_path"] and schema:
            job = FeatureEncoder(
                spark, output_folder, options["cuts_path"], options["keep"]
            )
        case _:
            raise SystemExit(
                "alerts needs --watchlist-path; encode needs --cuts-path and --schema"
            )
    batch_limits = files_per_batch, options["batch_bytes"]
    stream = read_stream(spark, input_folder, schema or BASKET_SCHEMA, *batch_limits)
    job.start(stream, every).awaitTermination()
    return job.result()


def _run_query(spark, name, data_dir, output_path) -> DataFrame:
    """Run a predefined query on a data folder, and optionally write its result as Parquet."""
    result = discover_queries()[name](spark, data_dir)
    return write_table(result, output_path) if output_path else result
