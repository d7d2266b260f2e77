"""Benchmark miner runtimes across datasets and support thresholds."""

import logging
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import product

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import SUPPORTS, ordered_supports
from basketmill.jobs.progress import ProgressTracker
from basketmill.operators.sweep import Miner, choose_miner, sweep
from basketmill.plans.sizing import create_local_df
from basketmill.sources.tables import read_transactions, write_table

log = logging.getLogger(__name__)

_TIMINGS_SCHEMA = (
    "dataset string, miner string, min_sup double, status string, m_rows bigint, "
    "min_count bigint, n_itemsets bigint, time_sec double, error string"
)


def run_timing_study(
    spark: SparkSession,
    datasets: Mapping[str, str],
    output_folder: str,
    supports: Iterable[float] = SUPPORTS,
    miners: Mapping[str, Miner] | None = None,
    time_limit_sec: float | None = None,
) -> DataFrame:
    """Benchmark every combination of dataset, miner and support, mining each from scratch.

    A run that fails or exceeds ``time_limit_sec`` is recorded as ``failed`` or ``timeout`` and the
    study continues. Each miner gets an untimed warm-up run to exclude startup overhead. Every run
    is saved as it ends, and a restarted study executes only the missing ones. The table of runs is
    written to ``runs`` in ``output_folder`` and returned.
    """
    miners = miners or {name: choose_miner(name) for name in ("one_pass", "baseline")}
    supports = ordered_supports(supports)
    rows, pending_warmup = [], set(miners)
    for dataset, path in datasets.items():
        transactions = read_transactions(spark, path)
        progress = ProgressTracker(spark, f"{output_folder}/datasets/{dataset}", path)
        for min_sup, (name, miner) in product(supports, miners.items()):
            step = f"{name}-{min_sup}"
            if progress.record(step) is None:
                if name in pending_warmup:
                    _attempt(
                        transactions, miner, supports[-1], "warm_up", time_limit_sec
                    )
                    pending_warmup.remove(name)
                outcome = _attempt(
                    transactions, miner, min_sup, f"{dataset}_{name}", time_limit_sec
                )
                progress.finish(step, {"outcome": outcome})
            rows.append((dataset, name, min_sup, *progress.record(step)["outcome"]))
    return write_table(
        create_local_df(spark, rows, _TIMINGS_SCHEMA).coalesce(1),
        f"{output_folder}/runs",
    )


def _attempt(
    transactions: DataFrame,
    miner: Miner,
    min_sup: float,
    name: str,
    time_limit_sec: float | None,
) -> tuple:
    start_time = time.perf_counter()
    with _time_limit(transactions.sparkSession, time_limit_sec) as timed_out:
        try:
            [run] = sweep(transactions, miner, [min_sup], run_name=name)
        except (Py4JJavaError, PySparkException) as error:
            log.warning("%s at support %s did not finish", name, min_sup, exc_info=True)
            status = "timeout" if timed_out.is_set() else "failed"
            return (
                status,
                None,
                None,
                None,
                time.perf_counter() - start_time,
                str(error),
            )
    return "ok", run.m_rows, run.min_count, run.n_itemsets, run.time_sec, None


@contextmanager
def _time_limit(
    spark: SparkSession, seconds: float | None
) -> Iterator[threading.Event]:
    """Cancel this thread's Spark jobs after ``seconds``. Yields an event that is set on timeout."""
    sc = spark.sparkContext
    tag = f"timed-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_sec = seconds
        while not finished.wait(wait_sec):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_sec = 0.1

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield timed_out
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
