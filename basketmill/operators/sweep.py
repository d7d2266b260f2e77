"""Run a miner across support thresholds and report totals, top itemsets and timings."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import SUPPORTS, min_count, ordered_supports
from basketmill.operators.counting import Layout
from basketmill.operators.fpgrowth import fpgrowth_itemsets
from basketmill.operators.frequent import frequent_itemsets
from basketmill.operators.levelwise import all_frequent_itemsets
from basketmill.operators.reports import top_itemsets
from basketmill.plans.sizing import create_local_df
from basketmill.plans.workspace import materialize, scratch

log = logging.getLogger(__name__)

MINERS = ("one_pass", "baseline", "fpgrowth")
_TOTALS_SCHEMA = (
    "tag string, min_sup double, m_rows bigint, min_count bigint, n_itemsets bigint"
)

Miner = Callable[[DataFrame, float], DataFrame]


@dataclass(frozen=True)
class SupportRun:
    """Result for one support threshold. ``top`` lists ``(items, freq)``, most frequent first."""

    min_sup: float
    m_rows: int
    min_count: int
    n_itemsets: int
    time_sec: float
    top: list[tuple[list[str], int]]

    def tag(self, run_name: str) -> str:
        return f"{run_name}_sup_{self.min_sup}"

    def describe(self, run_name: str) -> str:
        """Format the run as a multi-line log message."""
        totals = (
            f"{self.tag(run_name)}: m={self.m_rows} min_count={self.min_count} "
            f"itemsets={self.n_itemsets} seconds={self.time_sec:.3f}"
        )
        return "\n".join([totals, *(f"{freq:>12} {items}" for items, freq in self.top)])


def choose_miner(name: str, max_k: int | None = 2, layout: Layout = "dense") -> Miner:
    """Return the miner for ``name``, which must be one of ``MINERS``.

    ``one_pass`` mines only items and pairs, and counts every occurrence of an item repeated within
    a row. The other two support any itemset size and count each item once per row.
    """
    if name == "one_pass":
        if max_k != 2:
            raise ValueError(
                "the one-pass miner finds items and pairs only; max_k must be 2"
            )
        return partial(frequent_itemsets, repeats=True, layout=layout)
    if name == "baseline":
        return partial(all_frequent_itemsets, max_k=max_k)
    if name == "fpgrowth":
        return partial(fpgrowth_itemsets, max_k=max_k)
    raise ValueError(f"unknown miner {name!r}; choose from {', '.join(MINERS)}")


def sweep(
    transactions: DataFrame,
    miner: Miner,
    supports: Iterable[float] = SUPPORTS,
    top_n: int = 0,
    run_name: str = "sweep",
    mine_each: bool = False,
) -> Iterator[SupportRun]:
    """Log and yield one run per support threshold as it completes, in ascending order.

    Itemsets frequent at a higher threshold are also frequent at the lowest, so the transactions are
    mined only once and every run reports the same elapsed time. That timing is accurate for miners
    whose cost is independent of the threshold, such as the dense one-pass miner. Set ``mine_each``
    to mine and time each threshold separately.
    """
    sorted_supports = ordered_supports(supports)
    for group in (
        [[min_sup] for min_sup in sorted_supports] if mine_each else [sorted_supports]
    ):
        with scratch(transactions.sparkSession):
            runs = _mine_once(transactions, miner, group, top_n)
        for run in runs:
            log.info("%s", run.describe(run_name))
            yield run


def build_summary_table(
    spark: SparkSession, runs: Iterable[SupportRun], run_name: str = ""
) -> DataFrame:
    """Return one ``(tag, min_sup, m_rows, min_count, n_itemsets, time_sec)`` row per run."""
    rows = [(*_to_totals_row(run, run_name), run.time_sec) for run in runs]
    return create_local_df(spark, rows, f"{_TOTALS_SCHEMA}, time_sec double")


def build_top_itemsets_table(
    spark: SparkSession, runs: Iterable[SupportRun], run_name: str = ""
) -> DataFrame:
    """Return each run's top ``(rank, items, freq)`` rows with its ``build_summary_table`` totals."""
    rows = [
        (*_to_totals_row(run, run_name), rank, items, freq)
        for run in runs
        for rank, (items, freq) in enumerate(run.top, 1)
    ]
    df = create_local_df(
        spark, rows, f"{_TOTALS_SCHEMA}, rank int, items array<string>, freq bigint"
    )
    return df.select(
        "min_sup", "rank", "tag", "m_rows", "min_count", "n_itemsets", "items", "freq"
    )


def _to_totals_row(run: SupportRun, run_name: str) -> tuple:
    return run.tag(run_name), run.min_sup, run.m_rows, run.min_count, run.n_itemsets


def _mine_once(
    transactions: DataFrame, miner: Miner, supports: list[float], top_n: int
) -> list[SupportRun]:
    start_time = time.perf_counter()
    m_rows = transactions.count()
    thresholds = [min_count(min_sup, m_rows) for min_sup in supports]
    itemsets, top_rows = miner(transactions, supports[0]), []
    if top_n:
        itemsets = materialize(itemsets)
        top_rows = top_itemsets(itemsets, top_n).select("items", "freq").collect()
    [totals] = itemsets.selectExpr(
        *(f"count_if(freq >= {count})" for count in thresholds)
    ).collect()
    elapsed_sec = time.perf_counter() - start_time
    top_lists = (
        [tuple(row) for row in top_rows if row.freq >= count] for count in thresholds
    )
    return [
        SupportRun(min_sup, m_rows, threshold, n_itemsets, elapsed_sec, top)
        for min_sup, threshold, n_itemsets, top in zip(
            supports, thresholds, totals, top_lists
        )
    ]
