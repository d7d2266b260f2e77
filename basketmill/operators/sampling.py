"""Reproducible sampling and sample-based mining."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from basketmill.functions.support import MIN_SUP, validate_support
from basketmill.operators.counting import Layout, as_itemsets, count_itemsets
from basketmill.operators.exact import mine_exact_itemsets
from basketmill.operators.frequent import get_stored_totals
from basketmill.operators.quantiles import compute_order_statistics
from basketmill.operators.reports import rank_itemsets
from basketmill.plans.workspace import materialize

log = logging.getLogger(__name__)

SAMPLE_SIZE = 20_000
MAX_MERGED_ROWS = 5_000_000


@dataclass(frozen=True)
class SampleEstimate:
    """Estimated ``(items, k, est_support)`` and the parameters to reproduce the random sample."""

    itemsets: DataFrame
    sample_size: int
    fraction: float
    seed: int


def first_n(df: DataFrame, order_by: Sequence[str], n: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading 1-based ``position`` column.

    A plain sort and limit sends the first ``n`` rows of every partition to a single task. For large
    tables, first find the ``n``-th value of a leading integer sort key so that a filter can be
    pushed down to the scan, then reduce the partition count to bound that task's input.
    """
    if n < 1:
        raise ValueError(f"a sample needs at least one row, not {n}")
    if df.count() > max(n, MAX_MERGED_ROWS):
        df = _filter_up_to_nth_key(df, order_by[0], n).repartition(
            max(1, MAX_MERGED_ROWS // n)
        )
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def exact_baseline(
    transactions: DataFrame,
    order_by: Sequence[str],
    n: int = SAMPLE_SIZE,
    min_sup: float = MIN_SUP,
) -> DataFrame:
    """Compute ground truth for the first ``n`` rows: totals, top ten items and top ten pairs.

    Counts every occurrence, including repeats, independently of the one-pass miner. Logs the
    elapsed seconds for items and for pairs.
    """
    sample = materialize(first_n(transactions, order_by, n).select("items"))
    frequent, (item_stats, pair_stats) = mine_exact_itemsets(
        sample, min_sup, repeats=True
    )
    return rank_itemsets(frequent, ["k"]).selectExpr(
        "*",
        f"{item_stats.m_rows}L AS m_rows",
        f"{item_stats.min_count}L AS min_count",
        f"IF(k = 1, {item_stats.n_itemsets}L, {pair_stats.n_itemsets}L) AS n_of_size",
        f"{item_stats.n_itemsets + pair_stats.n_itemsets}L AS n_itemsets",
    )


def estimate_frequent_itemsets(
    transactions: DataFrame,
    min_sup: float,
    rel_error: float = 0.15,
    risk: float = 1e-9,
    seed: int = 0,
    layout: Layout = "sparse",
) -> SampleEstimate:
    """Estimate frequent items and pairs from a uniform random sample.

    The sample is sized with the Chernoff bound: for a support of at least ``min_sup``, the relative
    error exceeds ``rel_error`` with probability below ``risk``. The sample size is independent of
    the table size, and smaller tables are used in full.
    """
    if validate_support(min_sup) == 0:
        raise ValueError("no sample can resolve a support of 0")
    required_rows = (2 + rel_error) * math.log(2 / risk) / (rel_error**2 * min_sup)
    fraction = min(1.0, required_rows / max(1, transactions.count()))
    sample = transactions.select("items").sample(fraction=fraction, seed=seed)
    counts = materialize(count_itemsets(sample, layout=layout))
    sample_size = get_stored_totals(counts).first().m_rows
    log.info(
        "sampled %d transactions: fraction=%g seed=%d", sample_size, fraction, seed
    )
    estimates = as_itemsets(counts).selectExpr(
        "items", "k", f"freq / {sample_size} AS est_support"
    )
    return SampleEstimate(
        estimates.where(f"est_support >= {min_sup}D"), sample_size, fraction, seed
    )


def _filter_up_to_nth_key(df: DataFrame, key: str, n: int) -> DataFrame:
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df
    nth = compute_order_statistics(df, [key], f"array(least({n}, n_values))")[
        key
    ].values
    if not nth:
        return df
    # Keys were ranked as doubles, which cannot distinguish adjacent bigints beyond 2**53.
    upper_bound = math.floor(math.nextafter(nth[0], math.inf))
    return df.where(f"{key} <= {upper_bound} OR {key} IS NULL")
