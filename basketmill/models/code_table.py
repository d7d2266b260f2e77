"""Summarize a table with a small set of itemsets, selected by how well they compress it.

Transactions are encoded as symbols: non-overlapping patterns, longest first, then the remaining
items. More frequent symbols cost fewer bits. Following Smets and Vreeken, "Slim: Directly Mining
Descriptive Patterns" (2012), new patterns are formed by merging symbols that often co-occur, which
avoids enumerating the frequent itemsets. Each iteration is one counting pass.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.literals import array_literal
from basketmill.functions.support import min_count
from basketmill.kernels.patterns import ITEM_MARK, PATTERN_MARK, from_cover
from basketmill.operators.associations import with_item_counts
from basketmill.operators.counting import IS_ITEM, IS_PAIR, count_as_matrices
from basketmill.plans.ranking import top_n_per_group
from basketmill.plans.sizing import Measured, create_local_df, checkpoint_and_measure
from basketmill.plans.workspace import materialize

BITS_PER_LISTED_ITEM = 32

_SUMMARY_SCHEMA = "rank int, items array<string>, k int, usage bigint, coverage double, size_ratio double"

Pattern = tuple[str, ...]


@dataclass(frozen=True)
class _Encoding:
    """The size in bits and the symbol counts of the table when encoded with ``patterns``."""

    patterns: list[Pattern]
    usage: dict[Pattern, int]
    n_symbols: int
    bits: float
    symbols: Measured
    pairs: DataFrame

    def items_of(self, symbol: str) -> Pattern:
        return (
            (symbol[1:],)
            if symbol.startswith(ITEM_MARK)
            else self.patterns[int(symbol[1:])]
        )


def summarize_by_compression(
    transactions: DataFrame,
    min_sup: float,
    min_gain: float = 0.01,
    patterns_per_step: int = 16,
) -> DataFrame:
    """Find frequent itemsets that reduce the table's encoded size.

    The search stops after the first iteration that saves at most ``min_gain`` of the baseline size,
    which is that of the encoding without patterns.

    Returns ``(rank, items, k, usage, coverage, size_ratio)``. ``usage`` is the number of rows
    encoded with the itemset, ``coverage`` is its fraction of all item occurrences, and
    ``size_ratio`` is the total encoded size, including the code table, relative to the baseline.
    """
    threshold = max(1, min_count(min_sup, transactions.count()))
    baseline = best = _encode(transactions, [])
    while new_patterns := _select_best_merges(best, threshold, patterns_per_step):
        trial = _encode(transactions, [*best.usage, *new_patterns])
        saving, best = best.bits - trial.bits, min(
            best, trial, key=lambda encoding: encoding.bits
        )
        if saving <= min_gain * baseline.bits:
            break
    ranked = sorted(
        best.usage.items(), key=lambda entry: (-len(entry[0]) * entry[1], entry[0])
    )
    rows = [
        (
            rank,
            items,
            len(items),
            usage,
            len(items) * usage / baseline.n_symbols,
            best.bits / baseline.bits,
        )
        for rank, (items, usage) in enumerate(ranked, 1)
    ]
    return create_local_df(transactions.sparkSession, rows, _SUMMARY_SCHEMA)


def _encode(transactions: DataFrame, patterns: list[Pattern]) -> _Encoding:
    patterns = sorted(dict.fromkeys(patterns), key=len, reverse=True)
    read_cover = partial(from_cover, patterns=patterns)
    counts = materialize(count_as_matrices(transactions.select("items"), read_cover))
    symbols = checkpoint_and_measure(
        counts.where(IS_ITEM).selectExpr("item_a AS item", "freq")
    )
    n_symbols, weighted_log_sum, pattern_counts = symbols.frame.selectExpr(
        "coalesce(sum(freq), 0)",
        f"coalesce(sum({_n_log_n('freq')}), 0)",
        f"collect_list((item, freq)) FILTER (WHERE startswith(item, '{PATTERN_MARK}'))",
    ).first()
    usage_by_index = {int(symbol[1:]): freq for symbol, freq in pattern_counts}
    usage = {patterns[index]: usage_by_index[index] for index in sorted(usage_by_index)}
    data_bits = n_symbols * math.log2(max(1, n_symbols)) - weighted_log_sum
    bits = data_bits + BITS_PER_LISTED_ITEM * sum(map(len, usage))
    return _Encoding(patterns, usage, n_symbols, bits, symbols, counts.where(IS_PAIR))


def _select_best_merges(encoding: _Encoding, threshold: int, n: int) -> list[Pattern]:
    """Return up to ``n`` new patterns with the largest estimated savings, no two sharing a symbol.

    Fewer than ``2n`` symbols are in use before any selection, so a selected merge is among the top
    ``2n`` merges of both its symbols, and among the top ``8 * n**2`` of those. Pruning the
    candidates to these limits therefore does not change the result.
    """
    order = [F.desc("saving"), "item_a", "item_b"]
    candidates = _estimate_savings(encoding, threshold).where("saving > 0")
    for symbol_col in ("item_a", "item_b"):
        candidates = top_n_per_group(candidates, [symbol_col], order, 2 * n)
    candidates = candidates.orderBy(*order).limit(8 * n**2)
    used_symbols, patterns = set(), []
    for left, right in candidates.select("item_a", "item_b").collect():
        if used_symbols.isdisjoint((left, right)):
            used_symbols |= {left, right}
            patterns.append(
                tuple(sorted(encoding.items_of(left) + encoding.items_of(right)))
            )
    return patterns[:n]


def _estimate_savings(encoding: _Encoding, threshold: int) -> DataFrame:
    """Estimate the bits saved by merging each frequent symbol pair, net of its code table cost."""
    added_terms = [f"{encoding.n_symbols}L", "freq_a - freq", "freq_b - freq", "freq"]
    subtracted_terms = [f"{encoding.n_symbols}L - freq", "freq_a", "freq_b"]
    saving = " - ".join(
        [" + ".join(map(_n_log_n, added_terms)), *map(_n_log_n, subtracted_terms)]
    )
    # A pattern fully absorbed by the merge leaves the code table, so its items add no cost.
    n_added_items = " + ".join(
        f"""CASE WHEN startswith(item_{side}, '{ITEM_MARK}') THEN 1 WHEN freq_{side} = freq THEN 0
                 ELSE sizes[int(substr(item_{side}, 2))] END"""
        for side in "ab"
    )
    return (
        with_item_counts(encoding.pairs.where(f"freq >= {threshold}"), encoding.symbols)
        .withColumn(
            "sizes",
            array_literal([len(items) for items in encoding.patterns], "array<int>"),
        )
        .withColumn(
            "saving", F.expr(f"{saving} - {BITS_PER_LISTED_ITEM} * ({n_added_items})")
        )
    )


def _n_log_n(count: str) -> str:
    return f"({count}) * log2(greatest({count}, 1))"
