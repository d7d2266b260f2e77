"""Frequent-itemset mining on Apache Spark. The most used operators can be imported from here."""

from basketmill.operators.binning import (
    Bins,
    fit_bins,
    select_features,
    to_transactions,
)
from basketmill.operators.comparison import compare_runs, diff_itemsets
from basketmill.operators.counting import as_itemsets, count_itemsets
from basketmill.operators.fpgrowth import fpgrowth_itemsets
from basketmill.operators.frequent import (
    frequent_items,
    frequent_itemsets,
    frequent_pairs,
)
from basketmill.operators.levelwise import all_frequent_itemsets
from basketmill.operators.reports import (
    count_by_size,
    profile,
    rank_itemsets,
    top_itemsets,
)
from basketmill.operators.rules import association_rules
from basketmill.operators.sampling import exact_baseline, first_n
from basketmill.operators.sweep import choose_miner, sweep
from basketmill.sources.tables import (
    read_features,
    read_transactions,
    write_transactions,
)

__all__ = [
    "Bins",
    "all_frequent_itemsets",
    "as_itemsets",
    "association_rules",
    "choose_miner",
    "compare_runs",
    "count_by_size",
    "count_itemsets",
    "diff_itemsets",
    "exact_baseline",
    "first_n",
    "fit_bins",
    "fpgrowth_itemsets",
    "frequent_items",
    "frequent_itemsets",
    "frequent_pairs",
    "profile",
    "rank_itemsets",
    "read_features",
    "read_transactions",
    "select_features",
    "sweep",
    "to_transactions",
    "top_itemsets",
    "write_transactions",
]
