"""Synthetic test data and brute-force reference implementations of the operators."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from basketmill.plans.sizing import create_local_df

NAN, INF = float("nan"), float("inf")

BASKETS = [
    ["a", "b", "c"],
    ["b", "a"],
    ["a", "c"],
    ["a"],
    [],
    None,
    ["d", "b"],
    ["c", "b", "a"],
]

# Synthetic items that differ only in case, whitespace or Unicode form, or stress quoting and sorting.
EDGE_CASE_ITEMS = [
    "",
    "null",
    "a",
    "A",
    "a ",
    "a|b",
    "it's",
    "\\",
    "${x}",
    "é",
    "é",
    "～",
    "😀",
]


def random_baskets(n_rows: int, seed: int = 0, longest: int = 7) -> list:
    """Generate edge-case baskets with duplicates and nulls, plus one null and one empty basket."""
    rng = random.Random(seed)
    items = [*EDGE_CASE_ITEMS, None]
    weights = [1 / (2 + i) for i in range(len(items))]
    baskets = [
        rng.choices(items, weights, k=rng.randint(1, longest)) for _ in range(n_rows)
    ]
    return [*baskets, None, []]


def make_transactions(spark: SparkSession, baskets: list) -> DataFrame:
    return create_local_df(
        spark, list(enumerate(baskets)), "tid bigint, items array<string>"
    )


def as_set(basket: list | None) -> set[str]:
    return set(basket or []) - {None}


def brute_force_counts(baskets: list, max_k: int = 2, repeats: bool = False) -> Counter:
    counts = Counter()
    for basket in baskets:
        items = (
            [item for item in basket or [] if item is not None]
            if repeats
            else as_set(basket)
        )
        for k in range(1, min(max_k, len(items)) + 1):
            counts.update(combinations(sorted(items), k))
    return counts


def brute_force_frequent(
    baskets: list, min_sup: float, max_k: int = 2, repeats: bool = False
) -> dict:
    threshold = math.ceil(min_sup * len(baskets))
    counts = brute_force_counts(baskets, max_k, repeats)
    return {items: freq for items, freq in counts.items() if freq >= threshold}


def collect_counts(itemsets_df: DataFrame) -> dict:
    """Collect itemsets as ``{items: freq}``, asserting that there are no duplicates."""
    rows = itemsets_df.select("items", "freq").collect()
    counts = {tuple(items): freq for items, freq in rows}
    assert len(counts) == len(rows)
    return counts


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def sorted_valid_values(values: list) -> list[float]:
    return sorted(
        value for value in values if value is not None and not math.isnan(value)
    )


def assert_near_decile(
    sorted_values: list[float], decile: int, cut: float, rel_error: float = 0.001
) -> None:
    """Assert that ``cut`` is in ``sorted_values`` with a rank within tolerance of ``decile``."""
    min_rank = bisect_left(sorted_values, cut) + 1
    max_rank = bisect_right(sorted_values, cut)
    tolerance = rel_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= decile * len(sorted_values) / 10 <= max_rank + tolerance
    )
