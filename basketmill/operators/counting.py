"""Exact counts of all items and pairs in one pass.

A *count table* has the columns ``(*by, item_a, item_b, freq)``:

========  ========  =====================================================
item_a    item_b    freq
========  ========  =====================================================
null      null      the number of transactions, including empty ones
an item   null      the count of that item
an item   an item   the count of that pair, with ``item_a <= item_b``
========  ========  =====================================================

Count tables therefore include the transaction count and are additive. By default an item is counted
once per transaction. With ``repeats=True`` every occurrence and every pair of positions is counted:
``[a, a, b]`` gives a=2, b=1, (a, a)=1 and (a, b)=2.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import non_null_items
from basketmill.functions.schemas import build_output_schema
from basketmill.kernels.binned import from_features
from basketmill.kernels.incidence import from_items
from basketmill.kernels.pairs import count_batches
from basketmill.operators.binning import Bins
from basketmill.plans.partitioning import get_parallelism, repartition_if_small

# Predicates for the three row types in a count table.
IS_TOTAL = "item_a IS NULL"
IS_ITEM = "item_a IS NOT NULL AND item_b IS NULL"
IS_PAIR = "item_b IS NOT NULL"

Layout = Literal["sparse", "dense"]


def count_itemsets(
    transactions: DataFrame,
    by: Sequence[str] = (),
    repeats: bool = False,
    layout: Layout = "sparse",
    slice_items: int | None = None,
) -> DataFrame:
    """Build the count table for ``transactions``. Both layouts return the same rows for any input.

    ``sparse`` generates pairs in the JVM and suits short rows. ``dense`` uses matrix multiplication
    within each task and is much faster for wide rows over a few hundred items, such as binned
    features. Both shuffle partial counts keyed by the full itemset, so neither a frequent item nor
    a large group causes skew.

    The cost per row is quadratic in its length. For sparse rows with tens of thousands of items,
    ``slice_items`` distributes that work across tasks at the cost of a shuffle.
    """
    df = transactions.select(*by, "items")
    if layout == "dense":
        return count_as_matrices(df, from_items, by, repeats)
    if layout != "sparse":
        raise ValueError(f"layout must be 'sparse' or 'dense', not {layout!r}")
    items = non_null_items(repeats=repeats)
    return aggregate_occurrences(
        explode_itemsets(repartition_if_small(df), items, by, slice_items), by
    )


def count_binned(features: DataFrame, bins: Bins, by: Sequence[str] = ()) -> DataFrame:
    """Return the count table for ``bins.encode(features)`` without building the transactions."""
    if not bins.features:
        return count_itemsets(bins.encode(features, by), by)
    read = partial(from_features, edges=bins.edges, tokens=bins.tokens)
    return count_as_matrices(bins.leading(features, by), read, by)


def count_as_matrices(
    df: DataFrame, read: Callable, by: Sequence[str] = (), repeats: bool = False
) -> DataFrame:
    """Build a count table, using ``read`` to convert each batch to an incidence matrix."""
    schema = build_output_schema(df, by, "item_a string, item_b string, freq bigint")
    kernel = partial(count_batches, read=read, by=list(by), repeats=repeats)
    return add_counts(df.mapInArrow(kernel, schema), by)


def count_items(
    transactions: DataFrame, by: Sequence[str] = (), repeats: bool = False
) -> DataFrame:
    """Count single items only, returning ``(*by, item, freq)``."""
    items = "items" if repeats else F.array_distinct("items")
    return (
        transactions.select(*by, F.explode_outer(items).alias("item"))
        .where("item IS NOT NULL")
        .groupBy(*by, "item")
        .agg(F.expr("count(*) AS freq"))
    )


def explode_itemsets(
    transactions: DataFrame,
    items: Column,
    keep: Sequence[str] = (),
    slice_items: int | None = None,
) -> DataFrame:
    """Emit one ``(*keep, item_a, item_b)`` row per transaction, per item and per item pair.

    ``items`` is the ``items`` column with nulls removed and any caller-specific filters applied.
    Pairs are streamed, so long rows take more time but no extra memory. With ``slice_items``, rows
    are split into slices of that size and repartitioned, and each item in a slice is paired with
    all later items in the transaction.
    """
    # Each head is paired with every later element. The prepended null therefore yields the single
    # items, and the last head, which has no later element, yields the transaction count row.
    df = transactions.select(
        *keep, F.array_prepend(F.sort_array(items), None).alias("listed")
    )
    n_heads_sql = "size(listed)"
    if slice_items:
        slice_starts_sql = (
            f"explode_outer(sequence(1, size(listed), {slice_items})) AS start"
        )
        df = (
            df.selectExpr("*", slice_starts_sql)
            .selectExpr(*keep, "slice(listed, start, size(listed)) AS listed")
            .repartition(get_parallelism(transactions))
        )
        n_heads_sql = f"least(size(listed), {slice_items})"
    tail_indices_sql = (
        "IF(head + 1 < size(listed), sequence(head + 1, size(listed) - 1), NULL)"
    )
    return (
        df.selectExpr("*", f"explode_outer(sequence(0, {n_heads_sql} - 1)) AS head")
        .selectExpr("*", "listed[head] AS first")
        .selectExpr("*", f"explode_outer({tail_indices_sql}) AS partner")
        .selectExpr(
            *keep,
            "IF(partner IS NULL, NULL, coalesce(first, listed[partner])) AS item_a",
            "IF(first IS NULL, NULL, listed[partner]) AS item_b",
        )
    )


def aggregate_occurrences(occurrences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``explode_itemsets`` into a count table."""
    return occurrences.groupBy(*by, "item_a", "item_b").agg(F.expr("count(*) AS freq"))


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial count tables into one."""
    return counts.groupBy(*by, "item_a", "item_b").agg(F.sum("freq").alias("freq"))


def as_itemsets(
    counts: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Convert a count table to the miners' common schema: ``(*by, items, k, freq, *extra)``."""
    return counts.where(f"NOT ({IS_TOTAL})").selectExpr(
        *by,
        "IF(item_b IS NULL, array(item_a), array(item_a, item_b)) AS items",
        "IF(item_b IS NULL, 1, 2) AS k",
        "freq",
        *extra,
    )
