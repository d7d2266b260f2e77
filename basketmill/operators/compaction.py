"""Transaction compaction: prune unneeded items and deduplicate rows into weighted transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import canonical_itemset
from basketmill.functions.literals import in_list_sql, string_sql
from basketmill.operators.frequent import frequent_items
from basketmill.plans.joins import join_lookup
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import Measured, checkpoint_and_measure

MAX_LISTED_ITEMS = 10_000


def compact_transactions(transactions: DataFrame, min_sup: float) -> DataFrame:
    """Return ``(items, weight)`` over the frequent items; weights preserve their itemset counts."""
    return compact_to_items(
        transactions, checkpoint_and_measure(frequent_items(transactions, min_sup))
    )


def deduplicate_with_weights(transactions: DataFrame) -> DataFrame:
    """Return ``(items, weight)`` for each distinct itemset, with its row count as the weight."""
    return transactions.groupBy(canonical_itemset().alias("items")).agg(
        F.expr("count(*) AS weight")
    )


def compact_to_items(transactions: DataFrame, allowed_items: Measured) -> DataFrame:
    """Drop items not in ``allowed_items`` (unique on ``item``), then deduplicate with weights.

    A short list of items is inlined as a filter. A long one is joined to the exploded items, and
    the rows are regrouped by a 128-bit content hash, which is deterministic across retries.
    """
    rows = repartition_if_small(transactions.select("items"))
    if allowed_items.is_small and allowed_items.rows <= MAX_LISTED_ITEMS:
        names = allowed_items.frame.select("item").toArrow()["item"].to_pylist()
        is_allowed = in_list_sql("item", map(string_sql, names))
        return deduplicate_with_weights(
            rows.selectExpr(f"filter(items, item -> {is_allowed}) AS items")
        )

    occurrences = deduplicate_with_weights(rows).selectExpr(
        "unhex(md5(to_json(items))) AS digest", "weight", "explode_outer(items) AS item"
    )
    return (
        join_lookup(
            occurrences,
            allowed_items.frame.selectExpr("item", "item AS kept"),
            ["item"],
            "left",
        )
        .groupBy("digest", "weight")
        .agg(F.expr("sort_array(collect_list(kept)) AS items"))
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )
