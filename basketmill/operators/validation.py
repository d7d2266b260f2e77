"""Validation of encoded transactions before mining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import bin_token
from basketmill.functions.literals import in_list_sql, string_sql
from basketmill.functions.schemas import require_items
from basketmill.operators.binning import N_BINS


def diagnose_transactions(
    transactions: DataFrame, features: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Add ``reason``: a row's first failed check, or null if it has one valid token per feature."""
    require_items(transactions, "the table to validate")
    valid_tokens = [
        string_sql(bin_token(feature, label))
        for feature in features
        for label in range(n_bins)
    ]
    feature_sql = "left(item, length(item) - length(substring_index(item, '_q', -1)))"
    reason_sql = f"""
        CASE WHEN items IS NULL THEN 'null_list'
             WHEN size(items) = 0 THEN 'empty_list'
             WHEN exists(items, item -> item IS NULL) THEN 'null_item'
             WHEN NOT forall(items, item -> {in_list_sql("item", valid_tokens)}) THEN 'bad_token'
             WHEN size(array_distinct(transform(items, item -> {feature_sql}))) < size(items)
                 THEN 'repeated_feature'
             WHEN size(items) < {len(features)} THEN 'missing_feature' END
    """
    return transactions.withColumn("reason", F.expr(reason_sql))
