"""Matrix-based and join-based lookups of a row's items and pairs in an itemset table."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketmill.functions.items import non_null_items
from basketmill.operators.counting import explode_itemsets
from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.sizing import Measured


def can_broadcast_matrix(itemsets: Measured, n_items: int) -> bool:
    """Return whether the table and a square matrix over its items each fit the broadcast limit."""
    return itemsets.is_small and 8 * n_items**2 <= itemsets.limit


def matrix_indices(
    itemsets: pa.Table, names: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each itemset's indices in a matrix over ``names``; single items map to the diagonal."""
    codes = pc.index_in(pc.list_flatten(itemsets["items"]), names).to_numpy()
    sizes = pc.list_value_length(itemsets["items"]).to_numpy()
    end_offsets = np.cumsum(sizes)
    return codes[end_offsets - sizes], codes[end_offsets - 1]


def join_row_itemsets(
    transactions: DataFrame, itemsets: Measured, key: Sequence[str]
) -> DataFrame:
    """Left-join every item and pair of each row, and its empty itemset, to ``itemsets``."""
    row_itemsets = explode_itemsets(transactions, non_null_items(), key).selectExpr(
        *key, "array_compact(array(item_a, item_b)) AS items"
    )
    return join_with_skew_handling(row_itemsets, itemsets, ["items"], "left")
