"""Expressions over item arrays.

Items are strings compared by their exact UTF-8 bytes. Null items are always dropped, and a null
array is treated as an empty transaction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_null_items(items: Column | str = "items", repeats: bool = False) -> Column:
    """Return the non-null items in order, deduplicated unless ``repeats`` is set. Never null."""
    item_array = F.coalesce(items, F.expr("CAST(array() AS array<string>)"))
    if repeats:
        return F.array_compact(item_array)
    return F.array_except(item_array, F.expr("array(CAST(NULL AS string))"))


def canonical_itemset(items: Column | str = "items") -> Column:
    """Return the canonical form of an itemset: distinct non-null items in ascending order."""
    return F.sort_array(non_null_items(items))


def bin_token(feature: str, label: int) -> str:
    """Return the item token for a feature bin, such as ``f0_q3``."""
    return f"{feature}_q{label}"
