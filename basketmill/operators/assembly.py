"""Build transactions from line-item data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.plans.joins import join_lookup


def assemble_transactions(
    lines: DataFrame, tid: str, catalog: DataFrame, on: str
) -> DataFrame:
    """Group ``lines`` into ``(tid, items)``, collecting each distinct ``item`` from ``catalog``.

    A transaction with no matching lines is kept, with no items. Map-side aggregation deduplicates
    items, so the shuffle cost of a ``tid`` depends on its distinct items, not on its line count.
    """
    line_items = join_lookup(
        lines.select(tid, on), catalog.select(on, "item"), [on], "left"
    )
    return line_items.groupBy(tid).agg(F.collect_set("item").alias("items"))
