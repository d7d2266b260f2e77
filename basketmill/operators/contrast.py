"""Contrast set mining: compare itemset support between two labels or consecutive months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.dates import month_start
from basketmill.functions.support import exact_product_sql, meets_min_support
from basketmill.operators.binning import Bins
from basketmill.operators.counting import (
    IS_TOTAL,
    as_itemsets,
    count_binned,
    count_items,
)
from basketmill.operators.frequent import count_among, filter_frequent, count_rows
from basketmill.plans.joins import join_group_column, join_lookup
from basketmill.plans.workspace import materialize


def filter_binary_labels(features: DataFrame, label_col: str) -> DataFrame:
    """Keep rows where ``label_col`` is 0 or 1 and store that value in the int column ``label``."""
    return features.where(f"{label_col} IN (0, 1)").withColumn(
        "label", F.expr(f"int({label_col})")
    )


def pivot_by_label(counts: DataFrame) -> DataFrame:
    """Pivot a count table grouped by ``label`` into the columns ``freq_0`` and ``freq_1``."""
    return counts.groupBy("item_a", "item_b").agg(
        F.sum("freq").alias("freq"),
        F.expr("sum(freq * (1 - label)) AS freq_0"),
        F.expr("sum(freq * label) AS freq_1"),
    )


def count_by_label(features: DataFrame, bins: Bins, label_col: str) -> DataFrame:
    """Return the checkpointed count table for rows labelled 0 or 1, pivoted by label."""
    return materialize(
        pivot_by_label(
            count_binned(filter_binary_labels(features, label_col), bins, ["label"])
        )
    )


def find_contrast_itemsets(
    features: DataFrame, bins: Bins, label_col: str, min_sup: float, min_growth: int = 2
) -> DataFrame:
    """Find bins and pairs that are frequent for a label with growth of at least ``min_growth``.

    Returns ``(label, items, freq, freq_other, growth)``. ``growth`` is the support for this label
    divided by the support for the other, or null if the itemset never occurs with the other label.
    """
    counts = count_by_label(features, bins, label_col)
    totals = counts.where(IS_TOTAL).selectExpr("array(freq_0, freq_1) AS totals")
    unpivoted = join_group_column(
        as_itemsets(counts, extra=["freq_0", "freq_1"]), totals, "totals"
    ).selectExpr(
        "items",
        "stack(2, 0, freq_0, freq_1, totals[0], totals[1], 1, freq_1, freq_0, totals[1], totals[0])"
        " AS (label, freq, freq_other, m_rows, m_other)",
    )
    scaled_freq = exact_product_sql("freq", "m_other")
    scaled_freq_other = exact_product_sql("freq_other", "m_rows")
    growth_sql = "IF(freq_other = 0, NULL, (freq / m_rows) / (freq_other / m_other))"
    return (
        unpivoted.where(meets_min_support(min_sup))
        .where(f"{scaled_freq} >= {min_growth} * {scaled_freq_other}")
        .selectExpr("label", "items", "freq", "freq_other", f"{growth_sql} AS growth")
    )


def compute_monthly_changes(
    transactions: DataFrame, time_col: str, min_sup: float
) -> DataFrame:
    """Classify items and pairs as ``emerged``, ``stayed`` or ``vanished`` month over month.

    Returns ``(month_start, items, freq_before, freq_now, status)`` with exact counts for both
    months. Rows with a null timestamp are excluded, as are months that follow an empty month.
    """
    by = ["month_start"]
    df = transactions.select(
        month_start(time_col).alias("month_start"), "items"
    ).dropna(subset=by)
    totals = materialize(count_rows(df, by))
    candidate_items = filter_frequent(count_items(df, by), totals, min_sup, by)
    counts = as_itemsets(count_among(df, candidate_items, by), by)
    comparable_months = _with_previous_month(totals, "m_rows", []).where(
        "m_rows_before > 0 AND m_rows_now > 0"
    )
    was_frequent = meets_min_support(min_sup, "freq_before", "m_rows_before")
    is_frequent = meets_min_support(min_sup, "freq_now", "m_rows_now")
    status = (
        F.when(~was_frequent, "emerged")
        .when(~is_frequent, "vanished")
        .otherwise("stayed")
    )
    return (
        join_lookup(
            _with_previous_month(counts, "freq", ["items"]), comparable_months, by
        )
        .where(was_frequent | is_frequent)
        .select(
            "month_start", "items", "freq_before", "freq_now", status.alias("status")
        )
    )


def _with_previous_month(
    monthly_df: DataFrame, value_col: str, keys: list[str]
) -> DataFrame:
    """Return ``<value_col>_before`` and ``<value_col>_now`` per month, using 0 for missing rows."""
    stack_sql = f"stack(2, month_start, 0L, {value_col}, add_months(month_start, 1), {value_col}, 0L)"
    return (
        monthly_df.selectExpr(f"{stack_sql} AS (month_start, earlier, later)", *keys)
        .groupBy("month_start", *keys)
        .agg(
            F.sum("earlier").alias(f"{value_col}_before"),
            F.sum("later").alias(f"{value_col}_now"),
        )
    )
