"""Diagnostics for a binned feature table: histograms, drift, dependence and value ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.dates import week_start
from basketmill.operators.associations import with_item_counts
from basketmill.operators.binning import BIN_KEY, Bins
from basketmill.operators.counting import IS_ITEM, IS_PAIR, count_binned
from basketmill.operators.frequent import count_frequent_binned, get_stored_totals
from basketmill.plans.joins import join_group_column
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize


def bin_histogram(features: DataFrame, bins: Bins) -> DataFrame:
    """Return both bin labels, row and null counts, and min and max per feature and non-empty bin."""
    bin_stats = (
        bins.melt(features)
        .groupBy(*BIN_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(value IS NULL) AS n_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return bin_stats.join(_bin_ranges(features, bins), BIN_KEY).select(
        "feature",
        "bin_kept",
        "bin_merged",
        "n_rows",
        "n_null",
        "min_value",
        "max_value",
    )


def weekly_drift(
    features: DataFrame, bins: Bins, time_col: str, is_fit_row: Column
) -> DataFrame:
    """Return ``(week_start, feature, n_rows, drift)``, comparing each week with the training rows.

    Drift is the total variation distance between bin distributions, from 0 (identical) to 1, and
    null without training rows. The window functions run over bin counts, a few per feature and
    week, and never over raw rows.
    """
    rows = features.withColumns(
        {"week_start": week_start(time_col), "is_fit": is_fit_row}
    )
    counts = (
        bins.melt(rows, ["week_start", "is_fit"])
        .groupBy("week_start", *BIN_KEY)
        .agg(F.expr("count(*) AS n_bin"), F.expr("count_if(is_fit) AS n_fit"))
        .join(_bin_ranges(features, bins), BIN_KEY)
        .repartition("feature")
        .selectExpr(
            "*",
            "sum(n_bin) OVER (PARTITION BY feature, week_start) AS n_rows",
            "sum(n_fit) OVER (PARTITION BY feature, bin_merged) AS fit_bin",
            "sum(n_fit) OVER (PARTITION BY feature) AS fit_rows",
        )
    )
    # The share differences sum to zero, so the positive ones add up to half the L1 distance.
    share_diff = "n_bin / n_rows - try_divide(fit_bin, fit_rows)"
    return (
        counts.where("week_start IS NOT NULL")
        .groupBy("week_start", "feature", "n_rows")
        .agg(F.expr(f"sum(IF({share_diff} < 0, 0, {share_diff})) AS drift"))
        .withColumn("drift", F.expr("IF(drift > 1, 1, drift)"))
    )


def feature_dependence(features: DataFrame, bins: Bins) -> DataFrame:
    """Return ``(feature_a, feature_b, n_cells, mutual_info)`` for every feature pair, in nats."""
    counts = materialize(count_binned(features, bins))
    items = checkpoint_and_measure(
        counts.where(IS_ITEM).selectExpr("item_a AS item", "freq")
    )
    cells = join_group_column(
        with_item_counts(counts.where(IS_PAIR), items),
        get_stored_totals(counts),
        "m_rows",
    )
    feature_a, feature_b = (
        F.regexp_replace(item, r"_q\d+\z", "") for item in ("item_a", "item_b")
    )
    mutual_info_term = (
        "freq / m_rows * ln(double(freq) * m_rows / (double(freq_a) * freq_b))"
    )
    return cells.groupBy(
        F.least(feature_a, feature_b).alias("feature_a"),
        F.greatest(feature_a, feature_b).alias("feature_b"),
    ).agg(
        F.expr("int(count(*)) AS n_cells"),
        F.expr(f"round(greatest(sum({mutual_info_term}), 0D), 9) AS mutual_info"),
    )


def frequent_ranges(features: DataFrame, bins: Bins, min_sup: float) -> DataFrame:
    """Return frequent pairs of bins with the value range ``(low, high]`` of each token."""
    ranges = _bin_ranges(features, bins)
    return (
        count_frequent_binned(features, bins, min_sup)
        .join(
            ranges.selectExpr("item AS item_a", "low AS low_a", "high AS high_a"),
            "item_a",
        )
        .join(
            ranges.selectExpr("item AS item_b", "low AS low_b", "high AS high_b"),
            "item_b",
        )
        .select("item_a", "item_b", "freq", "low_a", "high_a", "low_b", "high_b")
    )


def _bin_ranges(features: DataFrame, bins: Bins) -> DataFrame:
    """Broadcast the bin ranges. This is safe at any input size: one row per feature and bin."""
    return F.broadcast(bins.ranges(features.sparkSession))
