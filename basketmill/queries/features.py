"""Queries on feature tables: cut points, binning and itemset mining over binned features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.support import MIN_SUP
from basketmill.jobs.incremental import WeeklyCuts
from basketmill.operators import bin_analysis, entropy_bins
from basketmill.operators.binning import (
    REL_ERROR,
    fit_bins,
    select_features,
    expand_vector_column,
)
from basketmill.operators.contrast import find_contrast_itemsets
from basketmill.operators.counting import as_itemsets
from basketmill.operators.frequent import count_frequent_binned
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.workspace import new_scratch_path
from basketmill.queries.tables import (
    COLLISION_FEATURES,
    FIT_ROW_FILTER,
    load_collisions_with_bins,
    load_lineitems_with_bins,
    load_products_with_bins,
)
from basketmill.sources.cuts import read_bins, write_bins
from basketmill.sources.tables import read_table


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product binning input: ``id`` and every other numeric column cast to double."""
    return select_features(read_table(spark, data_dir, "product_features"), keep=["id"])


def exact_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact, deduplicated decile cut points of the collision features, as saved for encoding."""
    _, bins = load_collisions_with_bins(spark, data_dir)
    path = f"{new_scratch_path(spark, 'cuts')}/cuts.json"
    write_bins(spark, bins, path)
    return read_bins(spark, path).merged_cuts(spark)


def approx_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all nine decile cut points of each collision feature, within a rank error of 0.1%."""
    collisions = read_table(spark, data_dir, "collisions")
    return fit_bins(collisions, COLLISION_FEATURES, rel_error=REL_ERROR).all_cuts(spark)


def running_cutpoints_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decile cut points as of each week, using only the stored weekly sketches."""
    collisions = read_table(spark, data_dir, "collisions")
    weekly_cuts = WeeklyCuts(spark, new_scratch_path(spark, "weekly-sketches"))
    weekly_cuts.add_load("collisions", collisions, COLLISION_FEATURES, "recorded_at")
    return weekly_cuts.cuts()


def collision_bin_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each collision measurement with its decile bin, for tools that expect wide format."""
    collisions, bins = load_collisions_with_bins(spark, data_dir)
    return bins.assign(repartition_if_small(collisions), keep=["row_no"])


def label_aware_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit entropy-based bins that split each collision feature where the signal rate changes."""
    collisions = read_table(spark, data_dir, "collisions")
    return entropy_bins.fit_entropy_bins(collisions, COLLISION_FEATURES, "label")


def product_bin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bin histogram of the sparse product counts under both tie-handling modes."""
    histogram = bin_analysis.bin_histogram(*load_products_with_bins(spark, data_dir))
    return histogram.withColumns(
        {column: F.expr(f"int({column})") for column in ("min_value", "max_value")}
    )


def bin_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift from January's bin distribution, to show when to refit the cut points."""
    collisions, bins = load_collisions_with_bins(spark, data_dir, fit_on=FIT_ROW_FILTER)
    return bin_analysis.weekly_drift(
        collisions, bins, "recorded_at", F.expr(FIT_ROW_FILTER)
    )


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise mutual information of the binned product features to detect redundancy."""
    return bin_analysis.feature_dependence(*load_products_with_bins(spark, data_dir))


def frequent_pairs_as_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent pairs of collision bins with the value range of each token."""
    return bin_analysis.frequent_ranges(
        *load_collisions_with_bins(spark, data_dir), MIN_SUP
    )


def label_contrast_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bins and pairs with at least twice the support in signal as in background, or vice versa."""
    return find_contrast_itemsets(
        *load_collisions_with_bins(spark, data_dir), "label", MIN_SUP
    )


def product_itemsets_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bins and pairs within each product class, using shared cut points."""
    products, bins = load_products_with_bins(spark, data_dir)
    group_cols = ["target"]
    frequent = count_frequent_binned(
        products.dropna(subset=group_cols), bins, MIN_SUP, group_cols
    )
    return as_itemsets(frequent, group_cols, ["m_rows"])


def lineitem_range_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bins and pairs of line item measures with at least 0.5% support."""
    return as_itemsets(
        count_frequent_binned(*load_lineitems_with_bins(spark, data_dir), MIN_SUP)
    )


def embedding_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bins and pairs across the embedding dimensions."""
    dimensions = expand_vector_column(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )
    return as_itemsets(
        count_frequent_binned(
            dimensions, fit_bins(dimensions, dimensions.columns), MIN_SUP
        )
    )
