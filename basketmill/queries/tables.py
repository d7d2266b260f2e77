"""Table metadata and loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from basketmill.operators.binning import Bins, feature_names, fit_bins
from basketmill.sources.tables import read_table, table_path

COLLISION_FEATURES = [f"f{i}" for i in range(28)]
PRODUCT_FEATURES = [f"feat_{i}" for i in range(1, 94)]

# Bin edges that must stay fixed are fitted on January; models are trained on January and February.
FIT_ROW_FILTER = "recorded_at < TIMESTAMP_NTZ '2025-02-01'"
TRAINING_CUTOFF = "TIMESTAMP_NTZ '2025-03-01'"


def get_encoded_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the encoded transaction tables, keyed by dataset name."""
    return {
        "collisions": table_path(data_dir, "collision_transactions"),
        "products": table_path(data_dir, "product_transactions"),
    }


def load_collisions_with_bins(
    spark: SparkSession, data_dir: str, fit_on: str = "true"
) -> tuple[DataFrame, Bins]:
    """Load all collisions and fit exact decile bins on ``fit_on`` rows, merging duplicate edges."""
    collisions = read_table(spark, data_dir, "collisions")
    return collisions, fit_bins(collisions.where(fit_on), COLLISION_FEATURES)


def load_lineitems_with_bins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Bins]:
    """Load the numeric line item measures and fit exact decile bins, merging duplicate edges."""
    lineitems = read_table(spark, data_dir, "lineitem")
    measure_cols = feature_names(
        lineitems, exclude=["l_orderkey", "l_partkey", "l_suppkey"]
    )
    return lineitems.select(*measure_cols), fit_bins(lineitems, measure_cols)


def load_products_with_bins(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Bins]:
    """Load all products and fit exact decile bins, keeping duplicate edges."""
    products = read_table(spark, data_dir, "product_features")
    return products, fit_bins(products, PRODUCT_FEATURES, ties="keep")
