"""Scoring, classification and clustering queries based on itemset counts."""

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP
from basketmill.models.bayes import fit_naive_bayes
from basketmill.models.clusters import fit_clusters
from basketmill.models.code_table import summarize_by_compression
from basketmill.models.discriminant import fit_discriminant
from basketmill.models.outliers import outlier_scores
from basketmill.models.rule_classifier import fit_rule_classifier
from basketmill.plans.workspace import new_scratch_path
from basketmill.queries.tables import (
    TRAINING_CUTOFF,
    load_collisions_with_bins,
    load_products_with_bins,
)
from basketmill.sources.tables import read_table, write_table

IS_TRAINING_ROW = f"label IN (0, 1) AND recorded_at < {TRAINING_CUTOFF}"
IS_OTHER_ROW = f"({IS_TRAINING_ROW}) IS NOT TRUE"


def transaction_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each collision transaction; lower is more anomalous."""
    transactions = read_table(spark, data_dir, "collision_transactions")
    return outlier_scores(transactions, ["tid"], MIN_SUP, layout="dense")


def collision_rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label and matching rule for each collision outside the training set."""
    collisions, bins = load_collisions_with_bins(
        spark, data_dir, fit_on=IS_TRAINING_ROW
    )
    model = fit_rule_classifier(
        collisions.where(IS_TRAINING_ROW), bins, "label", MIN_SUP
    )
    return model.predict(collisions.where(IS_OTHER_ROW), ["row_no"])


def collision_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the signal probability of each collision outside the training set."""
    collisions, bins = load_collisions_with_bins(
        spark, data_dir, fit_on=IS_TRAINING_ROW
    )
    model = fit_discriminant(collisions.where(IS_TRAINING_ROW), bins, "label", MIN_SUP)
    return model.score(collisions.where(IS_OTHER_ROW), ["row_no"])


def product_class_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of every product, labelled or not, with naive Bayes."""
    products, bins = load_products_with_bins(spark, data_dir)
    return fit_naive_bayes(products, bins, "target").predict(products, ["id"])


def transaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product transactions to at most nine clusters and write out the cluster centres."""
    transactions = read_table(spark, data_dir, "product_transactions")
    model = fit_clusters(transactions, n_clusters=9)
    write_table(
        model.describe(spark).coalesce(1), new_scratch_path(spark, "cluster-centres")
    )
    return model.assign(transactions, ["tid"])


def itemset_summary_by_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product transactions with a small set of itemsets that compresses them well."""
    return summarize_by_compression(
        read_table(spark, data_dir, "product_transactions"), MIN_SUP
    )
