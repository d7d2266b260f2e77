"""Exact item and pair queries over the transaction tables."""

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP
from basketmill.jobs.incremental import store_counts
from basketmill.operators import associations, containment, cover, frequent, reports
from basketmill.operators.assembly import assemble_transactions
from basketmill.operators.components import connected_components
from basketmill.operators.contrast import compute_monthly_changes
from basketmill.operators.counting import as_itemsets, count_itemsets
from basketmill.operators.top_search import find_top_items_and_pairs
from basketmill.plans.workspace import materialize, new_scratch_path
from basketmill.sources.tables import read_table

LOW_SUP = 0.001


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collision items and pairs with at least 0.5% support in a single scan."""
    transactions = read_table(spark, data_dir, "collision_transactions")
    return frequent.frequent_itemsets(
        transactions, MIN_SUP, repeats=True, layout="dense"
    )


def itemset_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent collision itemsets by size (items and pairs)."""
    return reports.count_by_size(frequent_itemsets(spark, data_dir))


def top_itemsets_per_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items and pairs over all collisions, for comparison with the sample."""
    return reports.rank_itemsets(frequent_itemsets(spark, data_dir), ["k"])


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket items with at least 0.5% support."""
    return frequent.frequent_items(
        read_table(spark, data_dir, "baskets"), MIN_SUP, repeats=True
    )


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket pairs with at least 0.1% support."""
    return frequent.frequent_pairs(
        read_table(spark, data_dir, "baskets"), LOW_SUP, repeats=True
    )


def itemset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all basket items and pairs, storing the counts for reuse at any support threshold."""
    baskets = read_table(spark, data_dir, "baskets")
    return as_itemsets(store_counts(baskets, new_scratch_path(spark, "basket-counts")))


def support_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent product items and pairs at each possible support threshold."""
    transactions = read_table(spark, data_dir, "product_transactions")
    return reports.compute_support_curve(
        count_itemsets(transactions, repeats=True, layout="dense")
    )


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands and brand pairs that appear in at least 2% of orders."""
    lineitems = read_table(spark, data_dir, "lineitem")
    brands = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey l_partkey", "p_brand item"
    )
    orders = assemble_transactions(lineitems, "l_orderkey", brands, on="l_partkey")
    counts = materialize(count_itemsets(orders, layout="dense"))
    return as_itemsets(
        frequent.filter_frequent(counts, frequent.get_stored_totals(counts), 0.02)
    )


def frequent_itemsets_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent items and pairs per source, with support relative to its own basket count."""
    group_cols = ["source_id"]
    counts = frequent.count_frequent(
        read_table(spark, data_dir, "baskets"), MIN_SUP, group_cols
    )
    return as_itemsets(counts, group_cols, ["m_rows"])


def top_itemsets_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent items and ten most frequent pairs for each source."""
    return find_top_items_and_pairs(
        read_table(spark, data_dir, "baskets"), ["source_id"]
    )


def monthly_itemset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items and pairs that became, stayed or stopped being frequent month over month."""
    return compute_monthly_changes(
        read_table(spark, data_dir, "baskets"), "occurred_at", MIN_SUP
    )


def watchlist_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets that contain each watchlist itemset."""
    baskets, watchlist = (
        read_table(spark, data_dir, name) for name in ("baskets", "watchlist")
    )
    return containment.compute_watchlist_support(baskets, watchlist)


def pair_association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for the frequent product pairs."""
    transactions = read_table(spark, data_dir, "product_transactions")
    return associations.pair_measures(transactions, MIN_SUP, layout="dense")


def top_partners_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring items for each basket item."""
    return associations.top_partners(read_table(spark, data_dir, "baskets"))


def avoided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent items with lift at most 0.25, including those that never co-occur."""
    return associations.negatively_associated_pairs(
        read_table(spark, data_dir, "baskets"), MIN_SUP
    )


def rare_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a Jaccard similarity of at least 0.5, including infrequent ones."""
    return associations.correlated_pairs(read_table(spark, data_dir, "baskets"))


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of items linked by frequent pairs with a lift of at least 5."""
    baskets = read_table(spark, data_dir, "baskets")
    return connected_components(associations.strong_pairs(baskets, LOW_SUP, min_lift=5))


def greedy_pair_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten frequent pairs, each covering the most baskets not yet covered."""
    return cover.greedy_pair_cover(read_table(spark, data_dir, "baskets"), MIN_SUP)
