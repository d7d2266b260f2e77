"""Queries for itemsets larger than pairs and the association rules derived from them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from basketmill.functions.support import MIN_SUP
from basketmill.operators import condensed, fpgrowth, rules, top_search
from basketmill.operators.levelwise import all_frequent_itemsets
from basketmill.operators.utility import mine_high_utility_itemsets
from basketmill.plans.joins import join_lookup
from basketmill.plans.partitioning import repartition_if_small
from basketmill.queries.tables import TRAINING_CUTOFF, load_lineitems_with_bins
from basketmill.sources.tables import read_table


def frequent_itemsets_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket itemsets of any size with at least 0.5% support."""
    return all_frequent_itemsets(read_table(spark, data_dir, "baskets"), MIN_SUP)


def fpgrowth_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine line items for itemsets of up to three bins at 0.2% support with MLlib's FP-Growth.

    With only five binned measures, the FP-tree size is bounded regardless of the row count.
    """
    lineitems, bins = load_lineitems_with_bins(spark, data_dir)
    return fpgrowth.fpgrowth_itemsets(
        bins.encode(repartition_if_small(lineitems)), 0.002, max_k=3
    )


def frequent_itemsets_up_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent items, pairs and triples in the collision transactions."""
    transactions = read_table(spark, data_dir, "collision_transactions")
    return all_frequent_itemsets(transactions, MIN_SUP, max_k=3)


def dense_itemsets_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of any size with at least 80% support in the dense product transactions."""
    return all_frequent_itemsets(
        read_table(spark, data_dir, "product_transactions"), 0.8
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent basket itemsets that have no proper superset with the same support."""
    return condensed.find_closed_itemsets(frequent_itemsets_any_size(spark, data_dir))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent basket itemsets that have no frequent proper superset."""
    return condensed.find_maximal_itemsets(frequent_itemsets_any_size(spark, data_dir))


def top_itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent basket itemsets of each size from one to five."""
    return top_search.find_top_itemsets_by_size(read_table(spark, data_dir, "baskets"))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine basket association rules with at least 50% confidence."""
    return rules.association_rules(read_table(spark, data_dir, "baskets"), MIN_SUP)


def rule_basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items for baskets sent from March onward, using rules mined from earlier ones."""
    baskets = read_table(spark, data_dir, "baskets")
    mined_rules = rules.association_rules(
        baskets.where(f"sent_at < {TRAINING_CUTOFF}"), MIN_SUP
    )
    test_baskets = baskets.where(f"sent_at >= {TRAINING_CUTOFF}")
    return rules.suggest_items(test_baskets, mined_rules, ["tid", "revision"])


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from baskets sent before March and backtest them on later baskets."""
    baskets = read_table(spark, data_dir, "baskets")
    mined_rules = rules.association_rules(
        baskets.where(f"sent_at < {TRAINING_CUTOFF}"), MIN_SUP
    )
    return rules.backtest_rules(
        mined_rules, baskets.where(f"sent_at >= {TRAINING_CUTOFF}"), MIN_SUP
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand itemsets that earn at least 0.1% of total revenue in the orders containing them.

    Prices are rounded to cents. Null, negative and non-finite prices are treated as zero.
    """
    is_valid_price = "l_extendedprice > 0 AND l_extendedprice < double('Infinity')"
    lineitems = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS tid",
        "l_partkey AS part",
        f"IF({is_valid_price}, bigint(round(double(l_extendedprice) * 100)), 0) AS utility",
    )
    brands = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS part", "p_brand AS item"
    )
    lineitems_with_brand = join_lookup(lineitems, brands, ["part"], "left")
    itemsets = mine_high_utility_itemsets(lineitems_with_brand, Fraction(1, 1000))
    return itemsets.withColumnRenamed("utility", "revenue_cents")
