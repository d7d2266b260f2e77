"""Single-consequent association rules and rule-based item recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.support import meets_min_support
from basketmill.operators.containment import PatternIndex
from basketmill.operators.frequent import count_rows
from basketmill.operators.levelwise import all_frequent_itemsets
from basketmill.plans.joins import join_group_column, join_with_skew_handling
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize

MIN_CONFIDENCE = 0.5


def association_rules(
    transactions: DataFrame,
    min_sup: float,
    min_confidence: float = MIN_CONFIDENCE,
    max_k: int | None = None,
) -> DataFrame:
    """Derive association rules from the frequent itemsets.

    Returns ``(antecedent, consequent, freq, support, confidence, lift)``.
    """
    itemsets = checkpoint_and_measure(
        all_frequent_itemsets(transactions, min_sup, max_k)
    )
    rules = (
        itemsets.frame.where("k > 1")
        .selectExpr("items", "explode(items) AS consequent", "freq")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent",
            "array(consequent) AS outcome",
            "freq",
        )
    )
    rules = join_with_skew_handling(
        rules, itemsets.renamed(antecedent="items", given="freq"), ["antecedent"]
    )
    rules = rules.where(f"freq / given >= {float(min_confidence)!r}D")
    rules = join_with_skew_handling(
        rules, itemsets.renamed(outcome="items", overall="freq"), ["outcome"]
    )
    return join_group_column(rules, count_rows(transactions), "m_rows").selectExpr(
        "antecedent",
        "outcome[0] AS consequent",
        "freq",
        "freq / m_rows AS support",
        "freq / given AS confidence",
        "freq / given * m_rows / overall AS lift",
    )


def backtest_rules(
    rules: DataFrame,
    transactions: DataFrame,
    min_sup: float,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate each rule on test transactions, with exact counts even below ``min_sup``.

    Alongside ``train_freq`` and ``train_confidence``, ``test_matches`` counts rows containing the
    antecedent and ``test_freq`` those that also contain the consequent. ``test_confidence`` is
    their ratio, or null if there are no matches. ``still_holds`` indicates whether the rule meets
    the given support and confidence.
    """
    itemset_sql = "sort_array(array_append(antecedent, consequent)) AS whole"
    rules = materialize(
        rules.selectExpr("antecedent", "consequent", itemset_sql, "freq", "confidence")
    )
    patterns = rules.selectExpr(
        "explode(array(antecedent, whole)) AS pattern"
    ).distinct()
    matches = PatternIndex(patterns.selectExpr("pattern", "pattern AS entry")).hits(
        transactions
    )
    counts = checkpoint_and_measure(
        matches.groupBy("entry").agg(F.sum("freq").alias("freq"))
    )
    for join_key, count_col in (("antecedent", "n_given"), ("whole", "n_both")):
        rules = join_with_skew_handling(
            rules,
            counts.renamed(**{join_key: "entry", count_col: "freq"}),
            [join_key],
            "left",
        )
    test_counts = join_group_column(rules, count_rows(transactions), "m_rows").fillna(
        0, ["n_given", "n_both"]
    )
    meets_confidence = F.col("n_both") >= min_confidence * F.col("n_given")
    return test_counts.withColumn(
        "still_holds", meets_min_support(min_sup, "n_both") & meets_confidence
    ).selectExpr(
        "antecedent",
        "consequent",
        "freq AS train_freq",
        "confidence AS train_confidence",
        "n_given AS test_matches",
        "n_both AS test_freq",
        "try_divide(n_both, n_given) AS test_confidence",
        "still_holds",
    )


def suggest_items(
    transactions: DataFrame, rules: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Suggest the consequents of rules whose antecedent a row contains, excluding existing items.

    Returns ``(*key_cols, suggested)``. Duplicate rows produce a single result.
    """
    matches = PatternIndex(_prune_redundant_rules(rules)).held(
        transactions, [*key_cols, "items"]
    )
    missing_sql = "sort_array(array_except(held, coalesce(items, array())))"
    return matches.selectExpr(*key_cols, f"{missing_sql} AS suggested").distinct()


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules subsumed by a rule with one fewer antecedent item, which fires whenever they do."""
    rule_lookup = checkpoint_and_measure(
        rules.select("antecedent", "consequent", F.lit(True).alias("is_rule"))
    )
    generalized_rules = rule_lookup.frame.selectExpr(
        "antecedent AS pattern", "consequent", "explode(antecedent) AS dropped"
    ).selectExpr(
        "pattern", "consequent", "array_remove(pattern, dropped) AS antecedent"
    )
    return (
        join_with_skew_handling(
            generalized_rules, rule_lookup, ["antecedent", "consequent"], "left"
        )
        .groupBy("pattern", "consequent")
        .agg(F.count("is_rule").alias("n_shorter"))
        .where("n_shorter = 0")
        .selectExpr("pattern", "consequent AS entry")
    )
