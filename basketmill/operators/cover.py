"""Select non-redundant top-N frequent pairs by greedy maximum coverage of the transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.operators.containment import PatternIndex
from basketmill.operators.frequent import frequent_pairs
from basketmill.operators.reports import TOP_N
from basketmill.plans.sizing import create_local_df
from basketmill.plans.workspace import materialize


def greedy_pair_cover(
    transactions: DataFrame, min_sup: float, n: int = TOP_N
) -> DataFrame:
    """Select up to ``n`` frequent pairs, each time taking the one in the most uncovered rows.

    Returns ``(rank, item_a, item_b, freq, newly_covered, total_covered)``; ties go to the pair that
    sorts first. Transactions are first grouped by the set of pairs they contain, so each iteration
    runs one aggregation over that table and collects a single row to the driver.
    """
    pairs = materialize(
        frequent_pairs(transactions, min_sup)
        .orderBy("item_a", "item_b")
        .withColumn("pair", F.monotonically_increasing_id())
    )
    index = PatternIndex(
        pairs.selectExpr("array(item_a, item_b) AS pattern", "pair AS entry")
    )
    combinations = (
        index.held(transactions).groupBy("held").agg(F.sum("weight").alias("weight"))
    )
    uncovered = materialize(combinations)
    selected_pairs, total_covered = [], 0
    for rank in range(1, n + 1):
        best = (
            uncovered.selectExpr("explode(held) AS pair", "weight")
            .groupBy("pair")
            .agg(F.sum("weight").alias("gain"))
            .orderBy(F.desc("gain"), "pair")
            .first()
        )
        if best is None:
            break
        total_covered += best.gain
        selected_pairs.append((rank, best.pair, best.gain, total_covered))
        uncovered = uncovered.where(f"NOT array_contains(held, {best.pair}L)")
    schema = "rank int, pair bigint, newly_covered bigint, total_covered bigint"
    return pairs.join(
        F.broadcast(create_local_df(pairs.sparkSession, selected_pairs, schema)), "pair"
    ).select("rank", "item_a", "item_b", "freq", "newly_covered", "total_covered")
