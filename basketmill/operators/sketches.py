"""Single-pass, bounded-memory approximations with known error bounds."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmill.functions.dates import week_start
from basketmill.functions.items import non_null_items
from basketmill.functions.literals import array_literal, double_array
from basketmill.functions.schemas import unique_column_name
from basketmill.functions.support import validate_support
from basketmill.kernels.pairs import lossy_pair_counts
from basketmill.operators.binning import N_BINS
from basketmill.operators.counting import IS_PAIR, IS_TOTAL, explode_itemsets
from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.partitioning import get_parallelism, repartition_if_small
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize

# A KLL sketch of this size has a normalized rank error of about 0.0004, however many are merged.
SKETCH_SIZE = 8192

OPEN_GROUPS_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
ROWS_PER_PIECE = 20_000


def estimate_itemset_cardinality(
    transactions: DataFrame, by: str, rsd: float = 0.0125
) -> DataFrame:
    """Estimate a mining run's size as ``(scope, m_rows, pair_occurrences, n_items, n_pairs)``.

    Returns one row per non-null value of ``by``, plus an ``all`` row for the whole table. Distinct
    item and pair counts are HyperLogLog estimates with relative standard deviation ``rsd``. Each
    pair is added to one sketch; the table-level sketches are unions of the per-group sketches.
    """
    df = _repartition_for_sketches(transactions.select(by, "items"), by)
    log_buckets = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    per_scope = (
        explode_itemsets(df, non_null_items(), [by])
        .selectExpr(
            by,
            f"CASE WHEN {IS_TOTAL} THEN 0 WHEN {IS_PAIR} THEN 2 ELSE 1 END AS k",
            "xxhash64(item_a, item_b) AS itemset",
        )
        .groupBy(by)
        .agg(
            F.expr("count_if(k = 0) AS m_rows"),
            F.expr("count_if(k = 2) AS pair_occurrences"),
            F.expr(
                f"hll_sketch_agg(IF(k = 1, itemset, NULL), {log_buckets}) AS item_sketch"
            ),
            F.expr(
                f"hll_sketch_agg(IF(k = 2, itemset, NULL), {log_buckets}) AS pair_sketch"
            ),
        )
        .withColumn("scope", F.explode(F.array(F.col(by).cast("string"), F.lit("all"))))
        .groupBy("scope")
        .agg(
            F.sum("m_rows").alias("m_rows"),
            F.sum("pair_occurrences").alias("pair_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("item_sketch")).alias("n_items"),
            F.hll_sketch_estimate(F.hll_union_agg("pair_sketch")).alias("n_pairs"),
        )
    )
    # groupBy returns no rows for empty input, but the "all" row must always be present.
    default_row = transactions.sparkSession.sql("SELECT 'all' AS scope")
    return (
        per_scope.where("scope IS NOT NULL")
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in per_scope.columns[1:]
            )
        )
    )


def _repartition_for_sketches(df: DataFrame, by: str) -> DataFrame:
    """Repartition so that each task can keep the sketches for all its groups in memory.

    A task that exceeds Spark's group limit falls back to sort-based aggregation and spills its
    pairs. Shuffling the input rows is far cheaper. Large groups are salted to avoid skew.
    """
    max_groups = int(df.sparkSession.conf.get(OPEN_GROUPS_SETTING))
    key_col, salt_col = (unique_column_name(name, df) for name in ("key", "pieces"))
    keyed = df.withColumn(key_col, F.xxhash64(by))
    salt_counts = checkpoint_and_measure(
        keyed.groupBy(key_col).agg(
            F.ceil(F.count("*") / ROWS_PER_PIECE).alias(salt_col)
        )
    )
    if salt_counts.rows < max_groups:
        return repartition_if_small(df)
    [(n_salted_keys,)] = salt_counts.frame.agg(F.sum(salt_col)).collect()
    # Avoid tiny tasks for tiny groups: the pairs from ROWS_PER_PIECE rows can be sorted in memory.
    n_tasks = min(2 * n_salted_keys / max(1, max_groups), df.count() / ROWS_PER_PIECE)
    # Include the input partition ID so that duplicate baskets can get different salts.
    salt = F.pmod(F.xxhash64("items", F.spark_partition_id()), F.col(salt_col))
    return (
        join_with_skew_handling(keyed, salt_counts, [key_col])
        .withColumn(salt_col, salt)
        .repartition(max(get_parallelism(df), math.ceil(n_tasks)), key_col, salt_col)
        .select(by, "items")
    )


def find_heavy_hitter_pairs(
    transactions: DataFrame, min_sup: float, error: float
) -> DataFrame:
    """Return frequent pairs as ``(item_a, item_b, freq_low, freq_high)``, for any vocabulary size.

    Each batch emits only the pairs whose support within it exceeds ``error``, so the long tail is
    never shuffled. An omitted count is at most the batch's ``slack``, so the bounds differ by at
    most ``error`` times the total row count. Every pair that meets ``min_sup`` is returned, and
    none below ``min_sup - error``.
    """
    if not 0 <= error < validate_support(min_sup):
        raise ValueError("error must be at least 0 and below min_sup")
    lossy_counts = materialize(
        transactions.select("items")
        .mapInArrow(
            partial(lossy_pair_counts, error=error),
            "item_a string, item_b string, freq bigint, slack bigint",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("freq").alias("freq"), F.sum("slack").alias("slack"))
    )
    m_rows, total_slack = lossy_counts.where(IS_TOTAL).select(
        "freq", "slack"
    ).first() or (0, 0)
    return (
        lossy_counts.where(IS_PAIR)
        .selectExpr(
            "item_a",
            "item_b",
            "freq AS freq_low",
            f"freq + {total_slack} - slack AS freq_high",
        )
        .where(f"freq_high >= {min_sup}D * {m_rows}")
    )


def weekly_sketches(df: DataFrame, features: Sequence[str], time_col: str) -> DataFrame:
    """Build mergeable weekly KLL sketches as ``(week_start, feature, n_values, sketch)``."""
    melted = repartition_if_small(df.dropna(subset=[time_col])).select(
        week_start(time_col).alias("week_start"),
        F.posexplode(double_array(features)).alias("i", "value"),
    )
    return (
        melted.withColumn("value", F.expr("nanvl(value, NULL)"))
        .groupBy("week_start", "i")
        .agg(
            F.count("value").alias("n_values"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "feature", F.get(array_literal(list(features), "array<string>"), "i")
        )
        .select("week_start", "feature", "n_values", "sketch")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from different loads for the same week and feature."""
    return sketches.groupBy("week_start", "feature").agg(
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )


def compute_cumulative_cuts(sketches: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Compute quantile cut points over each week and all preceding weeks.

    Returns ``(week_start, feature, cut_idx, n_values, cut)``.
    """
    cumulative_window = Window.partitionBy("feature").orderBy("week_start")
    probabilities = ", ".join(f"{i / n_bins!r}D" for i in range(1, n_bins))
    return (
        sketches.select(
            "week_start",
            "feature",
            F.sum("n_values").over(cumulative_window).alias("n_values"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE)
            .over(cumulative_window)
            .alias("sketch"),
        )
        .where("n_values > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({probabilities})))",
        )
        .selectExpr(
            "week_start", "feature", "pos + 1 AS cut_idx", "n_values", "col AS cut"
        )
    )
