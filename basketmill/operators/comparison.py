"""Compare the itemsets and run logs of different miners."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.items import canonical_itemset
from basketmill.functions.schemas import require_columns
from basketmill.plans.joins import join_lookup

_HAS_VALID_TIME = "time_sec > 0 AND time_sec < double('Infinity')"


def diff_itemsets(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, items, freq_left, freq_right, status)`` for every itemset on either side.

    ``status`` is ``left_only``, ``right_only``, ``match`` if every row on both sides has the same
    count, or else ``differs``. Aggregating instead of joining avoids fan-out from duplicates.
    """
    combined = left.selectExpr(*by, "items", "freq", "true AS is_left").unionByName(
        right.selectExpr(*by, "items", "freq", "false AS is_left")
    )
    status = """
        CASE WHEN bool_and(is_left) THEN 'left_only'
             WHEN NOT bool_or(is_left) THEN 'right_only'
             WHEN count(freq) = count(*) AND min(freq) = max(freq) THEN 'match'
             ELSE 'differs' END
    """
    return combined.groupBy(*by, "items").agg(
        F.expr("max(freq) FILTER (WHERE is_left) AS freq_left"),
        F.expr("max(freq) FILTER (WHERE NOT is_left) AS freq_right"),
        F.expr(status).alias("status"),
    )


def compare_itemsets(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(items, k, freq_<name>..., status)`` for every itemset in any of the named results.

    ``status`` is ``match`` if each result has it exactly once with equal counts, else ``differs``.
    """
    tagged_dfs = (
        itemsets.select("items", "freq", F.lit(name).alias("method"))
        for name, itemsets in results.items()
    )
    grouped = reduce(DataFrame.unionByName, tagged_dfs).groupBy(
        "items", F.size("items").alias("k")
    )
    counts = [F.max(F.when(F.col("method") == name, F.col("freq"))) for name in results]
    is_complete = (F.array_size(F.array_compact(F.array(*counts))) == len(results)) & (
        F.count("*") == len(results)
    )
    status = F.when(is_complete & (F.min("freq") == F.max("freq")), "match").otherwise(
        "differs"
    )
    freq_columns = (count.alias(f"freq_{name}") for name, count in zip(results, counts))
    return grouped.agg(*freq_columns, status.alias("status"))


def reconcile_reports(
    reports: DataFrame, left: str, right: str, by: Sequence[str]
) -> DataFrame:
    """Diff the itemsets reported for two values of ``miner``, ignoring item order."""
    itemsets = reports.withColumn("items", canonical_itemset())
    sides = [itemsets.where(F.col("miner") == miner) for miner in (left, right)]
    return diff_itemsets(*sides, by).where("size(items) > 0")


def compare_runs(
    one_pass: DataFrame, baseline: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the summaries of two miners on ``by`` and support, and compute the ``speedup``.

    Runs with different non-null count thresholds are not comparable and are not paired.
    The other columns of each side are in the structs ``one_pass`` and ``baseline``.
    """
    keys = [*by, "min_sup"]

    def prepare_join_side(summary: DataFrame, name: str) -> DataFrame:
        require_columns(summary, [*keys, "time_sec"], f"the {name} summary")
        if "min_count" not in summary.columns:
            summary = summary.withColumn("min_count", F.lit(None).cast("bigint"))
        # A struct join key gives null-safe equality on each field.
        return summary.select(F.struct(*keys).alias("key"), F.struct("*").alias(name))

    return (
        prepare_join_side(one_pass, "one_pass")
        .join(prepare_join_side(baseline, "baseline"), "key")
        .where("(one_pass.min_count = baseline.min_count) IS NOT FALSE")
        .selectExpr(
            "key.*",
            "coalesce(one_pass.min_count, baseline.min_count) AS min_count",
            "one_pass.time_sec AS time_one_pass",
            "baseline.time_sec AS time_baseline",
            "try_divide(baseline.time_sec, one_pass.time_sec) AS speedup",
            "one_pass",
            "baseline",
        )
    )


def summarize_runtime_by_support(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate valid runtimes to ``(*by, min_sup, n_runs, fastest_sec, mean_sec, slowest_sec)``."""
    require_columns(runs, [*by, "min_sup", "time_sec"], "the run summary")
    return (
        runs.where(_HAS_VALID_TIME)
        .groupBy(*by, "min_sup")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.min("time_sec").alias("fastest_sec"),
            F.avg("time_sec").alias("mean_sec"),
            F.max("time_sec").alias("slowest_sec"),
        )
    )


def compute_core_scaling(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, cores, time_sec, base_cores, speedup, efficiency)`` for each run.

    The baseline is the group's run with the fewest cores. Runs without a valid time or core count
    are ignored, as are groups with a single run.
    """
    require_columns(runs, [*by, "cores", "time_sec"], "the scaling summary")
    valid_runs = runs.where(f"cores > 0 AND {_HAS_VALID_TIME}")
    baselines = (
        valid_runs.groupBy(*by)
        .agg(
            F.min("cores").alias("base_cores"),
            F.min_by("time_sec", "cores").alias("base_time"),
            F.expr("count(*) AS n_runs"),
        )
        .where("n_runs > 1")
    )
    return join_lookup(valid_runs, baselines, by).selectExpr(
        *by,
        "cores",
        "time_sec",
        "base_cores",
        "base_time / time_sec AS speedup",
        "base_time / time_sec * base_cores / cores AS efficiency",
    )
