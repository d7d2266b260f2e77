"""Exact order statistics for many columns at once, without sorting or shuffling the values.

The first pass builds a log-scale histogram to locate the bucket containing each target rank. Later
passes subdivide only those buckets, until a bucket holds a single distinct value. Count data needs
one pass, continuous data two, and a trillion rows three. Only bucket counts are shuffled, so skew
adds no cost, even if one value makes up a third of the table.

Unlike ``approxQuantile``, the result does not depend on how rows are distributed across files.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from basketmill.functions.literals import double_array
from basketmill.plans.joins import join_lookup
from basketmill.plans.sizing import create_local_df
from basketmill.plans.workspace import materialize

# Split a bucket into this many sub-buckets, or by distinct value once one task can sort its values.
FINE_CELLS = 1 << 14
SORTABLE_VALUES = 1 << 20

# Monotonic in the value, in steps of 0.4%. Adding 750 makes the logarithm of any double positive.
_COARSE_CELL = "coalesce(signum(value) * rint((ln(abs(value)) + 750) * 256), 0)"
_PARENTS = "series int, n_values bigint, start bigint, held bigint, lowest double, highest double"


class OrderStatistics(NamedTuple):
    """A column's count of non-null, non-NaN values, and the value at each target rank."""

    n_values: int
    values: tuple[float, ...]


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks_sql: str, rel_error: float = 0.0
) -> dict[str, OrderStatistics]:
    """Return each column's values at the given ranks, ignoring null and NaN.

    ``ranks_sql`` maps a column's ``n_values`` to an array of 1-based ranks. ``rel_error`` allows a
    rank error of up to that fraction of ``n_values``, which can save a pass. Each pass collects one
    row per column and rank to the driver.
    """
    if not 0 <= rel_error < 1:
        raise ValueError(f"rel_error must be at least 0 and below 1, not {rel_error!r}")
    melted = df.select(
        F.posexplode_outer(double_array(columns)).alias("series", "value")
    )
    values = melted.where("value IS NOT NULL AND NOT isnan(value)")
    resolved: list[dict[int, float]] = [{} for _ in columns]
    counts = [0] * len(columns)
    buckets = _build_coarse_buckets(values)
    while True:
        unresolved = set()
        for bucket in _find_rank_buckets(buckets, ranks_sql).collect():
            counts[bucket.series] = bucket.n_values
            value = _resolve_rank_value(bucket, int(rel_error * bucket.n_values))
            if value is None:
                bounds = (bucket.below, bucket.size, bucket.low, bucket.high)
                unresolved.add((bucket.series, bucket.n_values, *bounds))
            else:
                resolved[bucket.series][bucket.target] = value + 0.0
        if not unresolved:
            break
        parent_buckets = create_local_df(df.sparkSession, sorted(unresolved), _PARENTS)
        buckets = _refine_buckets(values.join(F.broadcast(parent_buckets), "series"))
    return {
        name: OrderStatistics(n_values, tuple(by_target[i] for i in sorted(by_target)))
        for name, n_values, by_target in zip(columns, counts, resolved, strict=True)
    }


def compute_series_order_statistics(values: DataFrame, ranks_sql: str) -> DataFrame:
    """Return exact order statistics for any number of series as ``(series, target, value)``.

    ``values`` has columns ``(series, value)``, and ``target`` is an index into ``ranks_sql``. Runs
    the same passes as ``compute_order_statistics`` without collecting results to the driver.
    """
    values = values.where("value IS NOT NULL AND NOT isnan(value)")
    value_sql = "CASE WHEN low = high OR rank = below + 1 THEN low WHEN rank = below + size THEN high"
    bounds = "below AS start", "size AS held", "low AS lowest", "high AS highest"
    buckets = _build_coarse_buckets(values)
    resolved = []
    while True:
        rank_buckets = _find_rank_buckets(buckets, ranks_sql).selectExpr(
            "*", f"{value_sql} END + 0D AS value"
        )
        rank_buckets = materialize(rank_buckets)
        resolved.append(
            rank_buckets.where("value IS NOT NULL").select("series", "target", "value")
        )
        unresolved = rank_buckets.where("value IS NULL").selectExpr(
            "series", "n_values", *bounds
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        buckets = _refine_buckets(
            join_lookup(values, unresolved.distinct(), ["series"])
        )


def _build_coarse_buckets(values: DataFrame) -> DataFrame:
    buckets = _summarize_buckets(values, ["series"], _COARSE_CELL)
    return buckets.selectExpr(
        "*", "sum(size) OVER (PARTITION BY series) AS n_values", "0L AS start"
    )


def _refine_buckets(joined_df: DataFrame) -> DataFrame:
    """Subdivide the parent buckets joined to the values (at most one per series and rank)."""
    sub_bucket_sql = f"rint((value - lowest) / (highest - lowest) * {FINE_CELLS})"
    return _summarize_buckets(
        joined_df.where("value >= lowest AND value <= highest"),
        ["series", "n_values", "start"],
        f"IF(held <= {SORTABLE_VALUES}, value, {sub_bucket_sql})",
    )


def _summarize_buckets(
    values: DataFrame, keys: list[str], bucket_sql: str
) -> DataFrame:
    return values.groupBy(*keys, F.expr(f"{bucket_sql} AS cell")).agg(
        F.expr("count(*) AS size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_buckets(buckets: DataFrame, ranks_sql: str) -> DataFrame:
    """Return the bucket containing each target rank, with the number of values ``below`` it."""
    cumulative_window = Window.partitionBy("series", "start").orderBy("low")
    return (
        buckets.withColumn("through", F.sum("size").over(cumulative_window))
        .selectExpr("*", "start + through - size AS below")
        .selectExpr("*", f"posexplode({ranks_sql}) AS (target, rank)")
        .where("rank > below AND rank <= below + size")
    )


def _resolve_rank_value(bucket: Row, tolerance: int) -> float | None:
    """Return the bucket bound nearest the target rank, or None if the bucket needs refining."""
    from_low = bucket.rank - bucket.below - 1
    from_high = bucket.below + bucket.size - bucket.rank
    if bucket.low != bucket.high and min(from_low, from_high) > tolerance:
        return None
    return bucket.low if from_low <= from_high else bucket.high
