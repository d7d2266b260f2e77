"""Supervised discretization using minimum-entropy splits (Fayyad and Irani, 1993).

Each feature's distinct values are range-partitioned and sorted once to compute cumulative total and
positive row counts. These determine the information gain of any split, so splitting all remaining
intervals of all features takes two aggregations and a join, with no further sort.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmill.functions.literals import array_literal, double_array
from basketmill.operators.contrast import filter_binary_labels
from basketmill.plans.joins import join_lookup, join_with_skew_handling
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize_as_parquet

GAIN_TOLERANCE = 1e-12

# An interval is keyed by its feature index and the number of rows below it.
_INTERVAL_KEYS = ["position", "below"]
# Total and positive row counts for an interval and for the lower and upper sides of a split.
_WHOLE = ("n_rows", "n_signal")
_LOWER = ("low_rows", "low_signal")
_UPPER_COUNTS_SQL = ("(n_rows - low_rows)", "(n_signal - low_signal)")


def fit_entropy_bins(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``(feature, bin, min_value, max_value, n_rows, n_signal)`` for rows labelled 0 or 1.

    Each interval is split at the lowest value that maximizes information gain, provided the split
    meets the minimum description length (MDL) criterion. Null and NaN values are ignored; a feature
    with no other values has no bins.
    """
    candidates = _compute_cumulative_counts(
        filter_binary_labels(df, label_col), feature_cols
    )
    final_bins = []
    while True:
        splits = checkpoint_and_measure(_find_best_splits(candidates))
        final_bins.append(splits.frame.where("NOT pays"))
        if splits.frame.where("pays").isEmpty():
            break
        columns = (*_INTERVAL_KEYS, "pays", "cut_rows", "cut_signal")
        joined = join_with_skew_handling(
            candidates, splits.renamed(**{c: c for c in columns}), _INTERVAL_KEYS
        )
        candidates = materialize_as_parquet(
            _apply_splits(joined.where("pays")), "intervals"
        )
    bin_window = Window.partitionBy("position").orderBy("below")
    return reduce(DataFrame.unionByName, final_bins).select(
        F.get(array_literal(list(feature_cols), "array<string>"), "position").alias(
            "feature"
        ),
        (F.row_number().over(bin_window) - 1).alias("bin"),
        "min_value",
        "max_value",
        *_WHOLE,
    )


def _compute_cumulative_counts(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative counts per distinct value, treating each feature as a single interval."""
    feature_values = repartition_if_small(df).select(
        "label", F.posexplode(double_array(feature_cols)).alias("position", "value")
    )
    value_counts = materialize_as_parquet(
        feature_values.where("NOT isnan(value) AND value IS NOT NULL")
        .groupBy("position", F.expr("value + 0D AS value"))
        .agg(F.expr("count(*) AS rows"), F.sum("label").alias("signal"))
        .repartitionByRange("position", "value")
        .withColumn("band", F.spark_partition_id()),
        "values",
    )
    count_cols = ("rows", "signal")
    by_feature = "PARTITION BY position"
    partition_offsets = (
        value_counts.groupBy("position", "band")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .selectExpr(
            "position",
            "band",
            *(f"sum({c}) OVER ({by_feature}) AS n_{c}" for c in count_cols),
            *(
                f"sum({c}) OVER ({by_feature} ORDER BY band) - {c} AS carried_{c}"
                for c in count_cols
            ),
        )
    )
    window_sql = f"{by_feature}, band ORDER BY value ROWS UNBOUNDED PRECEDING"
    candidates = join_lookup(
        value_counts, partition_offsets, ["position", "band"]
    ).selectExpr(
        "position",
        "0L AS below",
        "value",
        *_WHOLE,
        *(f"carried_{c} + sum({c}) OVER ({window_sql}) AS low_{c}" for c in count_cols),
    )
    return materialize_as_parquet(candidates, "intervals")


def _find_best_splits(candidates: DataFrame) -> DataFrame:
    """Return each interval's bounds, counts up to its best split and MDL test result (``pays``)."""
    weighted_entropy_sql = " + ".join(
        f"{side[0]} * {_entropy_sql(*side)}" for side in (_LOWER, _UPPER_COUNTS_SQL)
    )
    gain_sql = f"IF(low_rows < n_rows, {_entropy_sql(*_WHOLE)} - ({weighted_entropy_sql}) / n_rows, -1D)"
    scored = candidates.selectExpr("*", f"{gain_sql} AS gain")
    interval_stats = scored.groupBy(*_INTERVAL_KEYS).agg(
        F.max("gain").alias("best_gain"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    parent_term, lower_term, upper_term = (
        f"{_class_count_sql(*s)} * {_entropy_sql(*s)}"
        for s in (_WHOLE, _LOWER, _UPPER_COUNTS_SQL)
    )
    mdl_cost_sql = f"log2(n_rows - 1) + log2(pow(3, {_class_count_sql(*_WHOLE)}) - 2) - {parent_term} + {lower_term} + {upper_term}"
    return (
        join_lookup(scored, interval_stats, _INTERVAL_KEYS)
        .where(f"gain >= best_gain - {GAIN_TOLERANCE!r}D")
        .groupBy(*_INTERVAL_KEYS, "min_value", "max_value", *_WHOLE)
        .agg(*(F.min_by(name, "value").alias(name) for name in (*_LOWER, "gain")))
        .selectExpr("*", f"gain > 0 AND n_rows * gain > {mdl_cost_sql} AS pays")
        .withColumnsRenamed({"low_rows": "cut_rows", "low_signal": "cut_signal"})
    )


def _apply_splits(candidates: DataFrame) -> DataFrame:
    """Assign each value to its child interval and recompute counts relative to that interval."""
    return candidates.selectExpr("*", "low_rows > cut_rows AS is_upper").selectExpr(
        "position",
        "below + IF(is_upper, cut_rows, 0) AS below",
        "value",
        "IF(is_upper, n_rows - cut_rows, cut_rows) AS n_rows",
        "IF(is_upper, n_signal - cut_signal, cut_signal) AS n_signal",
        "low_rows - IF(is_upper, cut_rows, 0) AS low_rows",
        "low_signal - IF(is_upper, cut_signal, 0) AS low_signal",
    )


def _entropy_sql(n: str, n_positive: str) -> str:
    terms = " + ".join(
        f"{k} / {n} * log2({n} / {k})" for k in (n_positive, f"({n} - {n_positive})")
    )
    return f"IF({_class_count_sql(n, n_positive)} = 1, 0D, {terms})"


def _class_count_sql(n: str, n_positive: str) -> str:
    return f"IF({n_positive} > 0 AND {n_positive} < {n}, 2, 1)"
