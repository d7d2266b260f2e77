"""Quality filtering: two base rules, then multivariate outlier detection per language and source.

Each text is represented by a vector of length-independent features. Their distribution for each
language and source is fitted with the minimum covariance determinant estimator, which is robust to
outliers. A text is rejected if its Mahalanobis distance exceeds a threshold. Everything runs in
Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns
from basketmill.llm.covariance import (
    SUPPORT_FRACTION,
    RobustCovariance,
    chi_square_quantile,
)
from basketmill.llm.documents import drop_rows, row_key, select_texts
from basketmill.llm.text_statistics import COUNT_COLUMNS, text_statistics
from basketmill.plans.joins import join_lookup, join_with_skew_handling
from basketmill.plans.workspace import materialize, materialize_as_parquet

# Feature name -> (SQL expression, minimum standard deviation). The arcsine square root transform
# stabilizes the variance of a proportion. Most prose has no symbols or repeats, so without the
# minimums a single occurrence would make a text an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.035),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.08),
    "non_letters": ("asin(sqrt(n_non_letters / word_chars))", 0.08),
    "dup_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.20),
    "repeats": ("asin(sqrt(n_repeat_words / n_words))", 0.20),
    "echoes": ("asin(sqrt(n_echoes / n_words))", 0.10),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. ``false_alarms`` is the false positive
    rate of the outlier test for normally distributed features. A covariance estimate requires at
    least ``min_cohort`` texts and is fitted on the fraction ``support`` of them.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarms: float = 1e-6
    min_cohort: int = 50
    support: float = SUPPORT_FRACTION

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.false_alarms < 1:
            raise ValueError(
                "min_words must be positive and false_alarms between 0 and 1"
            )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``(doc_id, *COUNT_COLUMNS, base_failed, kept, distance)`` for every row.

    Texts that pass the base rules are compared within their ``lang`` and ``source``, treating null
    as a regular value. Sources too small for an estimate are pooled by language, and language pools
    that are too small are combined into one fallback pool. If that is also too small, its texts are
    kept. The distance is null for those texts and for any that fail the base rules (such as empty
    texts).
    """
    return _evaluate_rules(docs, rules).drop("row_key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``."""
    return drop_rows(
        docs, _evaluate_rules(docs, rules).where("NOT kept"), _quality_key()
    )


def _quality_key() -> Column:
    """Build the join key for quality results. Rows with the same key get the same result."""
    origin_hash = F.xxhash64(F.to_json(F.array(*_origin_columns())))
    return F.struct(row_key(), origin_hash.alias("origin_hash")).alias("row_key")


def _origin_columns() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in ("lang", "source")]


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    require_columns(docs, ["lang", "source"], "a document table")
    texts = select_texts(
        docs, _quality_key(), F.struct(*_origin_columns()).alias("origin")
    )
    stats = materialize_as_parquet(
        text_statistics(texts, ["doc_id", "row_key", "origin"]), "text-statistics"
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    vectors = stats.selectExpr(
        "*", f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed"
    ).selectExpr(
        "*",
        *(
            f"IF(base_failed, NULL, {sql}) AS {name}"
            for name, (sql, _) in FEATURES.items()
        ),
    )
    cohorts = _assign_cohorts(vectors.where("NOT base_failed"), rules.min_cohort)
    vectors = join_lookup(vectors, cohorts, ["origin"], "left")

    min_stddevs = {name: min_stddev for name, (_, min_stddev) in FEATURES.items()}
    estimator = RobustCovariance(min_stddevs, rules.support)
    eligible = vectors.where("NOT base_failed AND cohort IS NOT NULL")
    estimates = estimator.fit(
        materialize_as_parquet(eligible.select("cohort", *FEATURES), "vectors"),
        "cohort",
    )
    threshold = chi_square_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    return (
        join_with_skew_handling(vectors, estimates, ["cohort"], "left")
        .selectExpr("*", f"sqrt({estimator.squared_distance_sql()}) AS distance")
        .selectExpr(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            f"NOT base_failed AND coalesce(distance <= {threshold!r}D, true) AS kept",
            "distance",
            "row_key",
        )
    )


def _assign_cohorts(df: DataFrame, min_cohort: int) -> DataFrame:
    """Map each ``origin`` to the most specific ``cohort`` with enough rows, or to null."""
    origins = (
        df.groupBy("origin")
        .count()
        .selectExpr(
            "*",
            f"""IF(count >= {min_cohort}, xxhash64(to_json(origin)), xxhash64('pool', origin.lang))
                AS cohort""",
        )
    )
    origins = materialize(origins)
    for fallback in ("0L", "NULL"):
        cohort_sizes = origins.groupBy("cohort").agg(F.sum("count").alias("size"))
        origins = join_lookup(origins, cohort_sizes, ["cohort"]).selectExpr(
            "origin", "count", f"IF(size >= {min_cohort}, cohort, {fallback}) AS cohort"
        )
    return origins.select("origin", "cohort")
