"""An interpretable rule-based classifier: a frequent bin or pair of bins predicts a label."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import build_output_schema
from basketmill.kernels.scoring import best_held_rank
from basketmill.models.lookup import (
    can_broadcast_matrix,
    join_row_itemsets,
    matrix_indices,
)
from basketmill.operators.binning import Bins
from basketmill.operators.contrast import count_by_label
from basketmill.operators.counting import as_itemsets
from basketmill.operators.frequent import filter_frequent, get_stored_totals
from basketmill.plans.sizing import Measured, checkpoint_and_measure

_RULE_SORT_KEY = "struct(-confidence, -freq, items)"


@dataclass(frozen=True)
class RuleClassifier:
    """A fitted classifier whose ``rules`` have columns ``(items, freq, predicted, confidence)``."""

    bins: Bins
    rules: Measured

    def predict(self, features: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, rule_items, predicted, confidence)`` from each row's best matching rule.

        Rules are ranked by descending confidence, then descending count, then ascending items.
        Rows that match no rule get nulls. ``key`` must be unique.
        """
        if can_broadcast_matrix(self.rules, len(self.bins.tokens)):
            return self._predict_by_matrix(features, key)
        rule = "struct(items AS rule_items, predicted, confidence)"
        return (
            join_row_itemsets(self.bins.encode(features, key), self.rules, key)
            .groupBy(*key)
            .agg(
                F.expr(
                    f"min_by({rule}, {_RULE_SORT_KEY}) FILTER (WHERE freq > 0) AS rule"
                )
            )
            .select(*key, "rule.*")
        )

    def _predict_by_matrix(self, features: DataFrame, key: Sequence[str]) -> DataFrame:
        ranked = self.rules.frame.orderBy(F.expr(_RULE_SORT_KEY)).drop("freq").toArrow()
        tokens = pa.array(self.bins.tokens)
        ranks = np.full((len(tokens), len(tokens)), len(ranked), np.int32)
        row_idx, col_idx = matrix_indices(ranked, tokens)
        ranks[row_idx, col_idx] = ranks[col_idx, row_idx] = np.arange(len(ranked))
        outcomes = ranked.rename_columns({"items": "rule_items"})
        prediction_schema = "rule_items array<string>, predicted int, confidence double"
        return self.bins.leading(features, key).mapInArrow(
            partial(
                best_held_rank, edges=self.bins.edges, ranks=ranks, outcomes=outcomes
            ),
            build_output_schema(features, key, prediction_schema),
        )


def fit_rule_classifier(
    training: DataFrame, bins: Bins, label: str, min_sup: float
) -> RuleClassifier:
    """Assign each frequent bin and pair the majority label of its rows; ties resolve to 0."""
    counts = count_by_label(training, bins, label)
    frequent = filter_frequent(counts, get_stored_totals(counts), min_sup)
    rules = as_itemsets(frequent, extra=["freq_0", "freq_1"]).selectExpr(
        "items",
        "freq",
        "IF(freq_1 > freq_0, 1, 0) AS predicted",
        "greatest(freq_0, freq_1) / freq AS confidence",
    )
    return RuleClassifier(bins, checkpoint_and_measure(rules))
