"""Naive Bayes over binned features, fitted directly from per-class bin counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmill.functions.schemas import build_output_schema
from basketmill.kernels.scoring import leading_classes
from basketmill.operators.binning import BIN_KEY, N_BINS, Bins
from basketmill.plans.sizing import iter_broadcast_chunks
from basketmill.plans.workspace import materialize

# Weights within a relative 1e-9 of the maximum count as tied; this is that tolerance in log space.
TIE_TOLERANCE = -math.log1p(-1e-9)
SCORING_BYTES_PER_CLASS = 250_000


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``classes`` has one row per class: its ``label`` and per-bin ``counts``."""

    bins: Bins
    classes: DataFrame
    n_bins: int

    def predict(self, features: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, predicted, probability)``; the last two are null if there are no classes.

        Ties go to the smallest label. If the classes do not fit in one task, they are scored in
        chunks and the top candidates from each chunk are merged per ``key``.
        """
        n_classes = self.classes.count()
        partial_predictions = []
        for chunk in iter_broadcast_chunks(
            self.classes, "label", str(SCORING_BYTES_PER_CLASS)
        ):
            candidates = self._leaders(features, key, chunk.sort_by("label"))
            if len(chunk) == n_classes:
                probability = "exp(log_weight - log_total) AS probability"
                return candidates.where("is_first").selectExpr(
                    *key, "predicted", probability
                )
            partial_predictions.append(materialize(candidates))
        if not partial_predictions:
            null_columns = ["string(NULL) AS predicted", "double(NULL) AS probability"]
            return features.selectExpr(*key, *null_columns)
        return _merge_partial_predictions(
            reduce(DataFrame.unionByName, partial_predictions), key
        )

    def _leaders(
        self, features: DataFrame, key: Sequence[str], classes: pa.Table
    ) -> DataFrame:
        sparse_counts = classes["counts"].combine_chunks()
        codes, freq = (
            column.to_numpy() for column in sparse_counts.flatten().flatten()
        )
        counts = np.zeros((len(self.bins.tokens), len(classes)))
        counts[codes, pc.list_parent_indices(sparse_counts).to_numpy()] = freq
        class_sizes = counts.sum(0) / len(self.bins.features)
        kernel = partial(
            leading_classes,
            edges=self.bins.edges,
            labels=classes["label"].combine_chunks(),
            log_factors=np.log((counts + 1) / (class_sizes + self.n_bins)),
            log_priors=np.log(class_sizes),
            tie=TIE_TOLERANCE,
        )
        score_fields = (
            "predicted string, log_weight double, log_total double, is_first boolean"
        )
        input_df = self.bins.leading(features, key)
        return input_df.mapInArrow(
            kernel, build_output_schema(features, key, score_fields)
        )


def fit_naive_bayes(
    features: DataFrame, bins: Bins, target: str, n_bins: int = N_BINS
) -> NaiveBayes:
    """Fit on the rows with a non-null ``target``, using Laplace smoothing over ``n_bins`` bins."""
    training = features.dropna(subset=[target]).withColumn(
        "label", F.expr(f"string({target})")
    )
    classes = (
        bins.melt(training, ["label"])
        .groupBy("label", *BIN_KEY)
        .agg(F.expr("count(*) AS freq"))
        .join(F.broadcast(bins.ranges(features.sparkSession)), BIN_KEY)
        .groupBy("label")
        .agg(F.expr("collect_list((code, freq)) AS counts"))
    )
    return NaiveBayes(bins, materialize(classes), n_bins)


def _merge_partial_predictions(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    is_tied = f"log_weight >= best - {TIE_TOLERANCE!r}D"
    return (
        candidates.withColumn(
            "best", F.max("log_weight").over(Window.partitionBy(*key))
        )
        .withColumn("weight", F.expr("exp(log_weight - best)"))
        .groupBy(*key)
        .agg(
            F.expr(f"min((predicted, weight)) FILTER (WHERE {is_tied}) AS winner"),
            F.expr("sum(exp(log_total - best)) FILTER (WHERE is_first) AS total"),
        )
        .selectExpr(*key, "winner.predicted", "winner.weight / total AS probability")
    )
