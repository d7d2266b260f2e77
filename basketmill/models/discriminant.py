"""Ridge linear discriminant that estimates P(label = 1) from bins and frequent bin pairs.

The model depends only on co-occurrence counts, so it is fitted in two counting passes where an
iterative solver would take dozens. The counts are integers, which makes the fit independent of
partitioning and task order. The first pass selects the frequent pairs with an interaction effect
on the label; the second computes the Gram matrix of all selected terms.

More rows yield more selected pairs, and the Gram matrix's per-row cost is quadratic in the number
of terms. If it exceeds the broadcast limit or is too expensive to compute, it is never built. The
same system is then solved by conjugate gradient, with one pass over the binned rows per iteration.
A preconditioner built from the first-pass counts keeps this to a few dozen iterations.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import build_output_schema
from basketmill.functions.support import min_count
from basketmill.kernels.scoring import (
    from_terms,
    gram_products,
    logistic_scores,
    pack_bins,
)
from basketmill.operators.binning import Bins
from basketmill.operators.contrast import count_by_label, filter_binary_labels
from basketmill.operators.counting import IS_ITEM, IS_PAIR, IS_TOTAL, count_as_matrices
from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.partitioning import get_parallelism
from basketmill.plans.sizing import checkpoint_and_measure
from basketmill.plans.workspace import materialize, scratch

SOLVER_TOLERANCE = 1e-8
# Threshold on rows * terms^2 above which the iterative solver is faster than the direct one.
MAX_DIRECT_WORK = 10**12
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Discriminant:
    """``terms`` holds two indices into ``bins.tokens`` per weight, equal for a single bin."""

    bins: Bins
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, features: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, score)`` with the estimated probability of label 1, never null."""
        kernel = partial(
            logistic_scores,
            edges=self.bins.edges,
            terms=self.terms,
            weights=self.weights,
            intercept=self.intercept,
        )
        schema = build_output_schema(features, key, "score double")
        return self.bins.leading(features, key).mapInArrow(kernel, schema)


def fit_discriminant(
    training: DataFrame,
    bins: Bins,
    label: str,
    min_sup: float,
    min_z_score: float = 3.0,
    ridge: float = 100.0,
) -> Discriminant:
    """Fit on every bin and on every frequent pair of bins that interact.

    A pair interacts if its label rate is at least ``min_z_score`` standard errors from what its
    two bins predict. ``ridge``, measured in rows, shrinks the weights of low-support terms.
    """
    counts = count_by_label(training, bins, label)
    class_sizes = counts.where(IS_TOTAL).select("freq_0", "freq_1").first() or (0, 0)
    prior = math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    if min(class_sizes) == 0:
        return Discriminant(bins, np.zeros((0, 2), int), np.zeros(0), prior)

    frequent = counts.where(f"freq >= {min_count(min_sup, sum(class_sizes))}")
    pairs = checkpoint_and_measure(
        _filter_interacting_pairs(frequent, prior, min_z_score)
    )
    # Each row has a fixed number of pairs, so at most that number / min_sup are frequent.
    selected = counts.where(IS_ITEM).unionByName(pairs.frame.select(counts.columns))
    term_rows = selected.selectExpr(
        "item_a", "coalesce(item_b, item_a)", "freq_0", "freq_1"
    ).collect()
    token_index = {item: i for i, item in enumerate(bins.tokens)}
    terms, term_counts = np.hsplit(
        np.array(
            sorted((token_index[a], token_index[b], *n) for a, b, *n in term_rows)
        ),
        2,
    )
    means = term_counts / np.array(class_sizes)

    rows = bins.leading(filter_binary_labels(training, label))
    rhs = sum(class_sizes) * (means[:, 1] - means[:, 0])
    if (
        8 * len(terms) ** 2 <= pairs.limit
        and sum(class_sizes) * len(terms) ** 2 <= MAX_DIRECT_WORK
    ):
        scatter = (
            _gram_matrix(rows, bins, terms)
            - term_counts @ means.T
            + ridge * np.eye(len(terms))
        )
        weights = np.linalg.solve(scatter, rhs)
    else:
        with scratch(rows.sparkSession):
            blocks = _binned_blocks(rows, bins, sum(class_sizes))
            weights = _solve_conjugate_gradient(
                lambda v: _gram_times(blocks, bins, terms, v)
                - term_counts @ (means.T @ v)
                + ridge * v,
                _build_preconditioner(
                    _cooccurrence_matrix(counts, token_index),
                    sum(class_sizes),
                    bins,
                    terms,
                    ridge,
                ),
                rhs,
            )
    return Discriminant(bins, terms, weights, prior - weights @ means.mean(1))


def _filter_interacting_pairs(
    frequent: DataFrame, prior: float, min_z_score: float
) -> DataFrame:
    """Keep pairs whose label rate deviates from the additive log-odds prediction of their bins."""
    log_odds = "ln((freq_1 + 1) / (freq_0 + 1)) AS log_odds"
    item_odds = checkpoint_and_measure(
        frequent.where(IS_ITEM).selectExpr("item_a", log_odds)
    )
    pairs = frequent.where(IS_PAIR)
    pairs = join_with_skew_handling(
        pairs, item_odds.renamed(item_a="item_a", odds_a="log_odds"), ["item_a"]
    )
    pairs = join_with_skew_handling(
        pairs, item_odds.renamed(item_b="item_a", odds_b="log_odds"), ["item_b"]
    )
    z_score = "try_divide(abs(freq_1 - freq * rate), sqrt(freq * rate * (1 - rate)))"
    expected_rate = f"1 / (1 + exp({prior!r}D - odds_a - odds_b)) AS rate"
    return pairs.selectExpr("*", expected_rate).where(f"{z_score} >= {min_z_score}")


def _gram_matrix(rows: DataFrame, bins: Bins, terms: np.ndarray) -> np.ndarray:
    """Return the co-occurrence count of every pair of terms as a symmetric matrix."""
    cells = (
        count_as_matrices(rows, partial(from_terms, edges=bins.edges, terms=terms))
        .where(f"NOT ({IS_TOTAL})")
        .selectExpr("int(item_a)", "int(coalesce(item_b, item_a))", "freq")
        .toArrow()
    )
    row_idx, col_idx, freq = (column.to_numpy() for column in cells.columns)
    gram = np.zeros((len(terms), len(terms)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = freq
    return gram


def _binned_blocks(rows: DataFrame, bins: Bins, n_rows: int) -> DataFrame:
    """Bin the rows once, repartition them evenly and materialize them for reuse in every pass."""
    blocks = rows.mapInArrow(partial(pack_bins, edges=bins.edges), "codes binary")
    return materialize(
        blocks.repartition(max(get_parallelism(rows), n_rows // ROWS_PER_TASK))
    )


def _gram_times(
    blocks: DataFrame, bins: Bins, terms: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    kernel = partial(gram_products, edges=bins.edges, terms=terms, vector=vector)
    sums = (
        blocks.mapInArrow(kernel, "term bigint, value double")
        .groupBy("term")
        .sum("value")
    )
    return sums.toArrow().sort_by("term").column(1).to_numpy()


def _cooccurrence_matrix(counts: DataFrame, place: dict[str, int]) -> np.ndarray:
    """Return the bin co-occurrence matrix, with each bin's own count on the diagonal."""
    itemset_counts = counts.where(f"NOT ({IS_TOTAL})")
    cooccurrence = np.zeros((len(place), len(place)))
    for a, b, freq in itemset_counts.selectExpr(
        "item_a", "coalesce(item_b, item_a)", "freq"
    ).collect():
        cooccurrence[place[a], place[b]] = cooccurrence[place[b], place[a]] = freq
    return cooccurrence


def _build_preconditioner(
    cooccurrence: np.ndarray, n_rows: int, bins: Bins, terms: np.ndarray, ridge: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner that approximately solves the system without a pass over the data.

    Each term is split into its projection onto the single bins of its two features and a residual.
    Treating the residuals of different feature pairs as uncorrelated leaves one small block per
    feature pair, coupled only through the bins. That matrix is inverted with the Woodbury identity.
    """
    bin_to_feature = np.repeat(
        np.arange(len(bins.edges)), [len(cuts) + 1 for cuts in bins.edges]
    )
    feature_pairs, term_to_block = np.unique(
        np.sort(bin_to_feature[terms]), axis=0, return_inverse=True
    )
    blocks, coupling = [], np.zeros_like(cooccurrence)
    for block_idx, features in enumerate(feature_pairs):
        term_idx = np.flatnonzero(term_to_block == block_idx)
        bin_idx = np.flatnonzero(np.isin(bin_to_feature, features))
        freq = cooccurrence[terms[term_idx, 0], terms[term_idx, 1]]
        term_bin_counts = freq[:, None] * (terms[term_idx, :, None] == bin_idx).any(1)
        projection = term_bin_counts @ np.linalg.pinv(
            cooccurrence[np.ix_(bin_idx, bin_idx)], 1e-12
        )
        inverse = np.linalg.inv(
            np.diag(freq + max(ridge, 1)) - projection @ term_bin_counts.T
        )
        weighted_projection = inverse @ projection
        coupling[np.ix_(bin_idx, bin_idx)] += projection.T @ weighted_projection
        blocks.append((term_idx, bin_idx, inverse, weighted_projection))
    scatter = (
        cooccurrence
        - np.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) / n_rows
    )
    correction = np.linalg.solve(np.eye(len(scatter)) + scatter @ coupling, scatter)

    def solve(target: np.ndarray) -> np.ndarray:
        per_bin = np.zeros(len(scatter))
        solution = np.zeros_like(target)
        for term_idx, bin_idx, _, weighted_projection in blocks:
            per_bin[bin_idx] += target[term_idx] @ weighted_projection
        per_bin = correction @ per_bin
        for term_idx, bin_idx, inverse, weighted_projection in blocks:
            solution[term_idx] = (
                inverse @ target[term_idx] - weighted_projection @ per_bin[bin_idx]
            )
        return solution

    return solve


def _solve_conjugate_gradient(
    times: Callable, precondition: Callable, target: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = target`` by preconditioned conjugate gradient; ``times(v)`` is ``A @ v``."""
    solution, residual = np.zeros_like(target), target
    direction = preconditioned = precondition(target)
    while np.linalg.norm(residual) > SOLVER_TOLERANCE * np.linalg.norm(target):
        product = times(direction)
        rho = residual @ preconditioned
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + residual @ preconditioned / rho * direction
    return solution
