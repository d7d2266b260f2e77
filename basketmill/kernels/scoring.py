"""Score each row of a partition with a small fitted model. Key columns pass through unchanged."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

from basketmill.kernels.binned import token_codes
from basketmill.kernels.incidence import (
    MATRIX_CELLS,
    Incidence,
    from_lists,
    coalesce_batches,
)

MAX_JOINT_BINS = 128

Edges = Sequence[Sequence[float]]


def sum_held_counts(
    batches: Iterable[pa.RecordBatch], names: pa.Array, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``items`` with statistics on each row's single items and pairs.

    ``n_held`` is the number of those itemsets, ``n_frequent`` is how many appear in ``counts`` and
    ``total`` is the sum of their counts. ``counts`` stores items on the diagonal and each pair on
    one side of it, so the sum is ``x.T @ counts @ x``.
    """
    is_frequent = (counts > 0).astype(np.float64)
    for batch in batches:
        n_items = np.bincount(from_lists(batch["items"]).rows, minlength=len(batch))
        sums = [
            [
                np.einsum("ij,ij->i", matrix @ weights, matrix)
                for weights in (is_frequent, counts)
            ]
            for matrix in from_lists(batch["items"], names)
            .as_sets()
            .matrices(np.float64)
        ]
        n_frequent, total = np.hstack(sums).astype(np.int64)
        stats = {
            "n_held": n_items * (n_items + 1) // 2,
            "n_frequent": n_frequent,
            "total": total,
        }
        yield _with_keys(batch, 1, stats)


def best_held_rank(
    batches: Iterable[pa.RecordBatch],
    edges: Edges,
    ranks: np.ndarray,
    outcomes: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Replace the features with the minimum-rank outcome among each row's bins and bin pairs."""
    for batch in batches:
        codes = token_codes(batch.columns[: len(edges)], edges)
        min_rank = np.min(
            [ranks[codes[:, [i]], codes[:, i:]].min(1) for i in range(len(edges))], 0
        )
        selected = outcomes.take(pa.array(min_rank, mask=min_rank >= len(outcomes)))
        columns = {
            name: selected[name].combine_chunks() for name in selected.column_names
        }
        yield _with_keys(batch, len(edges), columns)


def leading_classes(
    batches: Iterable[pa.RecordBatch],
    edges: Edges,
    labels: pa.Array,
    log_factors: np.ndarray,
    log_priors: np.ndarray,
    tie: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per input row and class whose log weight is within ``tie`` of the maximum."""
    for batch in batches:
        codes = token_codes(batch.columns[: len(edges)], edges)
        log_weights = sum((log_factors[column] for column in codes.T), log_priors)
        max_log_weight = log_weights.max(1, keepdims=True)
        log_total = max_log_weight[:, 0] + np.log(
            np.exp(log_weights - max_log_weight).sum(1)
        )
        rows, classes = np.nonzero(log_weights >= max_log_weight - tie)
        predictions = {
            "predicted": labels.take(classes),
            "log_weight": log_weights[rows, classes],
            "log_total": log_total[rows],
            "is_first": np.diff(rows, prepend=-1) > 0,
        }
        yield _with_keys(
            batch.select(range(len(edges), batch.num_columns)).take(rows),
            0,
            predictions,
        )


def match_terms(
    columns: Sequence[pa.Array], edges: Edges, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and term indices where a row contains both bins of a term.

    A single-bin term lists the same bin twice.
    """
    codes = token_codes(columns[: len(edges)], edges)
    term_lookup = _build_term_matrix(
        edges, terms, np.arange(len(terms), dtype=np.int32), len(terms)
    )
    first, second = np.triu_indices(len(edges))
    chunk_rows = max(1, MATRIX_CELLS // len(first))
    matches = []
    for start in range(0, len(codes), chunk_rows):
        chunk = codes[start : start + chunk_rows]
        term_idx = np.sort(
            term_lookup[chunk.take(first, axis=1), chunk.take(second, axis=1)]
        )
        is_term = term_idx < len(terms)
        matches.append(
            (
                start + np.repeat(np.arange(len(chunk)), is_term.sum(1)),
                term_idx[is_term],
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def from_terms(table: pa.Table, edges: Edges, terms: np.ndarray) -> Incidence:
    """Build an incidence matrix whose items are the indices of the terms each row matches."""
    rows, codes = match_terms(table.columns, edges, terms)
    names = pa.array(map(str, range(len(terms))), pa.string())
    return Incidence(len(table), names, rows, codes, np.ones_like(codes))


def pack_bins(
    batches: Iterable[pa.RecordBatch], edges: Edges
) -> Iterator[pa.RecordBatch]:
    """Yield one ``codes`` value per batch, with a joint bin index per feature bundle and row."""
    n_bins = np.array([len(bin_edges) + 1 for bin_edges in edges])
    for batch in batches:
        codes = (
            token_codes(batch.columns[: len(edges)], edges) - n_bins.cumsum() + n_bins
        ).T
        joint_codes = [
            np.ravel_multi_index(codes[bundle], n_bins[bundle])
            for bundle in _bundle_features(edges)
        ]
        yield pa.record_batch({"codes": [np.array(joint_codes, np.int32).tobytes()]})


def gram_products(
    batches: Iterable[pa.RecordBatch],
    edges: Edges,
    terms: np.ndarray,
    vector: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's contribution to ``X.T @ X @ vector`` as ``(term, value)`` rows.

    ``X`` is the row-by-term design matrix, and the input comes from ``pack_bins``. Each row costs
    one lookup per pair of bundles, regardless of the terms.
    """
    weights = np.triu(_build_term_matrix(edges, terms, vector, 0))
    one_hot, spans = zip(
        *(_joint_bins(edges, bundle) for bundle in _bundle_features(edges))
    )
    bundle_pairs = list(combinations_with_replacement(range(len(one_hot)), 2))
    sums = np.zeros_like(weights)
    for coalesced in coalesce_batches(batches):
        blocks = (
            np.frombuffer(block.as_py(), np.int32) for block in coalesced["codes"]
        )
        codes = np.hstack([block.reshape(len(one_hot), -1) for block in blocks])
        for chunk in np.array_split(codes, 1 + codes.size // MATRIX_CELLS, axis=1):
            chunk, row_scores = chunk.astype(np.intp), np.zeros(chunk.shape[1])
            for a, b in bundle_pairs:
                table = one_hot[a] @ weights[spans[a], spans[b]] @ one_hot[b].T
                row_scores += table.ravel()[chunk[a] * len(one_hot[b]) + chunk[b]]
            for a, b in bundle_pairs:
                height, width = len(one_hot[a]), len(one_hot[b])
                table = np.bincount(
                    chunk[a] * width + chunk[b], row_scores, height * width
                )
                sums[spans[a], spans[b]] += (
                    one_hot[a].T @ table.reshape(height, width) @ one_hot[b]
                )
    product = sums[terms.min(1), terms.max(1)]
    yield pa.record_batch({"term": np.arange(len(terms)), "value": product})


def logistic_scores(
    batches: Iterable[pa.RecordBatch],
    edges: Edges,
    terms: np.ndarray,
    weights: np.ndarray,
    intercept: float,
) -> Iterator[pa.RecordBatch]:
    """Replace the features with ``score``: the sigmoid of the intercept plus matched term weights."""
    for batch in batches:
        rows, term_idx = match_terms(batch.columns, edges, terms)
        log_odds = intercept + np.bincount(rows, weights[term_idx], len(batch))
        yield _with_keys(batch, len(edges), {"score": (1 + np.tanh(log_odds / 2)) / 2})


def _build_term_matrix(
    edges: Edges, terms: np.ndarray, values: np.ndarray, fill_value: int
) -> np.ndarray:
    """Build a symmetric lookup matrix that maps each pair of bins to its term's value."""
    n_bins = sum(map(len, edges)) + len(edges)
    matrix = np.full((n_bins, n_bins), fill_value, values.dtype)
    matrix[terms[:, 0], terms[:, 1]] = matrix[terms[:, 1], terms[:, 0]] = values
    return matrix


def _bundle_features(edges: Edges) -> list[slice]:
    """Group consecutive features into bundles with few enough joint bins for a single lookup."""
    starts, n_joint_bins = [0], len(edges[0]) + 1
    for feature_idx, bin_edges in enumerate(edges[1:], 1):
        n_bins = max(2, len(bin_edges) + 1)
        n_joint_bins *= n_bins
        if n_joint_bins > MAX_JOINT_BINS:
            starts.append(feature_idx)
            n_joint_bins = n_bins
    return list(map(slice, starts, [*starts[1:], len(edges)]))


def _joint_bins(edges: Edges, bundle: slice) -> tuple[np.ndarray, slice]:
    """Return each joint bin's per-feature one-hot encoding and the bundle's slice of all bins."""
    n_bins = [len(bin_edges) + 1 for bin_edges in edges]
    bin_indices = np.indices(n_bins[bundle]).reshape(len(n_bins[bundle]), -1)
    one_hot = np.hstack(
        [np.eye(n)[idx] for n, idx in zip(n_bins[bundle], bin_indices, strict=True)]
    )
    return one_hot, slice(sum(n_bins[: bundle.start]), sum(n_bins[: bundle.stop]))


def _with_keys(batch: pa.RecordBatch, n_inputs: int, results: dict) -> pa.RecordBatch:
    keys = {name: batch[name] for name in batch.column_names[n_inputs:]}
    return pa.record_batch(keys | results)
