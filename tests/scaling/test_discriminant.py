"""The iterative solver converges to the direct solver's weights in a few passes over the data."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from basketmill import fit_bins
from basketmill.kernels import scoring
from basketmill.kernels.binned import token_codes
from basketmill.models import discriminant


def test_solver_converges_in_few_passes_with_overlapping_terms(
    spark, monkeypatch, broadcast_limit
):
    x, y, z, noise = np.random.default_rng(0).random((4, 30_000))
    label = (noise < (x * y + abs(y - z) + (np.sin(9 * x * z) > 0)) / 3).astype(int)
    df = spark.createDataFrame(pa.table({"x": x, "y": y, "z": z, "label": label}))
    fit_args = (df, fit_bins(df, ["x", "y", "z"], n_bins=6), "label", 0.001, 1.0, 1.0)
    direct = discriminant.fit_discriminant(*fit_args)
    monkeypatch.setattr(
        discriminant, "_gram_times", gram_spy := Mock(wraps=discriminant._gram_times)
    )
    broadcast_limit(30_000)
    iterative = discriminant.fit_discriminant(*fit_args)
    assert 0 < gram_spy.call_count <= 12
    assert iterative.weights == pytest.approx(direct.weights, abs=1e-6)


def test_gram_products_over_bundled_features_match_dense_matrix():
    rng = np.random.default_rng(1)
    edges = [sorted(rng.random(n)) for n in (3, 0, 9, 150, 1, 4, 9)]
    batch = pa.record_batch({str(i): rng.random(300) for i in range(len(edges))})
    codes = token_codes(batch.columns, edges)
    terms = rng.permuted(np.column_stack(np.triu_indices(183))[::3], axis=1)
    has_bin = (codes[:, :, None] == np.arange(183)).any(1)
    matrix = has_bin[:, terms].all(2)
    vector = rng.random(len(terms))
    [product] = scoring.gram_products(
        scoring.pack_bins([batch], edges), edges, terms, vector
    )
    assert product["value"].to_numpy() == pytest.approx(matrix.T @ (matrix @ vector))
    assert np.array_equal(
        scoring.match_terms(batch.columns, edges, terms), np.nonzero(matrix)
    )
