"""Bin feature columns directly into integer codes, for jobs that do not need string tokens."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from basketmill.kernels.incidence import Incidence, from_entries


def token_codes(
    columns: Sequence[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return an ``(n_rows, n_features)`` array of indices into the combined token vocabulary.

    Values equal to an edge go to the lower bin, nulls to the lowest bin and NaNs to the highest.
    """
    codes = np.empty((len(columns[0]), len(edges)), np.int32)
    token_offset = 0
    for feature_idx, (column, bin_edges) in enumerate(zip(columns, edges, strict=True)):
        values = column.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
        codes[:, feature_idx] = token_offset + np.searchsorted(bin_edges, values)
        token_offset += len(bin_edges) + 1
    return codes


def from_features(
    table: pa.Table, edges: Sequence[Sequence[float]], tokens: Sequence[str]
) -> Incidence:
    """Build an incidence matrix by binning the first ``len(edges)`` columns of ``table``."""
    codes = token_codes(table.columns[: len(edges)], edges)
    rows = np.repeat(np.arange(len(table)), len(edges))
    return from_entries(len(table), pa.array(tokens), rows, codes.ravel())
