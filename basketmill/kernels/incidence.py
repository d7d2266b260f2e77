"""Represent a batch of transactions as a sparse row-by-item incidence matrix."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 32 << 20
SLICE_BYTES = 2 << 20
MATRIX_CELLS = 1 << 21


class Incidence(NamedTuple):
    """Sparse incidence matrix in coordinate (COO) format, sorted by row and then by item code.

    Entry ``i`` means that item ``names[codes[i]]`` occurs ``times[i]`` times in row ``rows[i]``.
    """

    n_rows: int
    names: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    times: np.ndarray

    def as_sets(self) -> "Incidence":
        """Return a binary matrix that counts each item at most once per row."""
        return self._replace(times=np.ones_like(self.times))

    def only(self, item_mask: np.ndarray) -> "Incidence":
        """Filter to the items selected by ``item_mask``, keeping all rows."""
        entry_mask = item_mask[self.codes]
        codes = (np.cumsum(item_mask) - 1)[self.codes[entry_mask]]
        names = self.names.filter(item_mask)
        return Incidence(
            self.n_rows, names, self.rows[entry_mask], codes, self.times[entry_mask]
        )

    def per_item(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values``, one per entry, grouped by item."""
        return np.bincount(self.codes, values, len(self.names)).astype(np.int64)

    def matrices(self, dtype: type) -> Iterator[np.ndarray]:
        """Yield the dense matrix in row chunks of bounded size."""
        chunk_rows = max(1, MATRIX_CELLS // max(1, len(self.names)))
        for start in range(0, self.n_rows, chunk_rows):
            entries = slice(*np.searchsorted(self.rows, [start, start + chunk_rows]))
            matrix = np.zeros(
                (min(chunk_rows, self.n_rows - start), len(self.names)), dtype
            )
            matrix[self.rows[entries] - start, self.codes[entries]] = self.times[
                entries
            ]
            yield matrix


def from_entries(
    n_rows: int, names: pa.Array, rows: np.ndarray, codes: np.ndarray
) -> Incidence:
    """Build an incidence matrix by sorting ``(row, code)`` entries and counting duplicates."""
    shift = len(names).bit_length()
    keys, counts = np.unique(rows.astype(np.int64) << shift | codes, return_counts=True)
    return Incidence(n_rows, names, keys >> shift, keys & ((1 << shift) - 1), counts)


def from_lists(item_lists: pa.Array, names: pa.Array | None = None) -> Incidence:
    """Build an incidence matrix from an ``array<string>`` column, skipping nulls.

    If ``names`` is given, items outside that vocabulary are dropped.
    """
    items = item_lists.flatten()
    if names is None:
        encoded = items.dictionary_encode()
        names, codes = encoded.dictionary, encoded.indices
    else:
        codes = pc.index_in(items, names)
    rows = np.repeat(
        np.arange(len(item_lists)),
        pc.list_value_length(item_lists).fill_null(0).to_numpy(),
    )
    if codes.null_count:
        rows = rows[codes.is_valid().to_numpy(zero_copy_only=False)]
    return from_entries(len(item_lists), names, rows, codes.drop_null().to_numpy())


def from_items(table: pa.Table, names: pa.Array | None = None) -> Incidence:
    """Apply ``from_lists`` to the ``items`` column."""
    return from_lists(table["items"].combine_chunks(), names)


def number_items(
    batches: Iterable[pa.RecordBatch], names: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each row's ``items`` as a non-null list of sorted, distinct indices into ``names``."""
    for batch in batches:
        incidence = from_lists(batch["items"], names)
        offsets = np.searchsorted(incidence.rows, np.arange(len(batch) + 1))
        item_codes = pa.ListArray.from_arrays(offsets, incidence.codes.astype(np.int32))
        yield batch.set_column(batch.column_names.index("items"), "items", item_codes)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce batches into tables of about ``SLAB_BYTES`` to emit fewer partial aggregates."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SLAB_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches of wide rows into tables of about ``SLICE_BYTES`` to bound memory usage."""
    for batch in batches:
        n_slices = max(1, round(batch.nbytes / SLICE_BYTES))
        slice_rows = len(batch) // n_slices + 1
        for start in range(0, len(batch), slice_rows):
            yield pa.Table.from_batches([batch.slice(start, slice_rows)])


def groups(
    table: pa.Table, by: Sequence[str]
) -> Iterator[tuple[dict[str, pa.Scalar], pa.Table]]:
    """Group ``table`` by the ``by`` columns and yield ``(key, rows)`` for each group."""
    if not by:
        yield {}, table
        return
    indexed = table.select(by).append_column("_row", pa.array(np.arange(len(table))))
    grouped = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for i in range(len(grouped)):
        yield {name: grouped[name][i] for name in by}, table.take(
            grouped["_row_list"][i].values
        )
