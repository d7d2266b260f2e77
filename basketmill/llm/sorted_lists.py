"""Compress sorted lists of hashes with Elias-Fano encoding (Elias, 1974; Fano, 1971).

In a long sorted list the high bytes increase slowly. They are unary-coded in a bit vector with one
set bit per value (``marks``), and only the low bytes (``tails``) are stored verbatim.
"""

import numpy as np
import pyarrow as pa

from basketmill.llm import batches

# List sizes at which unary-coding one more high byte becomes cheaper than storing it verbatim.
_MARKER_THRESHOLDS = [1 << 5, 1 << 13, 1 << 21]


class SortedListCodec:
    """Elias-Fano codec for concatenated lists of given ``sizes`` with ``n_bytes``-wide values."""

    def __init__(self, sizes: np.ndarray, n_bytes: np.ndarray | int):
        n_high_bytes = np.searchsorted(_MARKER_THRESHOLDS, sizes, "right")
        self.mark_offsets = batches.lengths_to_offsets(
            (sizes + 256**n_high_bytes + 7) // 8
        )
        self.tail_offsets = batches.lengths_to_offsets(sizes * (n_bytes - n_high_bytes))
        self.tail_bytes = np.repeat((n_bytes - n_high_bytes).astype(np.uint8), sizes)
        # A value's position in its list's bit vector is its rank plus the value of its high bytes.
        self.ranks = np.repeat(
            (8 * self.mark_offsets - batches.lengths_to_offsets(sizes))[:-1], sizes
        )
        self.ranks += np.arange(len(self.ranks))

    def pack(self, values: np.ndarray) -> dict[str, pa.Array]:
        """Encode ``values`` into the binary columns ``marks`` and ``tails``, one row per list."""
        bit_vector = np.zeros(8 * self.mark_offsets[-1], bool)
        bit_vector[self.ranks + (values >> 8 * self.tail_bytes).view(np.int64)] = True
        tails = values.astype("<u8", copy=False).view(np.uint8)[self._is_tail()]
        return {
            "marks": batches.from_raw_bytes(
                self.mark_offsets, np.packbits(bit_vector), pa.binary()
            ),
            "tails": batches.from_raw_bytes(self.tail_offsets, tails, pa.binary()),
        }

    def unpack(self, marks: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Decode all values from the raw bytes of the ``marks`` and ``tails`` columns."""
        values = np.zeros(len(self.ranks), "<u8")
        values.view(np.uint8)[self._is_tail()] = tails
        high_bits = np.flatnonzero(np.unpackbits(marks).view(bool)) - self.ranks
        return values | high_bits.view(np.uint64) << 8 * self.tail_bytes

    def _is_tail(self) -> np.ndarray:
        """Return a mask of the bytes in the little-endian values that are stored verbatim."""
        return np.tri(9, 8, -1, bool).take(self.tail_bytes, axis=0).ravel()
