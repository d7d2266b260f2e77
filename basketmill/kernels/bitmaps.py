"""Count itemsets of any size by intersecting per-item bitmaps within a partition.

Candidates are grouped into *families*: a frequent prefix and the members that each extend it to a
frequent itemset. A family's candidates are the prefix plus two to ``depth`` members. All tasks in a
pass index candidates the same way, so partial counts are shuffled as dense vectors without keys.
When there are too many families to broadcast, they are passed as rows and counts are keyed by
family instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counts per shuffled row. Chunking spreads the aggregation of a long vector across tasks.
PIECE_LENGTH = 4096
# Minimum family size at which compacting the bitmaps for a rare prefix is worth the overhead.
COMPRESS_FROM_MEMBERS = 32


class CandidateFamily(NamedTuple):
    """Candidate itemsets that share a prefix. Items are stored as vocabulary indices."""

    prefix: list[int]
    members: list[int]
    depth: int

    @property
    def n_candidates(self) -> int:
        return sum(
            math.comb(len(self.members), size) for size in range(2, self.depth + 1)
        )


def family_of(
    prefix: list[str],
    members: list[str],
    places: Mapping[str, int],
    max_k: int,
    look_ahead: int,
) -> CandidateFamily:
    """Build a family as deep as the ``look_ahead`` candidate budget allows, to reduce passes."""
    depth = 2
    n_candidates = math.comb(len(members), 2)
    while depth < min(len(members), max_k - len(prefix)):
        n_candidates += math.comb(len(members), depth + 1)
        if n_candidates > look_ahead:
            break
        depth += 1
    return CandidateFamily(
        [places[name] for name in prefix], [places[name] for name in members], depth
    )


def build_bitmaps(item_lists: pa.Array, names: pa.Array) -> np.ndarray:
    """Build one bitmap per item in ``names``, with a bit set for each list that contains it."""
    # Nulls and out-of-vocabulary items go to an extra last bitmap, which is dropped.
    codes = pc.index_in(item_lists.flatten(), names).fill_null(len(names)).to_numpy()
    rows = np.repeat(
        np.arange(len(item_lists)),
        pc.list_value_length(item_lists).fill_null(0).to_numpy(),
    )
    bits = np.zeros((len(names) + 1, math.ceil(len(item_lists) / 64)), np.uint64)
    word_idx = codes.astype(np.int64) * bits.shape[1] + (rows >> 6)
    np.bitwise_or.at(
        bits.reshape(-1), word_idx, np.uint64(1) << (rows & 63).astype(np.uint64)
    )
    return bits[:-1]


def pack_blocks(
    batches: Iterable[pa.RecordBatch], names: pa.Array, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``bits`` value per block of rows, containing a bitmap per item in ``names``."""
    buffer = []
    for batch in batches:
        buffer.append(build_bitmaps(batch["items"], names))
        if 64 * sum(bits.shape[1] for bits in buffer) >= block_rows:
            yield pa.record_batch({"bits": [np.hstack(buffer).tobytes()]})
            buffer = []
    if buffer:
        yield pa.record_batch({"bits": [np.hstack(buffer).tobytes()]})


def count_families(
    batches: Iterable[pa.RecordBatch],
    families: Sequence[CandidateFamily],
    n_items: int,
    pack: Callable | None = None,
) -> Iterator[pa.RecordBatch]:
    """Count all candidates in a partition and yield the vector in ``(start, counts)`` chunks.

    If the batches contain raw rows, pass ``pack`` to convert them to bitmap blocks.
    """
    offsets = _candidate_offsets(families)
    totals = np.zeros(offsets[-1], np.int64)
    for batch in pack(batches) if pack else batches:
        for block in batch["bits"]:
            bits = np.frombuffer(block.as_py(), np.uint64).reshape(n_items, -1)
            for i, family in enumerate(families):
                totals[offsets[i] : offsets[i + 1]] += _count_family(bits, family)
    for start in range(0, len(totals), PIECE_LENGTH):
        chunk = totals[start : start + PIECE_LENGTH]
        if chunk.any():
            yield pa.record_batch({"start": [start], "counts": [chunk.tobytes()]})


def frequent_candidates(
    batches: Iterable[pa.RecordBatch],
    families: Sequence[CandidateFamily],
    names: pa.Array,
    threshold: int,
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts and yield ``(path, freq, is_open)`` for itemsets meeting ``threshold``.

    ``path`` is the prefix followed by members in family order. ``is_open`` marks itemsets at their
    family's maximum depth, whose extensions have not been counted yet.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, counts in zip(
            batch["start"].to_pylist(), batch["counts"], strict=True
        ):
            totals[start] = totals.get(start, 0) + np.frombuffer(
                counts.as_py(), np.int64
            )
    if not totals:
        return
    frequent = {
        start: np.flatnonzero(totals[start] >= threshold) for start in sorted(totals)
    }
    candidate_ids = np.concatenate(
        [start + indices for start, indices in frequent.items()]
    )
    freq = np.concatenate(
        [totals[start][indices] for start, indices in frequent.items()]
    )
    offsets = _candidate_offsets(families)
    bounds = np.searchsorted(candidate_ids, offsets)
    for i in np.flatnonzero(np.diff(bounds)):
        span = slice(bounds[i], bounds[i + 1])
        yield from _decode_candidates(
            families[i], candidate_ids[span] - offsets[i], freq[span], names
        )


def count_cells(
    batches: Iterable[pa.RecordBatch],
    family: Callable[..., CandidateFamily],
    n_items: int,
) -> Iterator[pa.RecordBatch]:
    """Count each cell's families over its bitmap blocks and yield ``(prefix, members, counts)``.

    Input must be grouped by ``cell``, with family rows (``prefix``, ``members``) before bitmap
    rows (``bits``).
    """
    for _, rows in groupby(_iter_rows(batches), itemgetter("cell")):
        family_counts = []
        for row in rows:
            if row["bits"] is None:
                cell_family = family(row["prefix"], row["members"])
                family_counts.append(
                    (row, cell_family, np.zeros(cell_family.n_candidates, np.int64))
                )
                continue
            bits = np.frombuffer(row["bits"], np.uint64).reshape(n_items, -1)
            for _, cell_family, totals in family_counts:
                totals += _count_family(bits, cell_family)
        records = [
            {
                "prefix": row["prefix"],
                "members": row["members"],
                "counts": totals.tobytes(),
            }
            for row, _, totals in family_counts
            if totals.any()
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def frequent_in_families(
    batches: Iterable[pa.RecordBatch],
    family: Callable[..., CandidateFamily],
    names: pa.Array,
    threshold: int,
) -> Iterator[pa.RecordBatch]:
    """Like ``frequent_candidates``, but for ``count_cells`` output sorted by ``prefix``."""
    for family_key, rows in groupby(
        _iter_rows(batches), itemgetter("prefix", "members")
    ):
        totals = sum(np.frombuffer(row["counts"], np.int64) for row in rows)
        frequent_idx = np.flatnonzero(totals >= threshold)
        yield from _decode_candidates(
            family(*family_key), frequent_idx, totals[frequent_idx], names
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_candidates(
    family: CandidateFamily, indices: np.ndarray, freq: np.ndarray, names: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Decode a family's ascending candidate ``indices`` into ``(path, freq, is_open)`` rows."""
    for _, subsets in _subsets_by_size(len(family.members), family.depth):
        if n := np.searchsorted(indices, len(subsets)):
            prefixes = np.tile(np.array(family.prefix, int), (n, 1))
            paths = np.hstack([prefixes, np.take(family.members, subsets[indices[:n]])])
            offsets = np.arange(0, paths.size + 1, paths.shape[1], dtype=np.int32)
            path = pa.ListArray.from_arrays(offsets, names.take(paths.ravel()))
            is_open = np.full(n, subsets.shape[1] == family.depth)
            yield pa.record_batch({"path": path, "freq": freq[:n], "is_open": is_open})
        indices = indices[n:] - len(subsets)
        freq = freq[n:]


def _row_counts(bits: np.ndarray) -> np.ndarray:
    """Return the number of set bits (matching rows) in each bitmap."""
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.uint32)


def _pair_counts(bits: np.ndarray) -> np.ndarray:
    """Return the intersection size of every pair of bitmaps, in ``np.triu_indices`` order.

    Sparse bitmaps are intersected on their nonzero words only.
    """
    bits_by_word = np.ascontiguousarray(bits.T)
    counts = []
    for i, bitmap in enumerate(bits):
        if 2 * np.count_nonzero(bitmap) > len(bitmap):
            counts.append(_row_counts(bits[i + 1 :] & bitmap))
        else:
            word_idx = np.flatnonzero(bitmap)
            counts.append(
                _row_counts(bits_by_word[word_idx, i + 1 :].T & bitmap[word_idx])
            )
    return np.concatenate(counts)


def _count_family(bits: np.ndarray, family: CandidateFamily) -> np.ndarray:
    member_bits = bits[family.members]
    if family.prefix:
        member_bits = _apply_mask(
            member_bits, np.bitwise_and.reduce(bits[family.prefix])
        )
    if family.depth == 2:
        return _pair_counts(member_bits)
    subset_bits, counts = member_bits, []
    for parents, subsets in _subsets_by_size(len(member_bits), family.depth):
        subset_bits = subset_bits[parents] & member_bits[subsets[:, -1]]
        counts.append(_row_counts(subset_bits))
    return np.concatenate(counts)


def _apply_mask(members: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Filter bitmaps to the rows set in ``mask``, compacting them when it is worth the cost."""
    n_rows = int(_row_counts(mask))
    if len(members) < COMPRESS_FROM_MEMBERS or n_rows > 64 * len(mask) // 4:
        return (members & mask)[:, mask != 0]
    rows = np.flatnonzero(np.unpackbits(mask.view(np.uint8)))
    selected_bits = np.zeros((len(members), 64 * math.ceil(n_rows / 64)), np.uint8)
    bit_in_byte = (128 >> (rows & 7)).astype(np.uint8)
    selected_bits[:, :n_rows] = (
        members.view(np.uint8).take(rows >> 3, axis=1) & bit_in_byte
    )
    return np.packbits(selected_bits, axis=1).view(np.uint64)


def _subsets_by_size(n: int, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(parents, subsets)`` over ``range(n)`` for each subset size from 2 to ``depth``.

    ``parents`` gives the index of the smaller subset that each subset extends.
    """
    subsets = np.arange(n)[:, None]
    for _ in range(1, depth):
        parents, next_items = np.nonzero(subsets[:, -1:] < np.arange(n))
        subsets = np.column_stack([subsets[parents], next_items])
        yield parents, subsets


def _candidate_offsets(families: Sequence[CandidateFamily]) -> np.ndarray:
    return np.cumsum([0, *(family.n_candidates for family in families)])
