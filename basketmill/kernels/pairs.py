"""Compute partial item and pair counts within a partition."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketmill.kernels.incidence import (
    Incidence,
    from_items,
    groups,
    coalesce_batches,
    split_batches,
)

# Above this item count, or below this density, enumerating pairs is faster than a matrix product.
MAX_GRAM_ITEMS = 4096
MIN_GRAM_DENSITY = 1 / 64

# Pairs enumerated or aggregated per chunk, and counts a task may buffer before flushing.
PAIRS_AT_ONCE = 1 << 17
MAX_HELD_COUNTS = 1 << 20
FLOAT32_EXACT_BELOW = 1 << 24

PairCounts = tuple[np.ndarray, np.ndarray, np.ndarray]

# Sentinel code for a missing item. It indexes the extra entry appended after all names.
_NO_ITEM = -1


def gram_pairs(incidence: Incidence) -> Iterator[PairCounts]:
    """Count pairs of distinct items using the upper triangle of the Gram matrix ``X.T @ X``."""
    n_items = len(incidence.names)
    max_sum = incidence.per_item(incidence.times**2).max(initial=0)
    dtype = np.float32 if max_sum < FLOAT32_EXACT_BELOW else np.float64
    gram = np.zeros((n_items, n_items), dtype)
    for matrix in incidence.matrices(dtype):
        gram += matrix.T @ matrix
    first, second = np.nonzero(np.triu(gram, 1))
    yield first, second, gram[first, second].astype(np.int64)


def listed_pairs(incidence: Incidence) -> Iterator[PairCounts]:
    """Count pairs of distinct items by enumeration, in chunks over ranges of the first item."""
    _, names, rows, codes, occurrences = incidence
    shift = len(names).bit_length()
    compact_codes = codes.astype(np.uint32 if shift <= 16 else np.int64)
    is_repeated = occurrences > 1
    # Pair each entry with the later entries in its row. All entries of an item fall in the same
    # chunk, so a pair's count is final once that chunk is processed.
    pairs_per_entry = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows)) - 1
    item_chunk_ids = np.cumsum(incidence.per_item(pairs_per_entry)) // PAIRS_AT_ONCE
    entry_chunk_ids = item_chunk_ids[codes]
    for chunk_id in np.unique(item_chunk_ids):
        entries = np.flatnonzero(entry_chunk_ids == chunk_id)
        n_pairs = pairs_per_entry[entries]
        first = np.repeat(entries, n_pairs)
        second = np.arange(len(first)) + np.repeat(
            entries + 1 + n_pairs - np.cumsum(n_pairs), n_pairs
        )
        pair_keys = compact_codes[first] << shift | compact_codes[second]
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        # Each pair was enumerated once per row, so add the extra occurrences from repeated items.
        repeated = np.flatnonzero(is_repeated[first] | is_repeated[second])
        extra_counts = occurrences[first[repeated]] * occurrences[second[repeated]] - 1
        np.add.at(
            counts, np.searchsorted(unique_keys, pair_keys[repeated]), extra_counts
        )
        yield unique_keys >> shift, unique_keys & ((1 << shift) - 1), counts


def pair_counts(incidence: Incidence) -> Iterator[PairCounts]:
    """Yield one count per co-occurring pair of distinct items, using the cheaper method."""
    n_items = len(incidence.names)
    is_dense = len(incidence.codes) >= MIN_GRAM_DENSITY * n_items * incidence.n_rows
    method = gram_pairs if is_dense and n_items <= MAX_GRAM_ITEMS else listed_pairs
    return method(incidence)


def count_batches(
    batches: Iterable[pa.RecordBatch],
    read: Callable[[pa.Table], Incidence],
    by: Sequence[str],
    repeats: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(*by, item_a, item_b, freq)`` for the empty itemset, single items and pairs.

    Rows are counted one slice at a time. Slices mostly contain the same itemsets, so their counts
    are merged into running totals. Memory usage scales with the number of distinct itemsets, up to
    the flush threshold, rather than with the row count.
    """
    accumulators = defaultdict(_CountAccumulator)
    n_buffered = 0
    for table in split_batches(batches):
        for key, group in groups(table, by):
            incidence = read(group) if repeats else read(group).as_sets()
            for counts in _itemset_counts(incidence):
                n_buffered += accumulators[tuple(key.items())].add(
                    incidence.names, counts
                )
                if n_buffered >= MAX_HELD_COUNTS:
                    yield from _flush_counts(accumulators)
                    n_buffered = 0
    yield from _flush_counts(accumulators)


def lossy_pair_counts(
    batches: Iterable[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``(item_a, item_b, freq, slack)`` per coalesced batch for pairs with ``freq > slack``.

    ``slack`` is the batch's error bound, ``int(error * n_rows)``. Each batch also yields its row
    count and slack in a row where both items are null.
    """
    for table in coalesce_batches(batches):
        slack = int(error * len(table))
        incidence = from_items(table).as_sets()
        incidence = incidence.only(incidence.per_item(incidence.times) > slack)
        null_item = pa.nulls(1, incidence.names.type)
        columns = ["item_a", "item_b", "freq", "slack"]
        yield pa.record_batch([null_item, null_item, [len(table)], [slack]], columns)
        for first, second, freq in pair_counts(incidence):
            mask = freq > slack
            items = _sort_pair_names(incidence.names, first[mask], second[mask])
            yield pa.record_batch(
                [*items, freq[mask], np.full(mask.sum(), slack)], columns
            )


def _itemset_counts(incidence: Incidence) -> Iterator[PairCounts]:
    occurrences = incidence.times
    yield np.array([_NO_ITEM]), np.array([_NO_ITEM]), np.array([incidence.n_rows])
    item_counts = incidence.per_item(occurrences)
    present = np.flatnonzero(item_counts)
    yield present, np.full(len(present), _NO_ITEM), item_counts[present]
    self_pair_counts = incidence.per_item(occurrences * (occurrences - 1) // 2)
    repeated = np.flatnonzero(self_pair_counts)
    yield repeated, repeated, self_pair_counts[repeated]
    yield from pair_counts(incidence)


class _CountAccumulator:
    """Running counts for one group. Each itemset key packs two ``names`` indices into an int64."""

    def __init__(self):
        self.names: pa.Array | None = None
        self.itemsets, self.freq = np.zeros((2, 0), np.int64)
        self.waiting: list[tuple[pa.Array, PairCounts]] = []
        self.n_summed = self.n_waiting = 0

    def add(self, names: pa.Array, counts: PairCounts) -> int:
        """Add counts whose codes index ``names`` and return the net change in stored entries."""
        size_before = self.n_summed + self.n_waiting
        self.waiting.append((names, counts))
        self.n_waiting += len(names) + len(counts[0])
        if self.n_waiting >= PAIRS_AT_ONCE:
            self._add_up()
        return self.n_summed + self.n_waiting - size_before

    def spelled(self, key: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        """Yield one ``(*key, item_a, item_b, freq)`` row per itemset, with item names decoded."""
        if self.waiting:
            self._add_up()
        for start in range(0, len(self.freq), PAIRS_AT_ONCE):
            chunk = slice(start, start + PAIRS_AT_ONCE)
            a, b = _sort_pair_names(
                self.names, *np.divmod(self.itemsets[chunk], 1 << 32)
            )
            keys = {name: pa.repeat(value, len(a)) for name, value in key.items()}
            yield pa.record_batch(
                {**keys, "item_a": a, "item_b": b, "freq": self.freq[chunk]}
            )

    def _add_up(self) -> None:
        # Existing names go first so their indices stay stable. Index 0 represents a missing item.
        vocabs = [names for names, _ in self.waiting]
        vocabs.insert(
            0, pa.nulls(1, vocabs[0].type) if self.names is None else self.names
        )
        encoded = pa.concat_arrays(vocabs).dictionary_encode(null_encoding="encode")
        mappings = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(names) for names in vocabs])
        )
        itemsets, freq = [], []
        for (_, (first, second, counts)), mapping in zip(
            self.waiting, mappings[1:-1], strict=True
        ):
            code_to_index = np.append(mapping, 0).astype(np.int64)
            a, b = code_to_index[first], code_to_index[second]
            itemsets.append(np.minimum(a, b) << 32 | np.maximum(a, b))
            freq.append(counts)
        itemsets, inverse = np.unique(np.concatenate(itemsets), return_inverse=True)
        totals = np.zeros_like(itemsets)
        np.add.at(totals, inverse, np.concatenate(freq))

        positions = np.searchsorted(self.itemsets, itemsets)
        is_new = np.append(self.itemsets, -1)[positions] != itemsets
        self.freq[positions[~is_new]] += totals[~is_new]
        self.itemsets = np.insert(self.itemsets, positions[is_new], itemsets[is_new])
        self.freq = np.insert(self.freq, positions[is_new], totals[is_new])
        self.names, self.waiting = encoded.dictionary, []
        self.n_summed, self.n_waiting = len(self.names) + len(self.freq), 0


def _flush_counts(held: dict[tuple, _CountAccumulator]) -> Iterator[pa.RecordBatch]:
    """Yield every group's accumulated counts and remove them from ``held``."""
    while held:
        key, accumulator = held.popitem()
        yield from accumulator.spelled(dict(key))
    # Arrow's pool retains freed memory. Release it so idle workers do not starve busy ones.
    pa.default_memory_pool().release_unused()


def _sort_pair_names(
    names: pa.Array, first: np.ndarray, second: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the two item names of each pair in ascending byte order."""
    rank = pc.rank(names).to_numpy()
    swap = rank[first] > rank[second]
    return names.take(np.where(swap, second, first)), names.take(
        np.where(swap, first, second)
    )
