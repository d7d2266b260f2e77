"""Match a partition's rows against non-empty itemsets using bitmaps, 64 rows at a time."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from basketmill.kernels.bitmaps import build_bitmaps
from basketmill.kernels.incidence import groups, coalesce_batches

MAX_TESTS_PER_CHUNK = 1 << 24


def count_matches(
    batches: Iterable[pa.RecordBatch],
    patterns: pa.Array,
    entries: pa.Array,
    keep: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each pattern's match count as ``(*keep, entry, freq)`` per coalesced batch and group."""
    for table in coalesce_batches(batches):
        for key, group in groups(table, keep):
            matches = _match_patterns(group.to_batches(), patterns)
            freq = sum(np.bitwise_count(bits).sum(1, np.int64) for _, bits in matches)
            matched = np.flatnonzero(freq)
            keys = {name: pa.repeat(value, len(matched)) for name, value in key.items()}
            yield pa.record_batch(
                {**keys, "entry": entries.take(matched), "freq": freq[matched]}
            )


def list_matches(
    batches: Iterable[pa.RecordBatch],
    patterns: pa.Array,
    entries: pa.Array,
    keep: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield ``(*keep, held)`` per row, where ``held`` lists the entries of matching patterns."""
    for chunk, bits in _match_patterns(batches, patterns):
        pattern_idx, word_idx = np.nonzero(bits)
        flags = np.unpackbits(
            bits[pattern_idx, word_idx].view(np.uint8), bitorder="little"
        )
        hit_idx, bit_idx = np.divmod(np.flatnonzero(flags.view(bool)), 64)
        matches = np.sort(
            (64 * word_idx[hit_idx] + bit_idx) * len(patterns) + pattern_idx[hit_idx]
        )
        offsets = np.searchsorted(matches, np.arange(len(chunk) + 1) * len(patterns))
        matched_entries = pa.ListArray.from_arrays(
            offsets, entries.take(matches % len(patterns))
        )
        yield pa.record_batch(
            {**{name: chunk[name] for name in keep}, "held": matched_entries}
        )


def _match_patterns(
    batches: Iterable[pa.RecordBatch], patterns: pa.Array
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield row chunks of bounded size, each with one bitmap of matching rows per pattern."""
    encoded = patterns.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    pattern_offsets = patterns.offsets.to_numpy()[:-1]
    chunk_rows = max(64, MAX_TESTS_PER_CHUNK // len(codes))
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            bits = build_bitmaps(chunk["items"], encoded.dictionary)
            yield chunk, np.bitwise_and.reduceat(bits[codes], pattern_offsets)
