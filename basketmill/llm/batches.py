"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLAB_BYTES = 4 << 20

_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·• "
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLAB_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``max_bytes`` of ``column`` data, to bound memory use."""
    for batch in batches:
        for row_slice in chunk_ranges(batch[column], max_bytes):
            yield batch[row_slice]


def chunk_ranges(texts: pa.Array, max_bytes: int = SLAB_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        # Arrow's pool retains freed memory; release it so idle workers don't starve busy ones.
        pa.default_memory_pool().release_unused()
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words, in order, with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    return _drop_empty(
        word_lists.flatten(), pc.list_parent_indices(word_lists).to_numpy()
    )


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts like ``split_words``, but lowercase them and remove punctuation."""
    offsets, data = raw_bytes(pc.utf8_lower(texts))
    words, row_indices = split_words(
        from_raw_bytes(offsets, _ASCII_PUNCTUATION_TO_SPACE[data])
    )
    return _drop_empty(pc.utf8_trim(words, _UNICODE_PUNCTUATION), row_indices)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' byte offsets, ending with the total length, and concatenated bytes."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data_buffer = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()[2]
    return offsets, np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])


def from_raw_bytes(
    offsets: np.ndarray, data: np.ndarray, data_type=pa.string()
) -> pa.Array:
    """Build a string or binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hashes(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    seeds = [seed] * len(encoded)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, seeds), np.uint64, len(encoded)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def distinct_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``(row, code)`` pairs in ascending order, with their counts."""
    packed = np.sort(row_indices.astype(np.int64) << 32 | codes)
    starts = run_starts(packed)
    return (
        packed[starts] >> 32,
        packed[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(packed)),
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of a known, small size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_instance


def _drop_empty(
    words: pa.Array, row_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, row_indices)
        if is_nonempty.all()
        else (words.filter(is_nonempty), row_indices[is_nonempty])
    )
