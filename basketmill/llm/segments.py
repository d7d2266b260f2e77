"""Cached tokenization of text segments.

Subword tokenizers are slow, but tokens never cross certain boundaries, such as those between words.
Splitting a corpus at these boundaries yields mostly repeated segments, whose ids can be cached.
"""

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from basketmill.llm import batches

CACHE_BYTES = 32 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes texts using a segment cache limited to ``cache_bytes``.

    ``can_split[a, b]`` is true if splitting between bytes ``a`` and ``b`` leaves the token ids
    unchanged. ``encode`` tokenizes segments on a cache miss.
    """

    def __init__(
        self,
        can_split: np.ndarray,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self.can_cut = can_split.ravel()
        self.encode = encode
        self.cache_bytes = cache_bytes
        self.segments = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, appending ``end_id`` if given."""
        offsets, data = batches.raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded = self._look_up(batches.from_raw_bytes(boundaries, data))
        starts = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = encoded.values.to_numpy()
        if end_id is not None:
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return pa.ListArray.from_arrays(starts, ids)

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        # Prepend cached segments so dictionary indices match cache positions and misses come last.
        n_cached = len(self.segments)
        dict_encoded = pa.concat_arrays([self.segments, segments]).dictionary_encode()
        distinct = dict_encoded.dictionary
        misses = distinct[n_cached:]
        new_ids = [
            pa.array(self.encode(misses[chunk].to_numpy(False).tolist()), self.ids.type)
            for chunk in batches.chunk_ranges(misses, 1 << 16)
        ]
        ids = pa.concat_arrays([self.ids, *new_ids])
        # Frequent segments tend to appear early, so evict the newest entries when the cache is full.
        capacity = len(ids) * self.cache_bytes // max(1, distinct.nbytes + ids.nbytes)
        self.segments, self.ids = distinct[:capacity], ids[:capacity]
        return ids.take(dict_encoded.indices[n_cached:])
