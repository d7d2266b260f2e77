"""Build and traverse the subset of a backoff automaton reachable from one block of texts.

Following Allauzen, Mohri and Roark (2003), a state is a history of fewer than ``order`` tokens.
Each observed n-gram is an arc from its history, weighted by its smoothed log-probability. Each
non-root state has a failure arc to the history one token shorter, taken when no arc matches.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995), with a prior that grows with the count:

    p(w | h) = (c(h w) + s(h) * p(w | shorter h)) / (c(h) + s(h)),   s(h) = prior + share * c(h)

so a failure arc has weight ``s(h) / (c(h) + s(h))``. At the root, ``p(w) = (c(w) + 0.5) / (N + 0.5
* (V + 1))``, which reserves one slot for out-of-vocabulary words. Each state's probabilities sum
to one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketmill.llm import batches

ROOT = 0
# Separator token: marks the end of one text and is the entire initial history of the next.
BOUNDARY = 0
START = 1 + BOUNDARY
TOKENS_PER_LANE = 256


@dataclass(frozen=True)
class Smoothing:
    """Maximum n-gram order and parameters of the backoff strength ``prior + share * c(h)``."""

    order: int = 3
    prior: float = 200.0
    share: float = 1.0

    def __post_init__(self):
        if self.order < 2 or self.prior <= 0 or self.share < 0:
            raise ValueError(
                "order must be 2 or more, prior positive and share not negative"
            )


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams in a block of texts, with IDs assigned by n-gram order after the root.

    ``tokens`` holds the label-encoded texts, with a boundary before, between and after them; label
    ``i`` has n-gram ID ``1 + i``. For each n-gram, ``history`` is the ID of its prefix (last token
    removed), ``shorter`` is the ID of its suffix (first token removed), and ``label`` is its last
    token. N-grams are sorted by history, then label.
    """

    tokens: np.ndarray
    word_hashes: np.ndarray
    orders: list[slice]
    history: np.ndarray
    shorter: np.ndarray
    label: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash for each n-gram that is consistent across blocks."""
        hashed = np.concatenate(
            [np.zeros(1, np.uint64), self.word_hashes[self.label[1:]]]
        )
        for span in self.orders[1:]:
            hashed[span] = batches.mix64(
                hashed[self.history[span]] * np.uint64(31) + hashed[span]
            )
        return hashed


def extract_ngrams(texts: pa.Array, weights: np.ndarray, order: int) -> NGrams:
    """Count all n-grams of up to ``order`` tokens, weighting occurrences by their text's weight."""
    tokens, word_hashes = _tokenize(texts)
    n_labels = len(word_hashes)
    token_weights = np.append(
        0, np.repeat(weights, np.diff(np.flatnonzero(tokens == BOUNDARY)))
    )
    orders = [slice(1, 1 + n_labels)]
    prefix_ids, suffix_ids = ([np.zeros(1 + n_labels, np.int32)] for _ in range(2))
    labels = [np.arange(-1, n_labels, dtype=np.int32)]
    counts = [np.bincount(tokens + 1, token_weights).astype(np.int64)]

    id_by_end = tokens + 1
    ends = np.arange(1, len(tokens), dtype=np.int32)
    for _ in range(1, order):
        keys, sort_idx = sort_keys(
            id_by_end[ends - 1] * np.int64(n_labels) + tokens[ends]
        )
        starts = batches.run_starts(keys)
        sorted_ends = ends[sort_idx]
        first_ends = sorted_ends[starts]
        orders.append(slice(orders[-1].stop, orders[-1].stop + len(starts)))
        prefix_ids.append(id_by_end[first_ends - 1])
        suffix_ids.append(id_by_end[first_ends])
        labels.append(tokens[first_ends])
        counts.append(np.add.reduceat(token_weights[sorted_ends], starts))
        ngram_ids = np.arange(orders[-1].start, orders[-1].stop, dtype=np.int32)
        id_by_end[sorted_ends] = np.repeat(ngram_ids, np.diff(starts, append=len(keys)))
        ends = ends[tokens[ends] != BOUNDARY] + 1
    columns = map(np.concatenate, (prefix_ids, suffix_ids, labels, counts))
    return NGrams(tokens, word_hashes, orders, *columns)


class BackoffAutomaton:
    """Backoff automaton over ``ngrams``, weighted by their corpus-wide ``counts``."""

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        root_total: float,
        smoothing: Smoothing,
    ):
        self.order = smoothing.order
        self.n_labels = np.int64(len(ngrams.word_hashes))
        strength = smoothing.prior + smoothing.share * counts
        probs = (counts + 0.5) / root_total
        for span in ngrams.orders[1:]:
            history = ngrams.history[span]
            pseudocounts = strength[history] * probs[ngrams.shorter[span]]
            probs[span] = (counts[span] + pseudocounts) / (
                counts[history] + strength[history]
            )

        n_states = ngrams.orders[-1].start
        self.failure_target = ngrams.shorter[:n_states]
        self.failure_weight = np.log10(
            strength[:n_states] / (counts + strength)[:n_states]
        )
        arcs = np.flatnonzero((counts > 0) | (ngrams.history == ROOT))[1:]
        self.arc_key = ngrams.history[arcs] * self.n_labels + ngrams.label[arcs]
        self.arc_weight = np.log10(probs[arcs])
        self.arc_target = np.where(arcs < n_states, arcs, ngrams.shorter[arcs]).astype(
            np.int32
        )
        self.arc_target[ngrams.label[arcs] == BOUNDARY] = START

    def root_weights(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log-probability of each token."""
        return self.arc_weight[tokens]

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and accumulated weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys, sort_idx = sort_keys(
                states[pending] * self.n_labels + tokens[pending]
            )
            arcs = np.searchsorted(self.arc_key, keys).clip(max=len(self.arc_key) - 1)
            is_match = self.arc_key[arcs] == keys
            pending = pending[sort_idx]
            matched = pending[is_match]
            arcs = arcs[is_match]
            pending = pending[~is_match]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given the preceding tokens.

        The stream is split into lanes for vectorised processing. A state depends only on the last
        ``order - 1`` tokens, so overlapping lanes by that many matches a sequential traversal.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % TOKENS_PER_LANE), constant_values=BOUNDARY
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + TOKENS_PER_LANE
        )[::TOKENS_PER_LANE]
        states = np.full(len(lanes), ROOT)
        weights = np.zeros(lanes.shape)
        for position in range(lanes.shape[1]):
            states, weights[:, position] = self.step(states, lanes[:, position])
        return weights[:, overlap:].ravel()[: len(tokens)]


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices.

    If the indices fit in the keys' unused bits, sorting packed values is three times as fast.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        sort_idx = np.argsort(keys, kind="stable")
        return keys[sort_idx], sort_idx
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token labels and each label's word hash. The boundary is the empty string."""
    words, row_indices = batches.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    tokens = np.full(len(words) + len(texts) + 1, BOUNDARY, np.int32)
    tokens[np.arange(len(words)) + row_indices + 1] = encoded.indices.to_numpy() + 1
    vocabulary = pa.concat_arrays([pa.array([""], words.type), encoded.dictionary])
    return tokens, batches.hashes(vocabulary)
