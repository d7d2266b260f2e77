"""Score texts with an n-gram model of the corpus, represented as a weighted backoff automaton.

The model is unpruned, so it is about as large as the corpus and does not fit on one machine.
Instead, each block of texts builds only the subset of the automaton it can reach:

1. Texts are hash-partitioned into blocks of bounded size.
2. Each block counts its distinct n-grams and sends each one to the shard that owns it.
3. Each shard aggregates the counts and returns the totals to the requesting blocks.
4. Each block builds states, arcs and failure arcs from those totals and scores its texts.

Counts are pre-aggregated per block, so frequent words do not cause skew. Words are shuffled as
64-bit hashes. Longer n-grams are identified by their shard and a *tag* of 40 more hash bits. Shard
size is bounded, so at most about one n-gram in 500,000 shares its count through a hash collision,
regardless of corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.llm import batches
from basketmill.llm.automaton import (
    BOUNDARY,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    extract_ngrams,
    sort_keys,
)
from basketmill.llm.documents import select_texts
from basketmill.llm.sorted_lists import SortedListCodec
from basketmill.plans.partitioning import get_parallelism

BLOCK_BYTES = 8 << 20
SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)

_WORD_BYTES, _PHRASE_BYTES = 8, 5
_ROW_BYTES = 32
_OVERFLOW_COUNT = 255
_MESSAGE_SCHEMA = "block int, shard int, counts binary, big_counts array<bigint>"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is not true.

    To score one corpus against another, pass their union with the former held out. Texts are split
    on ASCII whitespace, with A-Z lowercased and one end token appended; an empty text has only the
    end token.

    The result follows ``SCORES_SCHEMA``. ``n_known`` counts the text's tokens that occur among the
    ``train_tokens`` training tokens. ``score`` is the text's log10 probability, and ``base_score``
    is its unigram equivalent. Duplicate rows each contribute to training. With no training data,
    every token is out of vocabulary and both scores are 0.
    """
    texts_df = select_texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    [(n_bytes,)] = texts_df.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ROW_BYTES}), 1)"
    ).collect()
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        min(get_parallelism(docs), 1 + (n_bytes >> 20)),
    )
    model = _ShardedModel(smoothing, n_blocks)

    blocks_df = (
        texts_df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        )
        .mapInArrow(
            _compress,
            "block int, doc_id bigint, held_out boolean, text binary, n bigint",
        )
        .repartitionById(n_blocks, "block")
    )
    requests_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: model.count_block(block),
        f"{_MESSAGE_SCHEMA}, marks binary, tails binary",
    )
    shard_groups = requests_df.repartitionById(model.n_shards, "shard").groupBy("shard")
    totals_df = shard_groups.applyInArrow(
        lambda shard: model.size_shard(shard), "n_tokens bigint, n_words bigint"
    ).selectExpr("struct(sum(n_tokens) AS n_tokens, sum(n_words) AS n_words)")
    responses_df = (
        shard_groups.applyInArrow(
            lambda shard: model.answer_shard(shard), _MESSAGE_SCHEMA
        )
        .repartitionById(n_blocks, "block")
        .withColumn("totals", totals_df.scalar())
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, responses: model.score_block(block, responses), SCORES_SCHEMA
    )


@dataclass(frozen=True)
class _ShardedModel:
    """Per-block and per-shard operations. Each message holds all data for one block-shard pair."""

    smoothing: Smoothing
    n_blocks: int

    @property
    def n_phrase_shards(self) -> int:
        """Number of phrase shards; a power of two, so a hash's leading bits select its shard."""
        return 1 << (self.n_blocks - 1).bit_length()

    @property
    def n_word_shards(self) -> int:
        return math.ceil(self.n_phrase_shards / 8)

    @property
    def n_shards(self) -> int:
        return self.n_word_shards + self.n_phrase_shards

    def count_block(self, rows: pa.Table) -> pa.Table:
        ngrams = self._ngrams(_sort_deterministically(rows))
        sort_idx, shards, tags = self._route(ngrams)
        starts = batches.run_starts(shards)
        sizes = np.diff(starts, append=len(shards))
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(starts)),
                "shard": shards[starts],
                **SortedListCodec(sizes, self._tag_bytes(shards[starts])).pack(tags),
                **_pack_counts(ngrams.counts[sort_idx], sizes),
            }
        )

    def answer_shard(self, messages: pa.Table) -> pa.Table:
        """Return each n-gram's total count in all other blocks, preserving request order."""
        local_counts = _unpack_counts(messages)
        sort_idx, starts, totals = self._add_up(messages, local_counts)
        other_counts = -local_counts
        other_counts[sort_idx] += np.repeat(
            totals, np.diff(starts, append=len(local_counts))
        )
        sizes = pc.binary_length(messages["counts"]).to_numpy()
        return pa.table(
            {
                "block": messages["block"],
                "shard": messages["shard"],
                **_pack_counts(other_counts, sizes),
            }
        )

    def size_shard(self, messages: pa.Table) -> pa.Table:
        """Return the shard's contribution to the training token count and vocabulary size."""
        totals = np.zeros(0, np.int64)
        if messages["shard"][0].as_py() < self.n_word_shards:
            _, _, totals = self._add_up(messages, _unpack_counts(messages))
        return pa.table(
            {"n_tokens": [totals.sum()], "n_words": [np.count_nonzero(totals)]}
        )

    def score_block(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _sort_deterministically(rows)
        ngrams = self._ngrams(rows)
        totals = responses["totals"][0].as_py()
        counts = ngrams.counts
        counts[_sort_by_hash(ngrams)[0]] += _unpack_counts(responses.sort_by("shard"))
        root_total = totals["n_tokens"] + 0.5 * (totals["n_words"] + 1)
        automaton = BackoffAutomaton(ngrams, counts, root_total, self.smoothing)

        bounds = np.flatnonzero(ngrams.tokens == BOUNDARY)
        tokens = ngrams.tokens[1:]
        scores = pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(bounds),
                "n_known": np.add.reduceat(np.sign(counts[tokens + 1]), bounds[:-1]),
                "train_tokens": np.full(len(rows), totals["n_tokens"]),
                "base_score": np.add.reduceat(
                    automaton.root_weights(tokens), bounds[:-1]
                ),
                "score": np.add.reduceat(automaton.walk(tokens), bounds[:-1]),
            }
        )
        return scores.take(np.repeat(np.arange(len(rows)), rows["n"].to_numpy()))

    def _ngrams(self, rows: pa.Table) -> NGrams:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = pa.array(map(decompress, rows["text"].to_pylist()), pa.binary()).view(
            pa.string()
        )
        weights = pc.if_else(rows["held_out"], 0, rows["n"]).to_numpy()
        return extract_ngrams(texts, weights, self.smoothing.order)

    def _route(self, ngrams: NGrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram IDs, shards and tags, sorted by shard and then tag."""
        sort_idx, tags = _sort_by_hash(ngrams)
        shards = np.empty(len(tags), np.int32)
        n_words = len(ngrams.word_hashes)
        for span, first_shard, n_shards, n_bytes in (
            (slice(n_words), 0, self.n_word_shards, _WORD_BYTES),
            (
                slice(n_words, None),
                self.n_word_shards,
                self.n_phrase_shards,
                _PHRASE_BYTES,
            ),
        ):
            shard_bits = n_shards.bit_length() - 1
            shards[span] = first_shard + (tags[span] >> 64 - shard_bits)
            tags[span] = tags[span] << shard_bits >> 64 - 8 * n_bytes
        return sort_idx, shards, tags

    def _add_up(
        self, messages: pa.Table, local_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum a shard's counts by n-gram and return the sort indices, group offsets and totals."""
        sizes = pc.binary_length(messages["counts"]).to_numpy()
        codec = SortedListCodec(sizes, self._tag_bytes(messages["shard"][0].as_py()))
        marks = _concat_bytes(messages["marks"])
        tails = _concat_bytes(messages["tails"])
        tags, sort_idx = sort_keys(codec.unpack(marks, tails))
        starts = batches.run_starts(tags)
        return sort_idx, starts, np.add.reduceat(local_counts[sort_idx], starts)

    def _tag_bytes(self, shards: np.ndarray | int) -> np.ndarray:
        return np.where(shards < self.n_word_shards, _WORD_BYTES, _PHRASE_BYTES)


def _sort_by_hash(ngrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and hashes of unigrams, then longer n-grams, each group sorted by hash."""
    hashes = ngrams.hashes()
    unigrams = ngrams.orders[0]
    spans = (unigrams, slice(unigrams.stop, None))
    sort_idx = np.concatenate(
        [np.argsort(hashes[s]).astype(np.int32) + s.start for s in spans]
    )
    return sort_idx, hashes[sort_idx]


def _compress(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the shuffle and collapse duplicate rows into counts to avoid skew."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches.split_batches(rows):
        keys = ["block", "doc_id", "held_out", "text"]
        deduped = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
        )
        compressed = pa.array(
            map(compress, deduped["text"].cast(pa.binary()).to_pylist()), pa.binary()
        )
        yield from deduped.set_column(3, "text", compressed).rename_columns(
            [*keys, "n"]
        ).to_batches()


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort rows so both passes order n-grams identically, as responses are matched by position."""
    return rows.sort_by([(name, "ascending") for name in ("held_out", "text")])


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Encode each message's counts as single bytes, storing the rare overflow values separately."""
    offsets = batches.lengths_to_offsets(sizes)
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    clipped = counts.clip(max=_OVERFLOW_COUNT).astype(np.uint8)
    return {
        "counts": batches.from_raw_bytes(offsets, clipped, pa.binary()),
        "big_counts": pa.ListArray.from_arrays(
            np.searchsorted(overflow_idx, offsets), counts[overflow_idx]
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = _concat_bytes(messages["counts"]).astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = pc.list_flatten(
        messages["big_counts"]
    ).to_numpy()
    return counts


def _concat_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return batches.raw_bytes(column.combine_chunks())[1]
