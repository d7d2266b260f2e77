"""Bin-pack documents into fixed-capacity token sequences, splitting only oversized documents.

A piece longer than a third of the capacity is *large*, so a sequence holds at most two. Each large
piece is paired greedily with the largest remaining one that fits. The other pieces are then placed
using best-fit decreasing.

Pieces are hash-partitioned into shards that are packed independently. Each shard is a
representative sample of the lengths, so the overhead is about one partially filled sequence per
shard of several thousand pieces.
"""

import json
import math
import string
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmill.functions.schemas import (
    require_columns,
    build_output_schema,
    unique_column_name,
)
from basketmill.llm import batches, segments
from basketmill.llm.documents import select_texts
from basketmill.plans.workspace import materialize_as_parquet

CAPACITY = 4096
PIECES_PER_SHARD = 8192
ID_BYTES = 4

# The common pre-tokenizer that drops whitespace and splits words from punctuation.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never depend on context across whitespace or ASCII punctuation.
_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian uint32 token IDs,
    and ``start`` is the piece's token offset in its document. An empty text yields one piece
    containing only ``end_id``. ``tokenizer_path`` points to a ``tokenizers`` JSON file.
    """
    _require_capacity(capacity)
    definition = Path(tokenizer_path).read_text("utf-8")
    get_encoder = batches.cache_per_worker(docs.sparkSession, word_encoder, definition)

    def tokenize_and_split(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            yield _split_token_ids(
                batch["doc_id"], get_encoder()(batch["text"], end_id), capacity
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(docs).mapInArrow(tokenize_and_split, schema)


def pack(
    pieces_df: DataFrame, capacity: int = CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Raises if any ``length`` is null or outside 1 to ``capacity``. Pieces in a sequence are
    contiguous from offset 0. Rows of equal length, including duplicates, are interchangeable:
    each gets its own position, but which one is unspecified.
    """
    _require_capacity(capacity)
    require_columns(pieces_df, ["length"], "a table of pieces")
    pieces_df = pieces_df.drop("sequence_id", "offset")
    shard_col = unique_column_name("shard", pieces_df)
    materialized_df = materialize_as_parquet(
        pieces_df.withColumn(shard_col, F.monotonically_increasing_id()), "pieces"
    )
    [(n_pieces, n_valid)] = materialized_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).collect()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))

    def pack_shard(table: pa.Table) -> pa.Table:
        local_ids, offsets = place(table["length"].to_numpy(), capacity)
        sequence_ids = local_ids * n_shards + table[shard_col][0].as_py()
        packed = table.drop_columns(shard_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    schema = build_output_schema(
        materialized_df, pieces_df.columns, "sequence_id bigint, offset bigint"
    )
    sharded_df = materialized_df.withColumn(
        shard_col, F.pmod(F.xxhash64(shard_col), F.lit(n_shards))
    )
    return sharded_df.groupBy(shard_col).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, doc_ids, lengths, ids)`` rows."""
    sorted_parts_expr = (
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.expr(sorted_parts_expr))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)) AS ids",
        )
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one shard and return each piece's zero-based sequence index and offset."""
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    piece_lengths = lengths.tolist()
    sequence_lengths = []

    def assign_piece(piece: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        sequences[piece], offsets[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += piece_lengths[piece]

    sorted_pieces = np.argsort(lengths, kind="stable").tolist()
    n_small = bisect_right(sorted_pieces, capacity // 3, key=piece_lengths.__getitem__)
    large_pieces = sorted_pieces[n_small:]
    while large_pieces:
        assign_piece(large_pieces.pop(), len(sequence_lengths))
        if n_fitting := bisect_right(
            large_pieces, capacity - sequence_lengths[-1], key=piece_lengths.__getitem__
        ):
            assign_piece(large_pieces.pop(n_fitting - 1), len(sequence_lengths) - 1)

    free_space = sorted(
        (capacity - used, sequence) for sequence, used in enumerate(sequence_lengths)
    )
    for piece in reversed(sorted_pieces[:n_small]):
        best_fit = bisect_left(free_space, (piece_lengths[piece], 0))
        sequence = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(sequence_lengths)
        )
        assign_piece(piece, sequence)
        insort(free_space, (capacity - sequence_lengths[sequence], sequence))
    return sequences, offsets


def word_encoder(definition: str) -> segments.SegmentEncoder:
    """Build an encoder from tokenizer JSON, without special tokens, padding or truncation."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return segments.SegmentEncoder(_cut_table(json.loads(definition)), encode)


def _cut_table(definition: dict) -> np.ndarray:
    """Build a byte-pair lookup table of safe split points for a word-splitting tokenizer.

    Other tokenizers get no split points, so their texts are encoded whole.
    """
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    can_split = np.zeros((256, 256), bool)
    if (
        first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(
            t["normalized"] or t["single_word"] for t in definition["added_tokens"]
        )
    ):
        can_split[:, list(string.whitespace.encode())] = True
        for letter in string.ascii_letters.encode():
            can_split[letter, list(string.punctuation.encode())] = True
        for token in definition["added_tokens"]:
            token_bytes = list(token["content"].encode())
            can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _split_token_ids(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    row_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_indices = (
        np.arange(len(row_indices)) - batches.lengths_to_offsets(n_pieces)[row_indices]
    )
    piece_offsets = np.append(
        doc_offsets[row_indices] + piece_indices * capacity, doc_offsets[-1]
    )
    flat_ids = token_ids.values.to_numpy().astype("<u4")
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": batches.from_raw_bytes(
                piece_offsets * ID_BYTES, flat_ids, pa.binary()
            ),
        }
    )


def _require_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
