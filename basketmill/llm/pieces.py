"""Encode and decode text with SentencePiece BPE models.

Text is first split into characters. Adjacent pairs that form a vocabulary piece go into a priority
queue ordered by piece score. The highest-scoring pair is merged (leftmost first on ties) and the
resulting adjacent pairs are enqueued, until the queue is empty.

Each Arrow batch is validated against the sentencepiece library, and any mismatch fails the job.
Validation covers every newly encoded segment and every ``check_every``-th full text.
"""

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from basketmill.llm import batches, segments
from basketmill.llm.documents import document_id, select_texts

CHECK_EVERY = 8

_SPACE = "\u2581"


class PieceCodec:
    """Encodes and decodes Arrow arrays using a serialized SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = _parse_model(model_file)
        piece_types = model.SentencePiece
        vocab_types = (piece_types.NORMAL, piece_types.USER_DEFINED)
        self.library = SentencePieceProcessor(model_proto=model_file)
        self.ids = {
            p.piece: i for i, p in enumerate(model.pieces) if p.type in vocab_types
        }
        self.costs = {p.piece: -p.score for p in model.pieces if p.type in vocab_types}
        self.atoms = {
            p.piece for p in model.pieces if p.type == piece_types.USER_DEFINED
        }
        longest_first = sorted(self.atoms, key=len, reverse=True)
        self.symbol = re.compile(
            "|".join([*map(re.escape, longest_first), "."]), re.DOTALL
        )
        self.byte_ids = [
            i for i, p in enumerate(model.pieces) if p.type == piece_types.BYTE
        ]

        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.segment_library = SentencePieceProcessor(
            model_proto=model.SerializeToString()
        )
        self.encoder = segments.SegmentEncoder(self._cut_table(), self._encode_segments)

    def encode(self, texts: pa.Array, add_eos: bool, check_every: int) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        normalized = pa.array(map(self.library.normalize, raw_texts), pa.string())
        unescaped = pc.replace_substring(normalized, _SPACE, " ")
        ids = self.encoder(unescaped, self.library.eos_id() if add_eos else None)
        sample = raw_texts[::check_every]
        expected = self.library.encode(sample, add_eos=add_eos, num_threads=1)
        _require_equal(sample, _as_lists(ids[::check_every]), expected)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = [self.library.decode(row) if row else "" for row in _as_lists(ids)]
        return pa.array(decoded, pa.string())

    def merge(self, segment: str) -> list[str]:
        """Apply BPE merges to a normalized segment and return the resulting symbols."""
        symbols = self.symbol.findall(segment)
        n, costs = len(symbols), self.costs
        next_index = list(range(1, n + 1))
        prev_index = list(range(-1, n))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            piece = symbols[left] + symbols[right]
            if piece in costs and self.atoms.isdisjoint(
                (symbols[left], symbols[right])
            ):
                heapq.heappush(heap, (costs[piece], left, right, piece))

        for left in range(n - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, piece = heapq.heappop(heap)
            if (
                not symbols[left]
                or not symbols[right]
                or symbols[left] + symbols[right] != piece
            ):
                continue
            symbols[left], symbols[right] = piece, ""
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if left:
                push_candidate(prev_index[left], left)
            if successor < n:
                push_candidate(left, successor)
        return [symbol for symbol in symbols if symbol]

    def _encode_segments(self, texts: list[str]) -> list[list[int]]:
        ids = [
            self._ids_of(self.merge(segment.replace(" ", _SPACE))) for segment in texts
        ]
        _require_equal(texts, ids, self.segment_library.encode(texts, num_threads=1))
        return ids

    def _ids_of(self, symbols: list[str]) -> list[int]:
        """Map symbols to ids. Unknowns use byte fallback if available, else one UNK id per run."""
        ids = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        return ids

    def _cut_table(self) -> np.ndarray:
        """Build the lookup table of byte pairs at which text can be split safely.

        A merge cannot cross a character boundary whose byte pair appears in no piece.
        """
        can_split = np.full((256, 256), bool(self.byte_ids))
        can_split[:, ord(" ")] = True
        can_split[:, 0x80:0xC0] = False
        for piece in self.ids:
            piece_bytes = piece.replace(_SPACE, " ").encode()
            for pair in zip(piece_bytes, piece_bytes[1:]):
                can_split[pair] = False
        return can_split


def encode(
    docs: DataFrame,
    model_path: str,
    add_eos: bool = True,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids array<int>)``.

    Empty text yields no ids other than the optional EOS id.
    """
    return _convert(
        select_texts(docs),
        model_path,
        lambda codec, batch: {"ids": codec.encode(batch["text"], add_eos, check_every)},
        "ids array<int>",
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, decoded)``.

    Null lists, null ids and control ids produce no text. An out-of-vocabulary id fails the job.
    """
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return _convert(
        encoded.select(document_id(), ids.alias("ids")),
        model_path,
        lambda codec, batch: {"decoded": codec.decode(batch["ids"])},
        "decoded string",
    )


def round_trip(
    docs: DataFrame,
    model_path: str,
    add_eos: bool = True,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Encode and decode each document in one pass, returning ``(doc_id, ids, decoded)``."""

    def encode_and_decode(
        codec: PieceCodec, batch: pa.RecordBatch
    ) -> dict[str, pa.Array]:
        ids = codec.encode(batch["text"], add_eos, check_every)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _convert(
        select_texts(docs),
        model_path,
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def _convert(
    df: DataFrame, model_path: str, convert: Callable, output_ddl: str
) -> DataFrame:
    model_file = Path(model_path).read_bytes()
    _parse_model(model_file)
    get_codec = batches.cache_per_worker(df.sparkSession, PieceCodec, model_file)
    has_text = "text" in df.columns

    def convert_batches(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batches.split_batches(input_batches) if has_text else input_batches
        ):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **convert(get_codec(), batch)}
            )

    return df.mapInArrow(convert_batches, f"doc_id bigint, {output_ddl}")


def _parse_model(model_file: bytes):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
    if model.trainer_spec.model_type != model.trainer_spec.BPE:
        raise ValueError("only merge-type (BPE) SentencePiece models are supported")
    if any(piece.type == piece.UNUSED for piece in model.pieces):
        raise ValueError(
            "models with a restricted vocabulary (unused pieces) are not supported"
        )
    return model


def _as_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    offsets = ids.offsets.to_numpy()
    values = ids.values.to_numpy()
    return (values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:]))


def _require_equal(
    inputs: list[str], actual: Iterable[list], expected: list[list]
) -> None:
    for text, actual_ids, expected_ids in zip(inputs, actual, expected, strict=True):
        if actual_ids != expected_ids:
            raise ValueError(
                f"ids differ from the sentencepiece library's for {text[:80]!r}"
            )
