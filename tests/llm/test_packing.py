import math
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketmill.llm import packing
from basketmill.llm.queries import PACKING_TOKENIZER
from basketmill.llm.segments import tokenizer_file
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request) -> tuple:
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    encoder = packing.word_encoder(tokenizer_json)
    encoder.cache_bytes = 2000
    return encoder, Tokenizer.from_str(tokenizer_json)


def assert_contiguous(places: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert that ``(sequence, offset, length)`` placements are contiguous and within capacity.

    Return the number of sequences.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(places):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_piece_token_ids_match_reference_tokenizer(spark, path):
    rows = make_edge_case_rows(["a " * 63, "a " * 64, "a " * 127, generate_text(300)])
    reference = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected[doc_id, start // 64, start, len(piece), piece.tobytes()] += 1
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert (
        collect_row_counts(packing.split_into_pieces(docs, path, end_id=1, capacity=64))
        == expected
    )


@given(st.lists(st.text() | st.text(f"stvA1é \ń̸{string.punctuation}"), max_size=4))
@settings(max_examples=150, deadline=None)
def test_segment_cache_does_not_change_token_ids(both_encoders, texts):
    encoder, reference = both_encoders
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected
    assert len(encoder.segments) < 2000 / 8


def test_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    lengths = [70, 60, 45, 40, 36, 34, 30, 19, 5]
    sequence_ids, _ = packing.place(np.array(lengths), capacity=100)
    contents = [
        [n for n, sequence_id in zip(lengths, sequence_ids) if sequence_id == s]
        for s in range(4)
    ]
    assert contents == [[70, 30], [60, 40], [45, 36, 19], [34, 5]]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_no_two_sequences_can_be_merged_within_capacity(lengths):
    sequence_ids, offsets = packing.place(np.array(lengths), capacity=30)
    n_sequences = assert_contiguous(list(zip(sequence_ids, offsets, lengths)), 30)
    assert (
        n_sequences == 1 or np.sort(np.bincount(sequence_ids, lengths))[:2].sum() > 30
    )


def test_sharded_packing_is_near_optimal(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.2, 1, 4000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    rows = [(None, n, "old", "old", "own") for n in lengths + [300] * 2000]
    schema = (
        "doc_id bigint, length bigint, offset string, sequence_id string, shard string"
    )
    packed = packing.pack(
        create_local_df(spark, rows, schema), shard_pieces=2000
    ).collect()
    assert Counter((row.length, row.shard) for row in packed) == Counter(
        row[1::3] for row in rows
    )
    n_sequences = assert_contiguous(
        [(r.sequence_id, r.offset, r.length) for r in packed], 4096
    )
    assert n_sequences <= 1.01 * math.ceil(sum(row[1] for row in rows) / 4096)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, path):
    docs = make_documents(spark, [generate_text(n, seed=n) for n in range(30)])
    packed_df = packing.pack(
        packing.split_into_pieces(docs, path, 1, 32), 32
    ).checkpoint()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert row.doc_id in sequence.doc_ids and 4 * sum(sequence.lengths) == len(
            sequence.ids
        )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_local_df(spark, [(0,), (None,), (11,), (10,)], "length int"), 10
        )


def test_handles_empty_input(spark, path):
    assert (
        packing.pack(
            packing.split_into_pieces(make_documents(spark, []), path, 1)
        ).count()
        == 0
    )
